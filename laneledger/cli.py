"""Run freight and lane analytics from the command line."""

import argparse
import dataclasses
import inspect
from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from laneledger.loading.costing import (
    COST_WATERFALL,
    Batch,
    CostingLedger,
    update_costing,
)
from laneledger.loading.feed_extracts import stage_extracts
from laneledger.loading.master import CURRENT_MASTER, update_master
from laneledger.loading.staging import open_staging, reload_current_feeds
from laneledger.loading.status_files import (
    load_spreadsheet_exports,
    load_status_files,
    read_quarantined_rows,
)
from laneledger.operators.calendar import DEFAULT_YEARS, YearPair
from laneledger.operators.tracking import summarize_validation_outcomes
from laneledger.plans.catalog import (
    QUERY_AREAS,
    Query,
    get_all_queries,
    discover_queries,
)
from laneledger.plans.costing.queries import DEFAULT_AS_OF
from laneledger.plans.refresh.shared import update_shared_results
from laneledger.plans.reports.settings import ReportSettings
from laneledger.session import build_session
from laneledger.sources.files import HadoopDirectory
from laneledger.sources.store import Store
from laneledger.sources.tables import Tables, get_delivery_store


def get_query_parameters(query: Query) -> dict:
    """Return a query's keyword parameters, mapped to their defaults."""
    defaults = {}
    for parameter in inspect.signature(query).parameters.values():
        if parameter.kind is parameter.KEYWORD_ONLY:
            defaults[parameter.name] = parameter.default
        elif parameter.kind is parameter.VAR_KEYWORD:
            defaults |= dataclasses.asdict(ReportSettings())
    return defaults


def read_years(text: str) -> YearPair:
    return YearPair(*map(int, text.split(",")))


def parse_query_parameters(query: Query, assignments: Sequence[str]) -> dict:
    """Parse ``name=value`` strings into the type of each parameter's default. Lists are comma-separated."""
    defaults = get_query_parameters(query)
    settings = {}
    for assignment in assignments:
        name, _, text = assignment.partition("=")
        if name not in defaults:
            raise SystemExit(
                f"{query.__name__} has no parameter {name}; it has: {', '.join(defaults) or 'none'}"
            )
        match defaults[name]:
            case bool():
                settings[name] = text.lower() == "true"
            case int() | float() as default:
                settings[name] = type(default)(text)
            case YearPair():
                settings[name] = read_years(text)
            case tuple():
                settings[name] = tuple(text.split(","))
            case _:
                settings[name] = text
    return settings


def _list_queries() -> None:
    for area in QUERY_AREAS:
        print(area)
        for name, query in discover_queries(area).items():
            print(
                f"  {name:<28}{inspect.getdoc(query).splitlines()[0].replace('``', '')}"
            )


def _list_superseded(store: Store) -> None:
    folders = [
        folder for name in store.names() for folder in store.table(name).superseded()
    ]
    with suppress(FileNotFoundError):
        folders += CostingLedger(store).superseded()
    for folder in folders:
        print(folder)


def _run(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    query = get_all_queries()[arguments.name]
    settings = parse_query_parameters(query, arguments.set)
    if "output_dir" in inspect.signature(query).parameters:
        return query(spark, arguments.data, arguments.output, **settings)
    result_df = query(spark, arguments.data, **settings)
    return (
        Store(spark, arguments.output).publish(arguments.name, result_df)
        if arguments.output
        else result_df
    )


def _sql(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    store = Store(spark, arguments.output)
    for name in store.names():
        store.open(name)
    return spark.sql(arguments.statement)


def _share(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    for name in arguments.tables:
        Store(spark, arguments.output).share(name, arguments.database)
    return spark.sql(f"SHOW VIEWS IN {arguments.database}")


def _reload_staging(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    staging = open_staging(spark, arguments.data, arguments.years)
    return reload_current_feeds(staging, arguments.delivery, arguments.years)


def _stage_extracts(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    file_names = HadoopDirectory(spark, arguments.delivery).names()
    extracts = {
        name.removesuffix(".parquet"): spark.read.parquet(
            f"{arguments.delivery}/{name}"
        )
        for name in file_names
    }
    unknown_feeds = Store(spark, arguments.output).table("unknown_feeds")
    staged_df = stage_extracts(
        open_staging(spark, arguments.data, arguments.years),
        unknown_feeds,
        extracts,
        arguments.years,
    )
    return staged_df.groupBy("feed", "outcome").count()


def _load_status(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    header_mapping = dict(pair.split("=", 1) for pair in arguments.heading)
    delivery_store = get_delivery_store(spark, arguments.data, "status_events")
    if arguments.spreadsheet:
        loaded_df = load_spreadsheet_exports(
            delivery_store, arguments.delivery, header_mapping, delivery=arguments.name
        )
        return summarize_validation_outcomes(loaded_df)
    return load_status_files(
        delivery_store, arguments.delivery, header_mapping, delivery=arguments.name
    )


def _show_quarantine(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return read_quarantined_rows(
        get_delivery_store(spark, arguments.data, "status_events")
    )


def _update_shared(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    store = Store(spark, arguments.output)
    tables = Tables.in_folder(spark, arguments.data)
    update_shared_results(
        store,
        tables,
        as_of=arguments.as_of,
        years=arguments.years,
        rebuild=arguments.rebuild,
    )
    return store.open("shipment_master").groupBy("change_kind").count()


def _update_master(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    master_table = Store(spark, arguments.output).table(CURRENT_MASTER)
    update_master(master_table, Tables.in_folder(spark, arguments.data))
    if arguments.compact:
        master_table.compact()
    return master_table.read().groupBy("change_kind").count()


def _summarize_spend_by_period(ledger: CostingLedger) -> DataFrame:
    by_period = ledger.results.open(COST_WATERFALL).groupBy("fiscal_period")
    return by_period.sum(*ledger.years.names("cost")).orderBy("fiscal_period")


def _update_costing(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    store = Store(spark, arguments.output)
    tables = Tables.in_folder(spark, arguments.data)
    return _summarize_spend_by_period(
        update_costing(store, tables, arguments.as_of, arguments.years)
    )


def _restate_costing(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    ledger = CostingLedger(Store(spark, arguments.output))
    paths = (getattr(arguments, field) for field in Batch._fields)
    if not ledger.restate(
        arguments.name,
        Batch(*(spark.read.parquet(path) if path else None for path in paths)),
    ):
        print(f"A batch named {arguments.name} has been worked in already")
    return _summarize_spend_by_period(ledger)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="laneledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries and jobs")
    option_help = {
        "--data": "the folder of the source tables",
        "--output": "the folder in which results are published",
        "--database": "the catalog database that holds the views",
        "--delivery": "the folder of the files to load",
    }

    def add_command(
        name: str, action, summary: str, *required_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        for option in required_options:
            subparser.add_argument(option, required=True, help=option_help[option])
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many result rows to print",
        )
        return subparser

    run_parser = add_command("run", _run, "run a query or job", "--data")
    run_parser.add_argument(
        "name",
        choices=get_all_queries(),
        metavar="NAME",
        help="a name that 'list' shows",
    )
    run_parser.add_argument("--output", help=option_help["--output"])
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )
    add_command(
        "sql", _sql, "query published results with Spark SQL", "--output"
    ).add_argument("statement")
    share_parser = add_command(
        "share",
        _share,
        "keep catalog views on published results",
        "--output",
        "--database",
    )
    share_parser.add_argument("tables", nargs="+", metavar="TABLE")
    superseded_parser = subparsers.add_parser(
        "superseded", help="list the folders that no published table uses any more"
    )
    superseded_parser.add_argument(
        "--output", required=True, help=option_help["--output"]
    )
    load_options = "--data", "--delivery"
    reload_parser = add_command(
        "reload-staging",
        _reload_staging,
        "replace the current year's freight bills",
        *load_options,
    )
    stage_parser = add_command(
        "stage-extracts",
        _stage_extracts,
        "replace feeds by <feed>.parquet files",
        *load_options,
        "--output",
    )
    shared_parser = add_command(
        "update-shared",
        _update_shared,
        "update the master and both waterfalls",
        "--data",
        "--output",
    )
    costing_parser = add_command(
        "update-costing",
        _update_costing,
        "restate the costing for new files",
        "--data",
        "--output",
    )
    for command_parser in (shared_parser, costing_parser):
        command_parser.add_argument(
            "--as-of",
            default=DEFAULT_AS_OF,
            help="the day by which a lane must be live",
        )
    restate_parser = add_command(
        "restate-costing",
        _restate_costing,
        "work late or withdrawn rows into the costing",
        "--output",
    )
    restate_parser.add_argument(
        "--name", required=True, help="the batch's name; each name is worked in once"
    )
    for field in Batch._fields:
        restate_parser.add_argument(f"--{field.replace('_', '-')}", metavar="PARQUET")
    shared_parser.add_argument(
        "--rebuild", action="store_true", help="build everything anew"
    )
    for command_parser in (reload_parser, stage_parser, shared_parser, costing_parser):
        command_parser.add_argument(
            "--years", type=read_years, default=DEFAULT_YEARS, metavar="CLOSED,CURRENT"
        )
    add_command(
        "show-quarantine",
        _show_quarantine,
        "show the status messages that were not accepted",
        "--data",
    )
    status_parser = add_command(
        "load-status",
        _load_status,
        "add extracts of status messages to the sources",
        *load_options,
    )
    status_parser.add_argument(
        "--name",
        required=True,
        help="the delivery's name; it replaces one of that name",
    )
    status_parser.add_argument(
        "--heading",
        action="append",
        default=[],
        metavar="HEADING=COLUMN",
        help="a heading that is no column name",
    )
    status_parser.add_argument(
        "--spreadsheet",
        action="store_true",
        help="ignore notes beyond the last heading",
    )
    master_parser = add_command(
        "update-master",
        _update_master,
        "bring the stored master up to date",
        "--data",
        "--output",
    )
    master_parser.add_argument(
        "--compact",
        action="store_true",
        help="fold all changes into the partitions that they touch",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        _list_queries()
    elif arguments.command == "superseded":
        _list_superseded(Store(spark or build_session(), arguments.output))
    else:
        arguments.action(spark or build_session(), arguments).show(
            arguments.show, truncate=40
        )
