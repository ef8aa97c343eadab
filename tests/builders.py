"""Builders for small source tables from dicts. Columns omitted from a row default to null."""

from collections import Counter
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from laneledger.sources.schemas import SCHEMAS
from laneledger.sources.tables import Tables

# The Monday on which each fiscal year starts. 2024 has 53 weeks.
FISCAL_YEAR_STARTS = {
    2024: date(2024, 1, 29),
    2025: date(2025, 2, 3),
    2026: date(2026, 2, 2),
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def _get_fiscal_period(week: int) -> int:
    quarter, week_in_quarter = divmod(min(week, 52) - 1, 13)
    return 3 * quarter + min(week_in_quarter // 4, 2) + 1


def fiscal_week(year: int, week: int) -> dict:
    """Return the eight fiscal columns for a week in a 4-4-5 calendar."""
    period = _get_fiscal_period(week)
    quarter = (period + 2) // 3
    return {
        "fiscal_year": year,
        "fiscal_half": (quarter + 1) // 2,
        "fiscal_quarter": quarter,
        "fiscal_period": period,
        "fiscal_week": week,
        "year_quarter": year * 10 + quarter,
        "year_period": year * 100 + period,
        "year_week": year * 100 + week,
    }


@cache
def calendar_rows() -> list[dict]:
    rows = []
    for year in (2024, 2025):
        num_days = (FISCAL_YEAR_STARTS[year + 1] - FISCAL_YEAR_STARTS[year]).days
        for offset in range(num_days):
            week = offset // 7 + 1
            aligned_week = week - (num_days // 7 - 52)
            aligned_period = (
                f"P{_get_fiscal_period(aligned_week)}" if aligned_week else "N"
            )
            day = FISCAL_YEAR_STARTS[year] + timedelta(offset)
            rows.append(
                {
                    "date_date": day,
                    "aligned_period": aligned_period,
                    **fiscal_week(year, week),
                }
            )
    return rows


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table. Timestamps, dates and decimals accept strings; decimals also accept numbers."""
    schema = to_arrow_schema(SCHEMAS[table_name])

    def coerce_value(name: str, value):
        data_type = schema.field(name).type
        if value is not None and pa.types.is_decimal(data_type):
            return Decimal(str(value))
        if isinstance(value, str) and pa.types.is_temporal(data_type):
            return (
                at(value)
                if pa.types.is_timestamp(data_type)
                else date.fromisoformat(value)
            )
        return value

    return pa.Table.from_pylist(
        [
            {name: coerce_value(name, value) for name, value in row.items()}
            for row in rows
        ],
        schema,
    )


def _get_rows_or_default(
    table_name: str, rows_by_table: dict[str, list[dict]]
) -> list[dict]:
    return rows_by_table.get(
        table_name, calendar_rows() if table_name == "fiscal_days" else []
    )


def make_tables(spark: SparkSession, **rows_by_table: list[dict]) -> Tables:
    """Build in-memory tables. Omitted tables are empty, except the calendar, which covers fiscal 2024 and 2025."""
    return Tables(
        spark,
        lambda table_name: spark.createDataFrame(
            make_arrow_table(
                table_name, _get_rows_or_default(table_name, rows_by_table)
            )
        ),
    )


def add_input_file(
    input_dir: Path, table_name: str, rows: list[dict] | pa.Table
) -> None:
    """Append a Parquet part file to a table in the input directory."""
    path = Path(input_dir, f"{table_name}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows if isinstance(rows, pa.Table) else make_arrow_table(table_name, rows)
    )
    pq.write_table(arrow_table, path / f"part-{len(list(path.iterdir())):03d}.parquet")


def write_tables(input_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write all source tables as Parquet, with the same defaults as ``make_tables``, and return the directory."""
    for table_name in SCHEMAS:
        add_input_file(
            input_dir, table_name, _get_rows_or_default(table_name, rows_by_table)
        )
    return str(input_dir)


def load(load_id: str, **columns) -> dict:
    return {"master_bol_id": load_id, "last_updated": "2025-03-01", **columns}


def carrier(**fields) -> dict:
    return {"carrier_type": "Responsible", **fields}


def address(load_id: str, side: str, **columns) -> dict:
    return {"master_bol_id": load_id, "shipment_addr_type": side, **columns}


def make_reference(
    load_id: str, reference_type: str, value: str | None, level: str = "load"
) -> dict:
    return {
        "master_bol_id": load_id,
        "ref_level": level,
        "reference_type": reference_type,
        "reference_info": value,
    }


def make_event(
    load_id: str, event_code: str | None, event_time: str | datetime | None, **columns
) -> dict:
    required_fields = {
        "event_id": "1",
        "master_bol_id": load_id,
        "last_updated": "2025-03-01",
    }
    return {
        **required_fields,
        "detail_code": event_code,
        "actual_date": event_time,
        **columns,
    }


def plants(*plant_ids: str) -> list[dict]:
    """Build one facility row per id, using it as both the site name and the plant id."""
    return [
        {
            "site_name": name,
            "zip_5": "01000",
            "dc_name": f"{name}-Town",
            "plant_id": name,
        }
        for name in plant_ids
    ]


def bill(
    bol: str | None,
    amount,
    lane: str = "A-B",
    year: int = 2025,
    week: int = 1,
    **columns,
) -> dict:
    """Build a line-haul contract invoice row for a lane between two facilities from ``plants``."""
    origin, destination = lane.split("-")
    return {
        "feed": f"lh_invoice_{year}",
        "bol": bol,
        "po_number": "4500000001",
        "pro_number": "P1",
        "bu": "HDS",
        "ship_year": year,
        "ship_week": week,
        "ship_period": "FEB MAR APR MAY JUN JUL AUG SEP OCT NOV DEC JAN".split()[
            _get_fiscal_period(max(week, 1)) - 1
        ],
        "origin_name": origin,
        "origin_zip": "01000",
        "dest_name": destination,
        "dest_zip": "01000-1234",
        "carrier_mode": "Truckload",
        "settlement_total": amount,
        **columns,
    }


def goods(cogs, lane: str = "A-B", year: int = 2025, week: int = 1, **columns) -> dict:
    origin, destination = lane.split("-")
    lane_keys = {"origin_plant_id": origin, "dest_plant_id": destination}
    return {
        "feed": "lh_delivery",
        "mode_group": "LH",
        "cogs": cogs,
        **lane_keys,
        **fiscal_week(year, week),
        **columns,
    }


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_single_row(df: DataFrame) -> dict:
    (row,) = collect_dicts(df)
    return row


def bag(rows: DataFrame | list, *columns: str) -> Counter:
    """Return rows as a multiset of tuples for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = [
            tuple(row.values())
            for row in collect_dicts(rows.select(*columns) if columns else rows)
        ]
    return Counter(rows)
