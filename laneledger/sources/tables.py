"""A job's input tables, loaded lazily and validated against their declared schemas."""

from collections.abc import Callable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, concat_ws, unix_micros, xxhash64
from pyspark.sql.types import StructField, StructType

from laneledger.session import run_concurrently
from laneledger.sources.files import HadoopDirectory
from laneledger.sources.schemas import SCHEMAS, TEXT, SchemaError, conform_to_schema
from laneledger.sources.store import Store

DELIVERIES_DIR = "_deliveries"


def table_path(input_dir: str, table: str) -> str:
    """Return a table's path in an input directory, either a single Parquet file or a directory of them."""
    return f"{str(input_dir).rstrip('/')}/{table}.parquet"


def get_staging_store(spark: SparkSession, input_dir: str, table: str) -> Store:
    """Return the store for an input table that is reloaded one part at a time."""
    return Store(spark, f"{str(input_dir).rstrip('/')}/{table}")


def get_delivery_store(spark: SparkSession, input_dir: str, table: str) -> Store:
    """Return the store for the deliveries appended to an input table."""
    return get_staging_store(spark, input_dir, table + DELIVERIES_DIR)


def _list_accepted_partition_paths(delivery_store: Store) -> list[str]:
    """List the ``outcome=accepted`` partition path of each delivery that has one."""
    partition = "outcome=accepted"
    return [
        f"{path}/{partition}"
        for path in delivery_store.full_copies()
        if HadoopDirectory(delivery_store.spark, path).has(partition)
    ]


def read_accepted_rows(delivery_store: Store, table: str) -> DataFrame:
    """Read the accepted rows from all of a table's deliveries, each with its ``delivery`` name."""
    schema = StructType([*SCHEMAS[table], StructField("delivery", TEXT)])
    return delivery_store.spark.read.schema(schema).parquet(
        *_list_accepted_partition_paths(delivery_store)
    )


class Tables:
    """Attribute access to the source tables, regardless of where they are stored."""

    loads: DataFrame
    load_addresses: DataFrame
    load_references: DataFrame
    status_events: DataFrame
    price_charges: DataFrame
    freight_bills: DataFrame
    lane_volumes: DataFrame
    lane_file_lines: DataFrame
    facilities: DataFrame
    fiscal_days: DataFrame
    state_regions: DataFrame
    lane_rollouts: DataFrame

    def __init__(self, spark: SparkSession, open_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._open_table = open_table

    @classmethod
    def in_folder(cls, spark: SparkSession, input_dir: str) -> "Tables":
        """Read each table from ``<input_dir>/<table>.parquet`` or its staging store, plus any accepted deliveries."""
        directory = HadoopDirectory(spark, str(input_dir))

        def open_table(table: str) -> DataFrame:
            staging_store = get_staging_store(spark, input_dir, table)
            is_staged = directory.has(table) and staging_store.names()
            df = (
                staging_store.read_all()
                if is_staged
                else spark.read.parquet(table_path(input_dir, table))
            )
            if directory.has(table + DELIVERIES_DIR):
                accepted_df = read_accepted_rows(
                    get_delivery_store(spark, input_dir, table), table
                )
                return conform_to_schema(df, table).unionByName(
                    accepted_df.drop("delivery")
                )
            return df

        return cls(spark, open_table)

    @classmethod
    def in_catalog(
        cls,
        spark: SparkSession,
        namespace: str,
        name_overrides: Mapping[str, str] | None = None,
    ) -> "Tables":
        """Read catalog tables named ``<namespace>.<table>``, unless ``name_overrides`` gives another qualified name."""
        return cls(
            spark,
            lambda table: spark.table(
                (name_overrides or {}).get(table, f"{namespace}.{table}")
            ),
        )

    def replace(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the named tables replaced by the given DataFrames."""
        return Tables(
            self.spark,
            lambda table: (
                overrides[table] if table in overrides else getattr(self, table)
            ),
        )

    def require(self, *tables: str) -> "Tables":
        """Open the tables eagerly, raising a single ``SchemaError`` that lists any missing columns."""

        def get_missing_columns(table: str) -> dict[str, list[str]]:
            try:
                getattr(self, table)
            except SchemaError as error:
                return error.missing
            return {}

        missing = {}
        for result in run_concurrently(
            self.spark,
            get_missing_columns,
            [name for name in tables if name not in vars(self)],
        ):
            missing |= result
        if missing:
            raise SchemaError(missing)
        return self

    def files(self, *tables: str) -> dict[str, dict[str, str]]:
        """Return the size and modification time of each table's input files, using a single listing."""
        self.require(*tables)
        tables_by_path = {}
        for table in tables:
            for uri in getattr(self, table).inputFiles():
                # Normalize the URI: the input ``file:///a%20b`` is listed as ``file:/a b``.
                tables_by_path.setdefault(
                    unquote(uri).replace(":///", ":/", 1), []
                ).append(table)
        file_signature = concat_ws(" ", "length", unix_micros("modificationTime"))
        files = {table: {} for table in tables}
        for path, size_and_mtime in sorted(
            list_files(self.spark, list(tables_by_path))
            .select("path", file_signature)
            .collect()
        ):
            for table in tables_by_path[path]:
                files[table][path] = size_and_mtime
        return files

    def __getattr__(self, table: str) -> DataFrame:
        if table not in SCHEMAS:
            raise AttributeError(f"There is no source table named {table}")
        df = conform_to_schema(self._open_table(table), table)
        setattr(self, table, df)
        return df


Source = str | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Return the tables for a query's ``source``, either a directory of Parquet tables or a ``Tables`` instance."""
    return source if isinstance(source, Tables) else Tables.in_folder(spark, source)


def stream_table(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the files that ``Tables.in_folder`` reads, plus new files arriving in the same directories.

    Existing files are validated first, because a stream reads a missing column as nulls. A large backlog
    is split into micro-batches, so an interruption loses at most one batch of work. Deliveries and
    reloads are picked up on the next start; after a reload, the stream needs a fresh checkpoint.
    """
    Tables.in_folder(spark, input_dir).require(table)
    base_paths = get_staging_store(spark, input_dir, table).full_copies() or [
        table_path(input_dir, table)
    ]
    root = f"{str(input_dir).rstrip('/')}/"
    relative_paths = [
        path.removeprefix(root)
        for path in base_paths
        + _list_accepted_partition_paths(get_delivery_store(spark, input_dir, table))
    ]
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(f"{root}{{{','.join(relative_paths)}}}")


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively list each file's ``path``, ``length`` and ``modificationTime`` without reading its contents."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return files_df.select("path", "length", "modificationTime")


def compute_files_fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a fingerprint that changes when a file under the paths is added, removed or rewritten."""
    count, digest = (
        list_files(spark, paths)
        .agg(F.count("*"), F.hex(bit_xor(xxhash64("*"))))
        .first()
    )
    return f"{count} files {digest}"


def compute_input_fingerprint(
    spark: SparkSession, input_dir: str, tables: Sequence[str]
) -> str:
    """Return a fingerprint of the given tables' files, reloads and deliveries."""
    paths, versions = [], []
    for table in tables:
        staged_versions = get_staging_store(spark, input_dir, table).versions()
        versions += (
            staged_versions + get_delivery_store(spark, input_dir, table).versions()
        )
        if not staged_versions:
            paths.append(table_path(input_dir, table))
    return " ".join([compute_files_fingerprint(spark, paths), *versions])
