"""Atomic table publishing: an interrupted job always leaves the last committed result intact.

Spark's overwrite mode deletes a table before it writes the new one. Here every write goes to a new
Parquet directory instead, and a small numbered manifest, written last, lists the current directories.
Nothing is ever deleted: ``StoredTable.superseded`` lists what a retention policy may expire.
"""

import dataclasses
import itertools
import json
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from laneledger.session import run_concurrently, new_scratch_dir
from laneledger.sources.files import HadoopDirectory
from laneledger.sources.key_filter import KeyBloomFilter
from laneledger.sources.layout import TableLayout
from laneledger.sources.schemas import PARTITION_COLUMNS

_BATCH = "_batch"
_REMOVED = "_removed"
_COMMITS = "_commits"

# Struct column of ``StoredTable.history``: the ``batch`` that wrote a record, and ``is_row`` (false for tombstones).
VERSION_COLUMN = "_version"


@dataclasses.dataclass(frozen=True)
class Manifest:
    """One table version: a base snapshot, the upserts since then (oldest first), and the table's catalog views.

    Once individual partitions are rewritten, ``partitions`` maps each to its directory and ``full_copy`` is the latest.
    A manifest with a ``commit`` ID only becomes visible once the table's store has the matching commit marker.
    """

    number: int
    stamp: str | None
    schema: dict
    partition_by: list[str]
    full_copy: str
    keys: Sequence[str] = ()
    upserts: Sequence[str] = ()
    views: Sequence[str] = ()
    partitions: dict[str, str] | None = None
    file_layout: dict = dataclasses.field(default_factory=dict)
    commit: str | None = None

    @property
    def folders(self) -> list[str]:
        return [self.full_copy, *self.upserts]

    @property
    def layout(self) -> TableLayout:
        return TableLayout(self.partition_by, **self.file_layout)

    @property
    def copies(self) -> dict[str, list[str] | None]:
        """The base snapshot's directories, each mapped to its active partitions (None means all)."""
        partitions_by_dir = {}
        for partition, directory in (self.partitions or {}).items():
            partitions_by_dir.setdefault(directory, []).append(partition)
        return partitions_by_dir | {self.full_copy: None}


class StoredTable:
    """A merge-on-read table in its own directory, with one writer at a time and any number of readers.

    An upsert writes only its own rows, and readers merge them with the latest base snapshot. There are
    never more than ``max_upserts`` upsert directories to read.
    """

    def __init__(self, spark: SparkSession, directory: str, max_upserts: int = 16):
        self.spark = spark
        self.folder = str(directory).rstrip("/")
        self.max_upserts = max_upserts
        self._manifests = HadoopDirectory(spark, f"{self.folder}/_manifests")
        self._last_seen = max(
            (int(name.removesuffix(".json")) for name in self._manifests.names()),
            default=0,
        )

    def exists(self) -> bool:
        return self._current() is not None

    def stamp(self) -> str | None:
        """Return the last committed write's idempotency token, which lets a restarted job detect completed work."""
        manifest = self._current()
        return manifest and manifest.stamp

    def version(self) -> str | None:
        """Return an identifier for the table's current contents that is unique across all writes."""
        manifest = self._current()
        return manifest and manifest.folders[-1]

    def read(self) -> DataFrame:
        manifest = self._current()
        if manifest is None:
            raise FileNotFoundError(f"No table has been published in {self.folder}")
        schema = StructType.fromJson(manifest.schema)
        df = self._full_copy(manifest)
        if manifest.upserts:
            older_df, latest_df = (
                self._changes(manifest, dirs)
                for dirs in (manifest.upserts[:-1], manifest.upserts[-1:])
            )
            df = df.unionByName(
                older_df.where(~col(_REMOVED)), allowMissingColumns=True
            )
            # Rows from the latest upsert cannot be superseded, so they bypass the join.
            df = _drop_superseded_rows(
                df, older_df.union(latest_df), manifest.keys
            ).unionByName(latest_df.where(~col(_REMOVED)))
        return df.selectExpr(*(f"`{name}`" for name in schema.names))

    def history(self) -> DataFrame:
        """Read current and superseded rows without a join, each tagged with its ``VERSION_COLUMN``.

        A key's current rows are those with its highest version, unless that version is a tombstone.
        Useful for readers that already group and join by the key and can resolve the version in the same pass.
        """
        manifest = self._current()
        if manifest is None:
            raise FileNotFoundError(f"No table has been published in {self.folder}")
        df = self._full_copy(manifest).withColumns(
            {_REMOVED: lit(False), _BATCH: lit(0)}
        )
        if manifest.upserts:
            df = df.unionByName(self._changes(manifest, manifest.upserts))
        version = struct(col(_BATCH).alias("batch"), (~col(_REMOVED)).alias("is_row"))
        return df.withColumn(VERSION_COLUMN, version).drop(_REMOVED, _BATCH)

    def folders(self) -> list[str]:
        """List the data directories that hold the current rows. They may also contain superseded rows."""
        manifest = self._current()
        return [
            f"{self.folder}/{name}" for name in (*manifest.copies, *manifest.upserts)
        ]

    def partition_paths(self, in_use: bool = True) -> list[str]:
        """List the base snapshot's active partition paths, or the superseded ones if ``in_use`` is false."""
        manifest = self._current()
        return [
            path
            for directory, active_partitions in manifest.copies.items()
            for name, path in manifest.layout.partitions_in(
                self.spark, f"{self.folder}/{directory}"
            ).items()
            if (active_partitions is None or name in active_partitions) == in_use
        ]

    def pending_keys(self) -> DataFrame | None:
        """Return the keys in uncompacted upserts, or None if there are no such upserts."""
        manifest = self._current()
        return (
            self._changes(manifest, manifest.upserts).select(*manifest.keys)
            if manifest and manifest.upserts
            else None
        )

    def compact(self) -> None:
        """Merge the upserts into the base snapshot, rewriting only the affected partitions."""
        manifest = self._current()
        if not manifest.upserts:
            return
        number = manifest.number + 1
        layout = manifest.layout
        partitions = None
        affected_partitions = self._touched(manifest) if manifest.partition_by else None
        output_dir = self._write(
            self.read().where(layout.within_sql(affected_partitions)), number, layout
        )
        if manifest.partition_by:
            old_partitions, new_partitions = (
                dict.fromkeys(
                    layout.partitions_in(self.spark, f"{self.folder}/{directory}"),
                    directory,
                )
                for directory in (manifest.full_copy, output_dir)
            )
            partitions = {
                name: directory
                for name, directory in (manifest.partitions or old_partitions).items()
                if name not in affected_partitions
            }
            partitions |= new_partitions
        self._publish(
            dataclasses.replace(
                manifest,
                number=number,
                full_copy=output_dir,
                upserts=(),
                partitions=partitions,
            )
        )

    def as_sql(self) -> str:
        """Return a SQL query that reads the current rows from any session."""
        dtypes = self.read().dtypes
        manifest = self._current()

        def build_select(directory: str, metadata_sql: str) -> str:
            path = HadoopDirectory(self.spark, f"{self.folder}/{directory}")
            active_partitions = manifest.copies.get(directory)
            has_files = bool(path.names())
            columns = (
                f"CAST({f'`{name}`' if has_files else 'NULL'} AS {dtype}) AS `{name}`"
                for name, dtype in dtypes
            )
            source = f"FROM parquet.`{path.uri()}` WHERE {manifest.layout.within_sql(active_partitions)}"
            return f"SELECT {', '.join(columns)}{metadata_sql} {source if has_files else 'WHERE false'}"

        def build_union(directories: Iterable[str], metadata_sql: str = "") -> str:
            return " UNION ALL ".join(
                build_select(directory, metadata_sql) for directory in directories
            )

        if not manifest.upserts:
            return build_union(manifest.copies)
        changes_sql = build_union(manifest.upserts, f", {_REMOVED}, {_BATCH}")
        join_key = f"struct({', '.join(f'`{name}`' for name in manifest.keys)})"
        return (
            f"SELECT * EXCEPT ({_REMOVED}, {_BATCH}, _key, _last)"
            f" FROM ({changes_sql} UNION ALL {build_union(manifest.copies, ', false, NULL')})"
            f" LEFT JOIN (SELECT {join_key} AS _key, max({_BATCH}) AS _last FROM ({changes_sql}) GROUP BY 1) ON {join_key} = _key"
            f" WHERE {_BATCH} <=> _last AND NOT {_REMOVED}"
        )

    def share(self, view: str) -> None:
        """Expose the table as a catalog view that is refreshed after every write."""
        manifest = self._current()
        if manifest is None:
            raise FileNotFoundError(f"No table has been published in {self.folder}")
        self._point(view)
        self._publish(
            dataclasses.replace(
                manifest,
                number=manifest.number + 1,
                views=sorted({*manifest.views, view}),
            )
        )

    def replace(
        self,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        stamp: str | None = None,
        **file_layout,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and read it back. Extra keyword arguments are passed to ``TableLayout``."""
        self._publish(self._new_copy(df, partition_by, stamp, file_layout))
        return self.read()

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        *,
        clear: DataFrame | None = None,
        stamp: str | None = None,
    ) -> None:
        """Upsert ``df``, replacing all stored rows with the same keys under null-safe equality.

        A key may have several rows. Stored rows for the keys in ``clear`` are deleted even if ``df``
        has no replacement for them. The operation is idempotent.
        """
        manifest = self._current()
        if manifest is None:
            self.replace(df, stamp=stamp)
            return
        if manifest.upserts and manifest.keys != list(keys):
            raise ValueError(
                f"The table in {self.folder} is keyed by {', '.join(manifest.keys)}"
            )
        if len(manifest.upserts) >= self.max_upserts:
            self._merge_newest(manifest)
            manifest = self._current()

        number = manifest.number + 1
        target_schema = StructType.fromJson(manifest.schema)
        changes_df = (
            df.select(*target_schema.names)
            .to(target_schema.toNullable())
            .withColumn(_REMOVED, lit(False))
        )
        if clear is not None:
            changes_df = changes_df.unionByName(
                clear.select(*keys, lit(True).alias(_REMOVED)), allowMissingColumns=True
            )
        upserts = [
            *manifest.upserts,
            self._write(changes_df.withColumn(_BATCH, lit(number)), number),
        ]
        self._publish(
            dataclasses.replace(
                manifest, number=number, stamp=stamp, keys=list(keys), upserts=upserts
            )
        )

    def superseded(self) -> list[str]:
        """List the directories left by earlier versions and incomplete writes."""
        manifest = self._current()
        if manifest is None:
            return []
        data_dirs = filter(
            re.compile("[0-9]{10}-[0-9a-f]{12}").fullmatch,
            HadoopDirectory(self.spark, self.folder).names(),
        )
        candidates = {
            f"{self.folder}/{name}"
            for name in data_dirs
            if int(name[:10]) <= manifest.number
        }
        return sorted(
            candidates.difference(self.folders()).union(
                self.partition_paths(in_use=False)
            )
        )

    def _new_copy(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        stamp: str | None,
        file_layout: dict,
    ) -> Manifest:
        manifest = self._current()
        number = self._last_seen + 1
        views = manifest.views if manifest else ()
        output_dir = self._write(df, number, TableLayout(partition_by, **file_layout))
        schema = df.schema.jsonValue()
        return Manifest(
            number,
            stamp,
            schema,
            [*partition_by],
            output_dir,
            views=views,
            file_layout=file_layout,
        )

    def _full_copy(self, manifest: Manifest) -> DataFrame:
        def read_partitions(
            directory: str, active_partitions: list[str] | None
        ) -> DataFrame:
            df = self.spark.read.schema(StructType.fromJson(manifest.schema)).parquet(
                f"{self.folder}/{directory}"
            )
            return df.where(manifest.layout.within_sql(active_partitions))

        return reduce(
            DataFrame.unionByName,
            itertools.starmap(read_partitions, manifest.copies.items()),
        )

    def _touched(self, manifest: Manifest) -> list[str]:
        """Find the partitions with an old or new row for a changed key, reading only key and partition columns."""
        changes_df = self._changes(manifest, manifest.upserts)
        join_key = struct(*manifest.keys).alias("_key")
        candidates_df = KeyBloomFilter(changes_df.select(*manifest.keys))(
            self._full_copy(manifest)
        )
        replaced_df = candidates_df.select(join_key, *manifest.partition_by).join(
            changes_df.select(join_key), "_key", "left_semi"
        )
        added_df = changes_df.where(~col(_REMOVED)).select(*manifest.partition_by)
        return manifest.layout.partitions_of(replaced_df.drop("_key").union(added_df))

    def _merge_newest(self, manifest: Manifest) -> None:
        """Run size-tiered compaction, starting at the oldest directory no larger than all newer ones combined.

        A large table is therefore only rewritten once its accumulated changes match it in size.
        """
        sizes = HadoopDirectory(self.spark, self.folder).sizes(manifest.folders)
        eligible_indices = (
            index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
        )
        start = next(eligible_indices, len(sizes) - 2)
        if start == 0:
            self.compact()
            return
        number = manifest.number + 1
        changes_df = self._changes(manifest, manifest.folders[start:])
        merged_dir = self._write(
            _drop_superseded_rows(changes_df, changes_df, manifest.keys), number
        )
        self._publish(
            dataclasses.replace(
                manifest,
                number=number,
                upserts=[*manifest.folders[1:start], merged_dir],
            )
        )

    def _changes(self, manifest: Manifest, upserts: Sequence[str]) -> DataFrame:
        schema = (
            StructType.fromJson(manifest.schema)
            .add(_REMOVED, "boolean")
            .add(_BATCH, "integer")
        )
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{name}" for name in upserts)
        )

    def _current(self) -> Manifest | None:
        while self._manifests.has(f"{self._last_seen + 1:010d}.json"):
            self._last_seen += 1
        for number in range(self._last_seen, 0, -1):
            manifest = Manifest(
                **json.loads(self._manifests.read_text(f"{number:010d}.json"))
            )
            if not manifest.commit or self._manifests.has(
                f"../../{_COMMITS}/{manifest.commit}"
            ):
                return dataclasses.replace(manifest, number=self._last_seen)
        return None

    def _publish(self, manifest: Manifest) -> None:
        self._manifests.create_text(
            f"{manifest.number:010d}.json", json.dumps(dataclasses.asdict(manifest))
        )
        for view in manifest.views:
            self._point(view)

    def _point(self, view: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {self.as_sql()}")

    def _write(
        self, df: DataFrame, number: int, layout: TableLayout = TableLayout()
    ) -> str:
        name = f"{number:010d}-{uuid.uuid4().hex[:12]}"
        layout.write(df, f"{self.folder}/{name}")
        return name


def _drop_superseded_rows(
    df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep each key's rows from its latest batch in ``changes_df``, or all its rows if the key is unchanged."""
    join_key = struct(*keys)
    latest_batches_df = (
        changes_df.groupBy(*keys)
        .agg(F.max(_BATCH).alias("_last"))
        .select(join_key.alias("_key"), "_last")
    )
    is_latest = col(_BATCH).eqNullSafe(col("_last"))
    return (
        df.join(latest_batches_df, join_key == col("_key"), "left")
        .where(is_latest)
        .drop("_key", "_last")
    )


class Store:
    """A job's output location: one directory per table, each also published as a view of the same name.

    If no directory is given, outputs go to a new one under the cluster's shared directory.
    """

    def __init__(self, spark: SparkSession, directory: str | None = None):
        self.spark = spark
        self.folder = (
            str(directory).rstrip("/") if directory else new_scratch_dir(spark, "store")
        )

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{name}")

    def names(self) -> list[str]:
        """List the tables published in this store."""
        return [
            name
            for name in HadoopDirectory(self.spark, self.folder).names()
            if self.table(name).exists()
        ]

    def versions(self) -> list[str]:
        return [self.table(name).version() for name in self.names()]

    def full_copies(self) -> list[str]:
        """List each table's current snapshot directory. Only valid for stores whose tables are always overwritten."""
        return [
            f"{self.folder}/{name}/{self.table(name).version()}"
            for name in self.names()
        ]

    def read_all(self) -> DataFrame:
        """Union all tables, for a store whose tables are parts of a single source."""
        return reduce(
            DataFrame.unionByName, (self.table(name).read() for name in self.names())
        )

    def open(self, name: str) -> DataFrame:
        """Read the table's current rows and register them as a temp view of the same name."""
        return register_view(self.table(name).read(), name)

    def share(self, name: str, database: str) -> None:
        """Keep the catalog view ``<database>.<name>`` in sync with the table, for other sessions and tools."""
        self.table(name).share(f"{database}.`{name}`")

    def publish(
        self, name: str, df: DataFrame, *, stamp: str | None = None
    ) -> DataFrame:
        """Overwrite the table, then read it back and register it as a temp view."""
        stored_df = self.table(name).replace(
            df, partition_by=PARTITION_COLUMNS.get(name, ()), stamp=stamp
        )
        return register_view(stored_df, name)

    def replace_together(self, dfs_by_table: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables atomically: if interrupted, either all of them have changed or none."""
        tables = {name: self.table(name) for name in dfs_by_table}
        commit_id = uuid.uuid4().hex
        manifests = run_concurrently(
            self.spark,
            lambda name: tables[name]._new_copy(dfs_by_table[name], (), None, {}),
            tables,
        )
        for table, manifest in zip(tables.values(), manifests):
            table._publish(dataclasses.replace(manifest, commit=commit_id))
        HadoopDirectory(self.spark, f"{self.folder}/{_COMMITS}").create_text(
            commit_id, ""
        )
        for table, manifest in zip(tables.values(), manifests):
            for view in manifest.views:
                table._point(view)

    def publish_once(
        self, name: str, build: Callable[[], DataFrame], *, stamp: str
    ) -> DataFrame:
        """Like ``publish``, but reuse the table if it was already committed with the same ``stamp``."""
        return (
            self.open(name)
            if self.table(name).stamp() == stamp
            else self.publish(name, build(), stamp=stamp)
        )


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as the temp view ``name``, replacing any existing view, and return it."""
    df.createOrReplaceTempView(name)
    return df
