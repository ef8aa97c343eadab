"""Physical Parquet layout of a table, designed so that reads and later writes can skip most files."""

from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, unix_micros

from laneledger.sources.files import HadoopDirectory

CLOCK, NO_TIME = "_clock", -(2**63)


class TableLayout(NamedTuple):
    """Partitioning by ``partition_by``, optionally with evenly sized files sorted by the ``sorted_by`` key.

    Row groups in a sorted file cover narrow key ranges and have a Bloom filter on the key. The ``clock`` timestamp
    column is duplicated as microseconds in ``CLOCK``, because Spark only pushes a numeric max down to Parquet footers.
    """

    partition_by: Sequence[str] = ()
    sorted_by: str | None = None
    clock: str | None = None
    row_group_bytes: int = 32 * 1024 * 1024

    def write(self, df: DataFrame, directory: str) -> None:
        options = {}
        if self.clock:
            df = df.withColumn(CLOCK, coalesce(unix_micros(self.clock), lit(NO_TIME)))
        if self.sorted_by:
            df = df.hint("rebalance", *self.partition_by).sortWithinPartitions(
                *self.partition_by, self.sorted_by
            )
            options = {
                "parquet.block.size": self.row_group_bytes,
                f"parquet.bloom.filter.enabled#{self.sorted_by}": True,
                "parquet.bloom.filter.adaptive.enabled": True,
                "parquet.bloom.filter.candidates.number": 10,
                # Parquet drops a column's statistics, including its null count, if the min/max strings are too long.
                "parquet.statistics.truncate.length": 64,
            }
        df.write.options(**options).parquet(
            directory, partitionBy=list(self.partition_by)
        )

    def _name_sql(self) -> str:
        """Return a SQL expression for a row's partition name, such as ``year=2025/period=3``."""
        values = (
            f"coalesce(nullif(string(`{name}`), ''), '__HIVE_DEFAULT_PARTITION__')"
            for name in self.partition_by
        )
        return " || '/' || ".join(
            f"'{name}=' || {value}" for name, value in zip(self.partition_by, values)
        )

    def within_sql(self, partitions: Sequence[str] | None) -> str:
        """Return a partition-pruning SQL predicate for the given partitions. None matches all partitions."""
        if not partitions:
            return str(partitions is None)
        literals = (
            "'{}'".format(name.replace("\\", "\\\\").replace("'", "\\'"))
            for name in partitions
        )
        return f"{self._name_sql()} IN ({', '.join(literals)})"

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the names of the partitions that the rows of ``df`` belong to."""
        return [
            name
            for (name,) in df.select(*self.partition_by)
            .distinct()
            .selectExpr(self._name_sql())
            .collect()
        ]

    def partitions_in(self, spark: SparkSession, directory: str) -> dict[str, str]:
        """Map each partition name in a data directory to its path."""
        paths = [directory]
        for _ in self.partition_by:
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in HadoopDirectory(spark, path).names()
            ]
        return {unquote(path.removeprefix(f"{directory}/")): path for path in paths}
