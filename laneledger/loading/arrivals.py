"""Detect new files in the source tables by comparing two file listings."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

FileListing = dict[str, dict[str, str]]


def read_new_files(
    spark: SparkSession,
    previous: FileListing,
    current: FileListing,
    appendable_tables: Collection[str],
) -> dict[str, DataFrame] | None:
    """Read each table's new files. Return None on any change other than files added to ``appendable_tables``."""
    if any(previous[table].items() - files.items() for table, files in current.items()):
        return None
    new_files = {
        table: paths
        for table, files in current.items()
        if (paths := files.keys() - previous[table].keys())
    }
    if new_files.keys() - appendable_tables:
        return None
    return {table: spark.read.parquet(*paths) for table, paths in new_files.items()}
