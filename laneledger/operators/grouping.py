"""Per-group picks and statistics that never bring a group's rows together in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode_outer,
    floor,
    log2,
    shiftright,
    struct,
    when,
)

from laneledger.functions.columns import ColumnOrName, as_column, alias_columns
from laneledger.session import checkpoint

BUCKETS_PER_DOUBLING = 256


def deduplicate_wide_rows(rows: DataFrame) -> DataFrame:
    """``distinct`` for rows of many columns. Packed into one record, they are copied in one piece."""
    return rows.select(struct("*").alias("row")).distinct().select("row.*")


def spread(rows: DataFrame, *lists: str) -> DataFrame:
    """One row per element of each list, which takes the list's place; null if the list is empty."""
    for name in lists:
        rows = rows.withColumn(name, explode_outer(name))
    return rows


def max_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    first_by: Sequence[ColumnOrName] = (),
    leading: int = 0,
) -> DataFrame:
    """One whole row per key: the greatest by ``first_by`` and then by the other columns, nulls last.

    Every task reduces its own rows before the shuffle, and the pick does not depend on row order. Later
    columns only break ties, so the first ``leading`` can be picked without them: whoever reads only
    those does not pay for the rest.
    """
    values = [name for name in rows.columns if name not in keys]
    ranks = [
        as_column(rank).alias(f"_rank_{place}") for place, rank in enumerate(first_by)
    ]
    picks = (
        {"_all": values, "_leading": values[:leading]} if leading else {"_all": values}
    )
    picked = rows.groupBy(*keys).agg(
        *(F.max(struct(*ranks, *names)).alias(pick) for pick, names in picks.items())
    )
    return picked.select(
        *keys,
        *(f"_leading.{name}" for name in values[:leading]),
        *(f"_all.{name}" for name in values[leading:]),
    )


def compute_group_stats(
    rows: DataFrame, keys: Sequence[str], value: str, above: int
) -> DataFrame:
    """Exact ``count``, ``mean``, ``median``, ``max`` and ``count_above`` of a whole number per group.

    Keys and values must not be null, and values not negative. Equal values are counted first, then
    narrow bands of values. The bands' running total shows which of them hold a group's middle, and
    only those are put in order. No task sees more of a group than its bands, or one band's values.
    """
    number, count = col(value), col("count")
    band = floor(log2(number + 1) * BUCKETS_PER_DOUBLING)
    counts = checkpoint(rows.groupBy(*keys, value).count()).withColumn("band", band)

    group = Window.partitionBy(*keys)
    bands = counts.groupBy(*keys, "band").agg(F.sum(count).alias("count"))
    size = F.sum(count).over(group)
    bands = bands.select(
        "*",
        *alias_columns(
            below=F.sum(count).over(group.orderBy("band")) - count,
            low_middle=shiftright(size + 1, 1),
            high_middle=shiftright(size + 2, 1),
        ),
    )
    holds_middle = (col("below") < col("high_middle")) & (
        col("below") + count >= col("low_middle")
    )
    in_band = Window.partitionBy(*keys, "band").orderBy(value)
    medians = (
        counts.join(bands.where(holds_middle).drop("count"), [*keys, "band"])
        .withColumn("below", col("below") + F.sum(count).over(in_band) - count)
        .where(holds_middle)
        .groupBy(*keys)
        .agg(avg(number).alias("median"))
    )
    totals = counts.groupBy(*keys).agg(
        *alias_columns(
            count=F.sum(count),
            mean=F.sum(number.cast("double") * count) / F.sum(count),
            max=F.max(number),
            count_above=F.sum(when(number > above, count).otherwise(0)),
        )
    )
    return totals.join(medians, list(keys))
