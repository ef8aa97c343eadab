"""Sample a bounded set of labelled texts for training a classifier."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

NUM_HASH_BUCKETS = 2**48


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return up to ``max_examples`` distinct texts with their ``label``, sampled by a hash of ``doc_id``.

    ``labels`` has columns ``doc_id`` and ``label``. Rows with a null id or a label other than 0 or 1 are
    ignored. Conflicting labels for an id or text resolve to 1. An id with several texts uses the first in
    sort order, and null text is treated as empty. ``text_hash`` provides a deterministic sort key.
    """
    valid_labels = labels.where(isnotnull("doc_id") & col("label").isin(0, 1))
    hash_bucket = pmod(xxhash64("doc_id"), lit(NUM_HASH_BUCKETS))
    # Prefilter by hash so the exact limit sorts only about twice the sample size, regardless of the label count.
    approx_id_count = valid_labels.agg(approx_count_distinct("doc_id")).first()[0]
    max_label = F.max(col("label").cast("int")).alias("label")
    sampled_labels = (
        valid_labels.where(
            hash_bucket
            < NUM_HASH_BUCKETS * min(1.0, 2 * max_examples / max(approx_id_count, 1))
        )
        .groupBy("doc_id")
        .agg(max_label)
        .orderBy(hash_bucket, "doc_id")
        .limit(max_examples)
    )
    return (
        docs.select(
            "doc_id", coalesce(col("text").cast("string"), lit("")).alias("text")
        )
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"), max_label)
        .groupBy("text")
        .agg(max_label)
        .withColumn("text_hash", xxhash64("text"))
    )
