"""Five-stage pipeline from raw documents to packed training sequences. Each stage reads the previous one's full output.

Every stage takes a session, the documents and the directory of the other tables. All but the last preserve the input
schema and pass extra columns through unchanged. Null and empty texts are dropped in the first stage and duplicate
rows in the third; every stage also accepts such rows, and an empty table, as described in its operator's docstring.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, when

from laneledger.llm.decontamination import find_contamination
from laneledger.llm.frames import unpack_row, pack_row
from laneledger.llm.line_dedup import remove_repeated_lines
from laneledger.llm.near_dedup import drop_near_duplicates
from laneledger.llm.quality_rules import WORD, evaluate_quality
from laneledger.llm.queries import read_table, training_pieces
from laneledger.session import materialize


def _pack_inputs(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select an operator's inputs and pack all non-text columns into ``row``, so its outputs cannot overwrite them."""
    return docs.select(
        "text", *input_cols, pack_row().withField("text", lit("")).alias("row")
    )


def _unpack_with_text(packed_df: DataFrame) -> DataFrame:
    return unpack_row(
        packed_df.select(col("row").withField("text", col("text")).alias("row"))
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that are too short, too repetitive, or outliers in their language and source."""
    return _unpack_with_text(
        evaluate_quality(
            _pack_inputs(docs, "lang", "source"), carry=["text", "row"]
        ).where("kept")
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line passages, and drop the documents left with no words as a result."""
    has_removed_lines = size("removed_lines") > 0
    n_chars = when(has_removed_lines, length("text")).otherwise(col("row.n_chars"))
    deduped_df = remove_repeated_lines(_pack_inputs(docs, "doc_id")).where(
        ~has_removed_lines | col("text").rlike(WORD)
    )
    return _unpack_with_text(
        deduped_df.withColumn("row", col("row").withField("n_chars", n_chars))
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, linked by 80% similarity of five-word shingles."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents in which benchmark passages make up 5% or more of the text."""
    flagged_df = find_contamination(
        _pack_inputs(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_with_text(flagged_df.where(~col("contaminated")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training sequence segments with their token ids; ``sequence_id`` and ``offset`` define their order."""
    return training_pieces(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
