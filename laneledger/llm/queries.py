"""Queries that run the corpus operators with production settings over the full tables in a folder.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    crc32,
    inline,
    length,
    lit,
    sha2,
    sort_array,
    struct,
)

from laneledger.functions.columns import alias_columns
from laneledger.llm.alignment import (
    align_tokens,
    groups_digest,
    count_token_pairs,
    score_links,
)
from laneledger.llm.decontamination import find_contamination
from laneledger.llm.html_text import extract_main_text
from laneledger.llm.lexical_search import rank_documents
from laneledger.llm.line_dedup import remove_repeated_lines
from laneledger.llm.near_dedup import find_near_duplicate_groups
from laneledger.llm.packing import pack_sequences, explode_sequence_pieces
from laneledger.llm.quality_rules import evaluate_quality
from laneledger.llm.quality_vote import fit_quality, score_quality
from laneledger.llm.sharding import assign_shards, duplicate_text_links
from laneledger.llm.sketches import SimilarityConfig
from laneledger.llm.token_files import read_token_files, write_token_files
from laneledger.llm.tokens import tokenizer_path
from laneledger.llm.toxicity import fit_toxicity, score_toxicity
from laneledger.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from laneledger.session import new_scratch_dir
from laneledger.sources.tables import table_path

TOKENIZER, END_ID = "word_bpe_49k.json", 2
ALIGNED_TOKENIZERS = "byte_bpe_50k.json", "piece_bpe_32k.model"
TOXIC_FROM, GOOD_FROM = 0.7, 0.3
SHARDS, RECORD_OVERHEAD_BYTES = 40, 16

BEST_DOCUMENTS_SQL = (
    Path(__file__).with_name("best_documents.sql").read_text(encoding="utf-8")
)

URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def _is_in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def _read_training_labels(
    spark: SparkSession, folder: str, label_col: str, held_out: Column
) -> DataFrame:
    return (
        read_table(spark, folder, "labels")
        .where(~held_out)
        .select("doc_id", col(label_col).alias("label"))
    )


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", *alias_columns(held_out=held_out, score="score", predicted=predicted)
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity. A third of the labels are ``held_out`` for evaluation."""
    docs = read_table(spark, folder, "documents")
    held_out = _is_in_fold(1, 3)
    model = fit_toxicity(docs, _read_training_labels(spark, folder, "toxic", held_out))
    return _select_predictions(score_toxicity(docs, model), held_out, TOXIC_FROM)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality. A fifth of the labels are ``held_out`` for evaluation."""
    docs = read_table(spark, folder, "documents")
    held_out = _is_in_fold(0, 5)
    model = fit_quality(docs, _read_training_labels(spark, folder, "quality", held_out))
    return _select_predictions(score_quality(docs, model), held_out, GOOD_FROM)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word 13-gram overlap with the benchmark and a digest of the matching item IDs."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    item_cols = alias_columns(
        n_items=F.size("item_ids").cast("long"), items_sha256=sha2(item_ids_csv, 256)
    )
    return contamination.select(
        "doc_id", "n_words", "n_hit", *item_cols, "contaminated"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule from ``URL_RULES``. Unmatched pages are allowed."""
    rule_structs = [struct(*map(lit, rule)) for rule in URL_RULES]
    rules = (
        spark.range(1, numPartitions=1)
        .select(inline(array(*rule_structs)))
        .toDF("host", "path", "verdict")
    )
    return apply_url_rules(read_table(spark, folder, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def training_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into 4096-token sequences and return one row per piece, with its ``ids`` and their checksum."""
    pieces = explode_sequence_pieces(
        pack_sequences(docs, tokenizer_path(TOKENIZER), END_ID)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return training_pieces(read_table(spark, folder, "documents")).drop("ids")


def token_file_contents(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    token_dir = output_dir or new_scratch_dir(spark, "tokens")
    write_token_files(
        read_table(spark, folder, "documents"),
        token_dir,
        tokenizer_path(TOKENIZER),
        END_ID,
    )
    return read_token_files(spark, token_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules."""
    evaluated = evaluate_quality(
        read_table(spark, folder, "documents"), carry=["doc_id"]
    )
    return evaluated.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate three-line passages across the corpus, returning each document's cleaned text and removed lines."""
    cleaned = remove_repeated_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return cleaned.withColumn("n_removed", F.size("removed_lines").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    extracted = extract_main_text(read_table(spark, folder, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.85 on three-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, folder, "documents"),
        SimilarityConfig(shingle_words=3, threshold=0.85),
    )


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Align each document's tokens between two tokenizers and score the links by corpus frequency."""
    aligned = align_tokens(
        read_table(spark, folder, "documents"), *map(tokenizer_path, ALIGNED_TOKENIZERS)
    )
    return score_links(
        aligned,
        count_token_pairs(aligned),
        groups_digest(aligned).alias("groups_sha256"),
    )


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's size, checksum and position in 40 row-balanced shards that co-locate duplicate texts."""
    content = coalesce(col("text").cast("binary"), lit(b""))
    size = (length(content) + RECORD_OVERHEAD_BYTES).cast("long")
    records = read_table(spark, folder, "documents").select(
        "doc_id",
        *alias_columns(
            size=size, text_crc32=crc32(content), links=duplicate_text_links()
        ),
    )
    return assign_shards(records, SHARDS, col("links")).select(
        "doc_id",
        "size",
        "text_crc32",
        *alias_columns(
            law=lit("rows"),
            shard="shard",
            slot="slot",
            grown_shard=lit(None).cast("int"),
        ),
    )


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, ranked by BM25."""
    return rank_documents(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
