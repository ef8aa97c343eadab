"""BM25 ranking of all documents for each query item, using integer arithmetic for deterministic results.

A document's score depends only on its *bag* (the frequencies of the query terms in it) and a length normalization
factor. Documents that match on both form an equivalence *class* and get the same score for every item, whether or
not they are duplicates.

1. A single scan converts each text to its bag. Corpus statistics are computed from the bags.
2. Bags are grouped by hash and verified byte for byte. Duplicates are combined map-side.
3. Each class is scored once against an inverted index of the items, and each task keeps only its top classes per item.
4. Only the top classes are expanded into their member documents, by ascending ``doc_id``.

The index is broadcast, so items are scored in blocks of bounded size. The other steps need only the items' vocabulary,
which grows far more slowly, so they run once for all blocks whose terms fit in one broadcast. Document text is never
shuffled or materialized.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from laneledger.functions.columns import alias_columns
from laneledger.llm import ragged
from laneledger.llm.frames import broadcast_record, apply_text_udf, iter_text_slices
from laneledger.llm.tokens import get_doc_id_type
from laneledger.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    split_words,
    make_translation_table,
)
from laneledger.operators.joins import look_up
from laneledger.session import materialize

TERM_RULE = make_translation_table(NOT_ALPHANUMERIC, fold_case=True)
BAG_ENTRY_DTYPE = np.dtype([("term", "<u4"), ("count", "<u4")])
CLASS_KEY_COLUMNS = ["bag_hash", "length_factor", "bag"]

BLOCK_BYTES, BYTES_PER_ITEM = 8 * 1024 * 1024, 64
MAX_SCORE_MATRIX_CELLS = 500_000

# Large enough for over a million distinct terms.
MAX_VOCABULARY_BYTES = 16 * 1024 * 1024


class RankingConfig(NamedTuple):
    """Number of documents to return per item, and the BM25 parameters ``k1`` (in tenths) and ``b`` (in hundredths)."""

    top: int = 10
    k1_tenths: int = 8
    b_percent: int = 75


class ItemIndex(NamedTuple):
    """Inverted index of the query items.

    The postings for term ``t`` are at ``bounds[t]:bounds[t + 1]``. Each holds an item and the term's IDF weight
    multiplied by its frequency in that item.
    """

    bounds: np.ndarray
    items: np.ndarray
    weights: np.ndarray
    item_count: int


def _lookup_term_ids(words: TokenizedTexts, vocabulary: pa.BinaryArray) -> np.ndarray:
    """Return each word's vocabulary index, or -1. The hash table is built on the words, as their number is bounded."""
    word_codes = (
        pc.index_in(vocabulary, value_set=words.spellings).fill_null(-1).to_numpy()
    )
    term_ids = np.full(len(words.spellings), -1, np.int32)
    term_ids[word_codes[word_codes >= 0]] = np.flatnonzero(word_codes >= 0)
    return term_ids[words.codes]


def build_term_bags(texts: pa.Array, vocabulary: pa.BinaryArray) -> pa.StructArray:
    """Return each text's ``n_terms`` and ``bag``: one packed ``BAG_ENTRY_DTYPE`` per matched term, in vocabulary order."""
    words = split_words(texts, TERM_RULE)
    vocab_size = max(len(vocabulary), 1)
    term_ids = _lookup_term_ids(words, vocabulary)
    flat_indices, counts = np.unique(
        (ragged.parent_indices(words.bounds) * vocab_size + term_ids)[term_ids >= 0],
        return_counts=True,
    )
    entries = np.empty(len(flat_indices), BAG_ENTRY_DTYPE)
    entries["term"], entries["count"] = flat_indices % vocab_size, counts
    bags = ragged.to_binary(
        entries.view(np.uint64),
        np.searchsorted(flat_indices, np.arange(len(words.bounds)) * vocab_size),
    )
    return pa.StructArray.from_arrays([words.counts(), bags], ["n_terms", "bag"])


def _count_document_frequencies(bags: DataFrame, term_count: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(term_count, np.int64)
        for batch in batches:
            doc_counts += np.bincount(
                ragged.from_binary(batch["bag"], BAG_ENTRY_DTYPE)[0]["term"],
                minlength=term_count,
            )
        seen_terms = np.flatnonzero(doc_counts)
        yield pa.record_batch({"term": seen_terms, "holders": doc_counts[seen_terms]})

    totals = (
        bags.select("bag")
        .mapInArrow(count_partition, "term long, holders long")
        .groupBy("term")
        .sum("holders")
        .toArrow()
    )
    frequencies = np.zeros(term_count, np.int64)
    frequencies[totals[0].to_numpy()] = totals[1].to_numpy()
    return frequencies


def _compute_idf_weights(frequencies: np.ndarray, document_count: int) -> np.ndarray:
    inverse_freqs = (
        (2 * document_count + 2) / (2 * doc_freq + 1)
        for doc_freq in frequencies.tolist()
    )
    return np.array(
        [math.floor(1000 * math.log(inverse_freq)) for inverse_freq in inverse_freqs],
        np.int64,
    )


def _tokenize_items(items: pa.Table) -> TokenizedTexts:
    return split_words(items["text"].combine_chunks(), TERM_RULE)


def _build_item_index(
    terms: TokenizedTexts, vocabulary: pa.BinaryArray, idf_weights: np.ndarray
) -> ItemIndex:
    item_count = max(len(terms.counts()), 1)
    occurrences = _lookup_term_ids(terms, vocabulary).astype(
        np.int64
    ) * item_count + ragged.parent_indices(terms.bounds)
    flat_indices, term_freqs = np.unique(occurrences, return_counts=True)
    term_ids, item_indices = np.divmod(flat_indices, item_count)
    return ItemIndex(
        np.searchsorted(term_ids, np.arange(len(idf_weights) + 1)),
        item_indices,
        term_freqs * idf_weights[term_ids],
        item_count,
    )


def _iter_bm25_scores(
    classes: pa.RecordBatch, index: ItemIndex, ranking: RankingConfig
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield chunks of classes with their score matrices, which have one row per class and one column per item."""
    entries, bounds = ragged.from_binary(classes["bag"], BAG_ENTRY_DTYPE)
    class_indices = ragged.parent_indices(bounds)
    term_freqs = entries["count"].astype(np.int64)
    length_norm = ranking.k1_tenths * classes["length_factor"].to_numpy()[class_indices]
    saturated_tf = 1_000_000_000 * term_freqs // (1000 * term_freqs + length_norm)
    posting_starts = index.bounds[entries["term"]]
    posting_counts = index.bounds[entries["term"] + 1] - posting_starts
    for chunk in ragged.chunk_by_size(
        ragged.segment_sums(posting_counts, bounds) + index.item_count,
        MAX_SCORE_MATRIX_CELLS,
    ):
        entry_slice = slice(bounds[chunk.start], bounds[chunk.stop])
        postings = ragged.concat_ranges(
            posting_starts[entry_slice], posting_counts[entry_slice]
        )
        flat_indices = (
            np.repeat(
                (class_indices[entry_slice] - chunk.start) * index.item_count,
                posting_counts[entry_slice],
            )
            + index.items[postings]
        )
        scores = np.zeros((chunk.stop - chunk.start) * index.item_count, np.int64)
        np.add.at(
            scores,
            flat_indices,
            np.repeat(saturated_tf[entry_slice], posting_counts[entry_slice])
            * index.weights[postings],
        )
        yield classes[chunk], scores.reshape(-1, index.item_count)


def _top_classes_per_partition(
    batches: Iterator[pa.RecordBatch], index: ItemIndex, ranking: RankingConfig
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's top classes for each item, ordered by score and then by minimum ``doc_id``.

    This pruning is safe: each higher-ranked class contains a higher-ranked document, so a document can only be in
    the top N if its class is.
    """
    min_scores, candidates = np.ones(index.item_count, np.int64), []

    def prune_candidates() -> pa.Table:
        sort_keys = [
            ("item", "ascending"),
            ("score", "descending"),
            ("doc_id", "ascending"),
        ]
        ranked = pa.concat_tables(candidates).sort_by(sort_keys)
        items = ranked["item"].to_numpy()
        ranks = np.arange(len(items)) - np.searchsorted(items, items) + 1
        min_scores[items[ranks == ranking.top]] = ranked["score"].to_numpy()[
            ranks == ranking.top
        ]
        return ranked.filter(ranks <= ranking.top)

    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["bag"])
    ):
        for classes, scores in _iter_bm25_scores(chunk, index, ranking):
            rows, items = np.nonzero(scores >= min_scores)
            id_columns = {
                name: classes[name].take(rows) for name in ("doc_id", "class_id")
            }
            candidates.append(
                pa.table({"item": items, "score": scores[rows, items], **id_columns})
            )
            if (
                sum(map(len, candidates)) + len(candidates) ** 2
                > 2 * ranking.top * index.item_count
            ):
                candidates = [prune_candidates()]
    if candidates:
        yield from prune_candidates().to_batches()


def _top_n_per_key(df: DataFrame, n: int, key: str, *order_by) -> DataFrame:
    """Return the top ``n`` rows per key with their ``rank``. Spark applies the limit in each task before the shuffle."""
    window_spec = Window.partitionBy(key).orderBy(*order_by, asc_nulls_last("doc_id"))
    return df.withColumn("rank", row_number().over(window_spec)).where(col("rank") <= n)


def _get_class_members(bags: DataFrame, top_classes: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` documents of each top class. A ``class_id`` is the ``row`` id of one of its members."""
    representative_ids = materialize(
        top_classes.select(col("class_id").alias("row")).distinct()
    )
    class_keys = look_up(bags, representative_ids, "row", "left_semi").select(
        col("row").alias("class_id"), *CLASS_KEY_COLUMNS
    )
    members = look_up(bags, materialize(class_keys), CLASS_KEY_COLUMNS, "inner").select(
        "class_id", "doc_id"
    )
    return _top_n_per_key(members, n, "class_id").drop("rank")


def _top_classes_per_item(
    classes: DataFrame,
    index: ItemIndex,
    item_ids: pa.ChunkedArray,
    ranking: RankingConfig,
) -> DataFrame:
    """Return the top classes for each ``item`` in one block, with ``score`` and ``item_id``."""
    get_index = broadcast_record(classes.sparkSession, index)
    candidates = classes.mapInArrow(
        lambda batches: _top_classes_per_partition(batches, get_index(), ranking),
        f"item long, score long, doc_id {get_doc_id_type(classes)}, class_id long",
    )
    item_id_lookup = classes.sparkSession.createDataFrame(
        pa.table({"item": np.arange(len(item_ids)), "item_id": item_ids})
    )
    top_classes = look_up(
        _top_n_per_key(candidates, ranking.top, "item", desc("score")),
        item_id_lookup,
        "item",
        "inner",
    )
    return materialize(top_classes.select("item", "item_id", "score", "class_id"))


def _search_item_blocks(
    docs: DataFrame,
    vocabulary: pa.BinaryArray,
    blocks: list[DataFrame],
    ranking: RankingConfig,
) -> DataFrame:
    """Rank documents for the item blocks in a single scan of the texts. The vocabulary must cover all their terms."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    bag_struct = apply_text_udf(
        lambda texts: build_term_bags(texts, broadcast_vocab.value),
        "n_terms long, bag binary",
    ).alias("reduced")
    # Materialize the generated ids so that a task retry cannot change them.
    row_id = monotonically_increasing_id().alias("row")
    bags = materialize(
        docs.select("doc_id", bag_struct).select("doc_id", "reduced.*", row_id),
        compression="zstd",
    )

    document_count, total_terms = bags.agg(
        count_if(col("n_terms") > 0), F.sum("n_terms")
    ).first()
    relative_length = expr(
        f"({ranking.b_percent} * n_terms * {document_count}L) div {total_terms or 1}L"
    )
    bags = bags.where(length("bag") > 0).withColumn(
        "length_factor", 100 - ranking.b_percent + relative_length
    )
    bags = bags.withColumn("bag_hash", xxhash64("length_factor", "bag"))
    idf_weights = _compute_idf_weights(
        _count_document_frequencies(bags, len(vocabulary)), document_count
    )
    classes = bags.groupBy(*CLASS_KEY_COLUMNS).agg(
        *alias_columns(doc_id=F.min("doc_id"), class_id=F.min("row"))
    )
    if len(blocks) > 1:
        classes = materialize(classes, compression="zstd")

    def search_block(block_index: int) -> DataFrame:
        items = blocks[block_index].toArrow()
        block_results = _top_classes_per_item(
            classes,
            _build_item_index(_tokenize_items(items), vocabulary, idf_weights),
            items["item_id"],
            ranking,
        )
        return block_results.withColumn("item", col("item") * len(blocks) + block_index)

    top_classes = reduce(DataFrame.union, map(search_block, range(len(blocks))))
    scored_docs = look_up(
        _get_class_members(bags, top_classes, ranking.top),
        top_classes,
        "class_id",
        "inner",
    )
    return _top_n_per_key(scored_docs, ranking.top, "item", desc("score")).select(
        "item_id", "rank", "doc_id", "score"
    )


def _split_item_blocks(items: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and hash-partition them into blocks that exceed ``block_bytes`` by at most one item."""
    items = materialize(items.select("item_id", col("text").cast("string")).distinct())
    item_bytes, block_count = coalesce(octet_length("text"), lit(0)) + BYTES_PER_ITEM, 1
    while True:
        block = pmod(xxhash64("item_id", "text"), lit(block_count))
        block_sizes = items.groupBy(block).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("load")
        )
        largest_size = block_sizes.agg(F.max("load")).first()[0] or 0
        if largest_size <= block_bytes:
            return [
                items.where(block == block_index) for block_index in range(block_count)
            ]
        block_count = math.ceil(block_count * 1.1 * largest_size / block_bytes)


def _group_blocks_by_scan(
    blocks: list[DataFrame], vocabulary_bytes: int
) -> Iterator[tuple[pa.BinaryArray, list[DataFrame]]]:
    """Yield ``(vocabulary, blocks)`` for each scan. Only a single-block vocabulary can exceed ``vocabulary_bytes``."""
    vocabulary = pa.array([], pa.binary())
    scan_blocks = []
    for block in blocks:
        block_vocab = _tokenize_items(block.select("text").toArrow()).spellings
        merged_vocab = pa.concat_arrays([vocabulary, block_vocab]).unique()
        if scan_blocks and merged_vocab.nbytes > vocabulary_bytes:
            yield vocabulary, scan_blocks
            merged_vocab, scan_blocks = block_vocab, []
        vocabulary = merged_vocab
        scan_blocks = [*scan_blocks, block]
    yield vocabulary, scan_blocks


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    ranking: RankingConfig = RankingConfig(),
    block_bytes: int = BLOCK_BYTES,
    vocabulary_bytes: int = MAX_VOCABULARY_BYTES,
) -> DataFrame:
    """Return the top documents for each query item (``item_id``, ``text``).

    The output columns are ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Texts are never truncated.
    Scores are BM25 scaled by one billion, with each term weighted by its frequency in the item. Only positive
    scores are returned, and ties are broken by ascending ``doc_id``, nulls last.

    Null and empty texts have no terms: such documents are excluded from the corpus statistics, and such items produce
    no rows. Empty input also produces no rows. Every row of ``docs`` counts as a document, including duplicates. Items
    are deduplicated, and distinct texts with the same or a null id are ranked separately. No other columns are read,
    so their names cannot conflict.
    """
    scans = _group_blocks_by_scan(
        _split_item_blocks(items, block_bytes), vocabulary_bytes
    )
    return reduce(
        DataFrame.union,
        (
            _search_item_blocks(docs, vocabulary, blocks, ranking)
            for vocabulary, blocks in scans
        ),
    )
