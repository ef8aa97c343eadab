"""Quality scoring with a k-nearest neighbours (k-NN) classifier in a latent semantic space.

Features are words, word shapes (``Aa,`` for ``Hello,``) and repetition indicators, hashed into a fixed number
of columns. A truncated SVD of the labelled sample's term weights defines the latent space. The sample's
vectors are broadcast, and each task computes the exact cosine similarity between its documents and every
sample vector, one block at a time. Scoring requires no shuffle.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from laneledger.llm import ragged
from laneledger.llm.examples import sample_labelled_texts
from laneledger.llm.frames import broadcast_record, apply_text_udf
from laneledger.llm.words import (
    WHITE_SPACE,
    TokenizedTexts,
    hashes,
    mix64,
    shingle_hashes,
    split_words,
    make_translation_table,
)

WORD_RULE = make_translation_table(WHITE_SPACE, fold_case=False)

# Map uppercase letters to "A", digits to "0", and lowercase letters and non-ASCII bytes to "a". Keep punctuation.
SHAPE_RULE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)

WORD_COLUMNS, SHAPE_COLUMNS = 768, 253
FRESH, IN_REPEATED_PHRASE, SAME_AS_LAST = range(
    WORD_COLUMNS + SHAPE_COLUMNS, WORD_COLUMNS + SHAPE_COLUMNS + 3
)
NUM_FEATURES = SAME_AS_LAST + 1
PHRASE_WORDS = 3

TEXTS_PER_BLOCK = 256

# Cosine similarities within this tolerance are treated as ties.
EPSILON = 1e-9


class QualityModel(NamedTuple):
    """The latent axes (one per column) and the labelled examples as unit vectors in the latent space."""

    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def _to_word_shapes(vocabulary: pa.BinaryArray) -> pa.BinaryArray:
    """Apply ``SHAPE_RULE`` to each word and collapse runs of the same character."""
    data, bounds = ragged.from_binary(vocabulary, np.uint8)
    data = np.frombuffer(data.tobytes().translate(SHAPE_RULE), np.uint8)
    is_run_start = np.diff(data, prepend=0) != 0
    is_run_start[bounds[:-1]] = True
    return ragged.to_binary(
        data[is_run_start], ragged.lengths_to_bounds(is_run_start)[bounds]
    )


def _repetition_terms(words: TokenizedTexts, text_indices: np.ndarray) -> np.ndarray:
    """Classify each word as new, the end of a phrase repeated within its text, or a repeat of the previous word."""
    word_keys = mix64(text_indices << 32 | words.codes)
    phrase_hashes = shingle_hashes(word_keys, PHRASE_WORDS)
    order = np.argsort(phrase_hashes, kind="stable")
    terms = np.full(len(word_keys), FRESH)
    terms[order[1:][np.diff(phrase_hashes[order]) == 0] + PHRASE_WORDS - 1] = (
        IN_REPEATED_PHRASE
    )
    terms[1:][np.diff(word_keys) == 0] = SAME_AS_LAST
    return terms


def compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return one L2-normalized row of square-root term frequencies per text, or zeros if it has no words."""
    words = split_words(texts, WORD_RULE)
    text_indices = ragged.parent_indices(words.bounds)
    lowercased = pc.ascii_lower(words.spellings.view(pa.string())).view(pa.binary())
    shapes = _to_word_shapes(words.spellings).dictionary_encode()
    word_terms = (hashes(lowercased) % WORD_COLUMNS).astype(np.int64)
    shape_terms = (
        WORD_COLUMNS
        + (hashes(shapes.dictionary) % SHAPE_COLUMNS).astype(np.int64)[shapes.indices]
    )
    counts = sum(
        np.bincount(
            text_indices * NUM_FEATURES + terms, minlength=len(texts) * NUM_FEATURES
        )
        for terms in (
            word_terms[words.codes],
            shape_terms[words.codes],
            _repetition_terms(words, text_indices),
        )
    )
    return _normalize_rows(np.sqrt(counts.reshape(len(texts), NUM_FEATURES)))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=np.zeros_like(matrix), where=norms > EPSILON)


def _split_into_blocks(texts: pa.Array) -> list[pa.Array]:
    return [
        texts[start : start + TEXTS_PER_BLOCK]
        for start in range(0, len(texts), TEXTS_PER_BLOCK)
    ]


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8000, dimensions: int = 32
) -> QualityModel:
    """Fit a model on the texts that ``labels`` (``doc_id``, ``label``) marks as good (1) or poor (0).

    ``max_examples`` caps the sample, which costs 4 kB per text to collect and 8 bytes per text per dimension
    to broadcast. See ``sample_labelled_texts`` for how nulls and duplicate rows are handled.
    """

    def encode_term_weights(texts: pa.Array) -> pa.Array:
        weights = np.concatenate(
            [
                compute_term_weights(block).astype(np.float32)
                for block in _split_into_blocks(texts)
            ]
        )
        return ragged.to_binary(
            weights.ravel(), np.arange(len(texts) + 1) * NUM_FEATURES
        )

    sample = (
        sample_labelled_texts(docs, labels, max_examples)
        .select(
            "text_hash",
            "label",
            apply_text_udf(encode_term_weights, "binary").alias("weights"),
        )
        .toArrow()
        .sort_by("text_hash")
    )
    weights = ragged.from_binary(sample["weights"].combine_chunks(), np.float32)[
        0
    ].reshape(-1, NUM_FEATURES)
    # The right singular vectors of the weights are the eigenvectors of the much smaller Gram matrix.
    _, axes = np.linalg.eigh((weights.T @ weights).astype(np.float64))
    axes = np.ascontiguousarray(axes[:, ::-1][:, : min(dimensions, len(weights))])
    return QualityModel(
        axes,
        _normalize_rows(weights @ axes),
        sample["label"].to_numpy().astype(np.float64),
    )


def predict_knn_scores(
    texts: pa.Array, model: QualityModel, neighbours: int
) -> np.ndarray:
    """Return the similarity-weighted mean label of the nearest neighbours for each text in a block."""
    if not len(model.labels):
        return np.zeros(len(texts))
    cosines = (
        _normalize_rows(compute_term_weights(texts) @ model.axes) @ model.vectors.T
    )
    rank = max(len(model.labels) - neighbours, 0)
    min_similarity = np.maximum(
        np.partition(cosines, rank, axis=1)[:, rank, None] - EPSILON, EPSILON
    )
    text_indices, neighbour_indices = np.nonzero(cosines >= min_similarity)
    similarity = cosines[text_indices, neighbour_indices]
    positive_weight = np.bincount(
        text_indices, similarity * model.labels[neighbour_indices], len(texts)
    )
    return positive_weight / np.maximum(
        np.bincount(text_indices, similarity, len(texts)), EPSILON
    )


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 7
) -> DataFrame:
    """Add ``score`` in [0, 1]: the mean label of the nearest examples, weighted by cosine similarity to ``text``.

    Examples tied with the k-th neighbour are included; those with non-positive similarity are excluded. A text
    with no neighbours (null, empty, or scored by a model without examples) scores 0. Each score depends only on
    the row's full, untruncated text, so duplicate rows get equal scores. Empty input produces empty output.
    Input columns are preserved, except that an existing ``score`` column is replaced.
    """
    get_model = broadcast_record(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    predict_knn_scores(block, get_model(), neighbours)
                    for block in _split_into_blocks(texts)
                ]
            )
        )

    return docs.withColumn("score", apply_text_udf(score_batch, "double"))
