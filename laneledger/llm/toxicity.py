"""Toxicity scoring with mean-pooled subword embeddings and a linear softmax classifier.

A word's subwords are the word itself and the character n-grams of ``<word>``, so an unseen misspelling
still shares most of its embeddings with the intended word (Joulin et al., 2017).

Fitting has two steps. Spark counts the sample's subwords by label, and the discriminative ones become the
vocabulary; out-of-vocabulary subwords map to the zero vector but still count towards the mean. The embeddings
and the softmax layer are then trained jointly in NumPy. Scoring is a single scan with no shuffle.
"""

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log

from laneledger.llm import ragged
from laneledger.llm.examples import sample_labelled_texts
from laneledger.llm.frames import broadcast_record, apply_text_udf, iter_text_slices
from laneledger.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    to_bytes_list,
    mix64,
    split_words,
    make_translation_table,
)
from laneledger.session import materialize

WORD_RULE = make_translation_table(NOT_ALPHANUMERIC, fold_case=True)
NGRAM_LENGTHS = (3, 4, 5)
NUM_BUCKETS = 2**22

# Smooth each text's mean embedding with this many extra zero vectors, so that a single
# ambiguous n-gram cannot dominate the score of a very short text.
NEUTRAL_SUBWORDS = 600


class TrainingConfig(NamedTuple):
    """Hyperparameters. ``max_examples`` caps the labelled training rows; the only other limit is ``NUM_BUCKETS``.

    Every subword in those rows with a likelihood-ratio statistic of at least ``min_evidence`` gets an embedding.
    """

    max_examples: int = 20_000
    min_evidence: float = 20.0
    dimensions: int = 16
    steps: int = 600
    batch_size: int = 128
    learning_rate: float = 0.02
    weight_decay: float = 1e-4
    seed: int = 0


class ToxicityModel(NamedTuple):
    """Model parameters. Bucket ``vocabulary[i]`` maps to ``embeddings[i]``; the softmax has one column per label."""

    vocabulary: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


class SubwordBags(NamedTuple):
    """Sparse bag-of-subwords features: each text's vocabulary indices and their relative frequencies."""

    entries: np.ndarray
    shares: np.ndarray
    bounds: np.ndarray

    def matrix(self, text_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a dense frequency matrix over the subwords in the given texts, and each column's vocabulary index."""
        sizes = self.bounds[text_indices + 1] - self.bounds[text_indices]
        positions = ragged.concat_ranges(self.bounds[text_indices], sizes)
        vocab_indices, columns = np.unique(self.entries[positions], return_inverse=True)
        matrix = np.zeros((len(text_indices), len(vocab_indices)), np.float32)
        matrix[np.repeat(np.arange(len(text_indices)), sizes), columns] = self.shares[
            positions
        ]
        return matrix, vocab_indices


def hash_subwords(words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of every subword and the index of the word it came from."""
    delimited = (
        b"".join(b"<%b>" % word for word in to_bytes_list(words))
        .decode(errors="replace")
        .lower()
    )
    code_points = np.frombuffer(delimited.encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    bounds = np.append(np.flatnonzero(code_points == ord("<")), len(code_points))
    char_to_word = ragged.parent_indices(bounds)
    char_offsets = (np.arange(len(code_points)) - bounds[char_to_word]).astype(
        np.uint64
    )
    hashes = [
        ragged.segment_sums(
            mix64(code_points + (char_offsets << np.uint64(32))), bounds
        )
    ]
    word_indices = [np.arange(len(words))]
    ngram_hashes = mix64(code_points)
    for length in range(2, max(NGRAM_LENGTHS) + 1):
        ngram_hashes = mix64(ngram_hashes[:-1] + code_points[length - 1 :])
        if length in NGRAM_LENGTHS:
            valid_starts = np.flatnonzero(
                char_to_word[: len(ngram_hashes)] == char_to_word[length - 1 :]
            )
            hashes.append(ngram_hashes[valid_starts])
            word_indices.append(char_to_word[valid_starts])
    return (np.concatenate(hashes) % np.uint64(NUM_BUCKETS)).astype(
        np.int32
    ), np.concatenate(word_indices)


def build_subword_bags(words: TokenizedTexts, vocabulary: np.ndarray) -> SubwordBags:
    buckets, word_indices = hash_subwords(words.spellings)
    totals = (
        ragged.segment_sums(np.bincount(word_indices)[words.codes], words.bounds)
        + NEUTRAL_SUBWORDS
    )

    in_vocab = np.flatnonzero(np.isin(buckets, vocabulary, kind="table"))
    in_vocab = in_vocab[np.argsort(word_indices[in_vocab], kind="stable")]
    subwords_per_word = np.bincount(
        word_indices[in_vocab], minlength=len(words.spellings)
    )
    occurrences = ragged.concat_ranges(
        ragged.lengths_to_bounds(subwords_per_word)[words.codes],
        subwords_per_word[words.codes],
    )
    text_indices = np.repeat(
        ragged.parent_indices(words.bounds), subwords_per_word[words.codes]
    )
    text_bucket_keys, counts = np.unique(
        text_indices * NUM_BUCKETS + buckets[in_vocab][occurrences], return_counts=True
    )
    text_indices, buckets = np.divmod(text_bucket_keys, NUM_BUCKETS)
    bounds = np.searchsorted(text_indices, np.arange(len(words.bounds)))
    return SubwordBags(
        np.searchsorted(vocabulary, buckets).astype(np.int32),
        counts / totals[text_indices],
        bounds,
    )


def _compress_bags(bags: SubwordBags) -> pa.BinaryArray:
    """Compress each bag for collection to the driver. Index deltas are small and most frequencies are equal."""
    vocab_indices, frequencies = (
        np.split(values, bags.bounds[1:-1])
        for values in (bags.entries, bags.shares.astype(np.float32))
    )
    deltas = (
        np.diff(bag_indices, prepend=0).astype(np.int32)
        for bag_indices in vocab_indices
    )
    return pa.array(
        [zlib.compress(b"".join(parts)) for parts in zip(deltas, frequencies)],
        pa.binary(),
    )


def _decompress_bags(compressed: pa.ChunkedArray) -> SubwordBags:
    deltas, frequencies = zip(
        *(
            np.split(np.frombuffer(zlib.decompress(bag), np.int32), 2)
            for bag in compressed.to_pylist()
        )
    )
    vocab_indices = np.concatenate(
        [bag_deltas.cumsum(dtype=np.int32) for bag_deltas in deltas]
    )
    return SubwordBags(
        vocab_indices,
        np.concatenate(frequencies).view(np.float32),
        ragged.lengths_to_bounds(list(map(len, deltas))),
    )


def _count_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's subwords by label. Words are deduplicated per text so repetition cannot inflate counts."""
    counts = np.zeros((2, NUM_BUCKETS), np.int32)
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            words = split_words(batch["text"][row_slice], WORD_RULE)
            num_unique_words = max(len(words.spellings), 1)
            text_indices, codes = np.divmod(
                ragged.distinct(
                    ragged.parent_indices(words.bounds) * num_unique_words + words.codes
                ),
                num_unique_words,
            )
            labels = batch["label"][row_slice].to_numpy()[text_indices]
            buckets, word_indices = hash_subwords(words.spellings)
            for label in (0, 1):
                doc_frequencies = np.bincount(
                    codes[labels == label], minlength=num_unique_words
                ).astype(np.int32)
                np.add.at(counts[label], buckets, doc_frequencies[word_indices])
    seen_buckets = np.flatnonzero(counts.any(axis=0)).astype(np.int32)
    yield pa.record_batch(
        {
            "bucket": seen_buckets,
            "clean": counts[0, seen_buckets],
            "toxic": counts[1, seen_buckets],
        }
    )


def _select_discriminative_subwords(
    examples: DataFrame, training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets whose frequency differs significantly between labels, and their absolute log ratios."""
    counts = (
        examples.mapInArrow(_count_subwords, "bucket int, clean int, toxic int")
        .groupBy("bucket")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    counts = materialize(counts)
    total_clean, total_toxic = (
        max(total or 0, 1)
        for total in counts.agg(F.sum("clean"), F.sum("toxic")).first()
    )
    toxic_prior = total_toxic / (total_clean + total_toxic)
    # Add one pseudocount, split between the labels by their priors, to keep every logarithm finite.
    clean = col("clean") + (1 - toxic_prior)
    toxic = col("toxic") + toxic_prior
    clean_lift = log(clean / (clean + toxic) / (1 - toxic_prior))
    toxic_lift = log(toxic / (clean + toxic) / toxic_prior)
    g_statistic = 2 * (clean * clean_lift + toxic * toxic_lift)
    selected = (
        counts.where(g_statistic >= training.min_evidence)
        .select("bucket", F.abs(toxic_lift - clean_lift).alias("contrast"))
        .toArrow()
        .sort_by("bucket")
    )
    return selected["bucket"].to_numpy(), selected["contrast"].to_numpy()


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def loss_gradients(
    inputs: np.ndarray,
    targets: np.ndarray,
    embeddings: np.ndarray,
    weights: np.ndarray,
    bias: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the gradients of the mean cross-entropy with respect to the embeddings, softmax weights and bias."""
    pooled = inputs @ embeddings
    logit_grad = (_softmax(pooled @ weights + bias) - targets) / len(targets)
    return (
        inputs.T @ (logit_grad @ weights.T),
        pooled.T @ logit_grad,
        logit_grad.sum(axis=0),
    )


def _train(
    bags: SubwordBags,
    labels: np.ndarray,
    abs_log_ratios: np.ndarray,
    training: TrainingConfig,
) -> list[np.ndarray]:
    """Train the embeddings, softmax weights and bias with Adam on class-balanced mini-batches.

    Each embedding is scaled by the cube of its subword's absolute log ratio, so weight decay has the least
    effect on the most discriminative subwords.
    """
    rng = np.random.default_rng(training.seed)
    rows_by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
    samples_per_label = training.batch_size // 2
    targets = np.repeat(np.eye(2), samples_per_label, axis=0)
    scale = abs_log_ratios**3
    norms = np.sqrt(
        ragged.segment_sums((bags.shares * scale[bags.entries]) ** 2, bags.bounds)
    )
    scale = scale / (norms[rows_by_label[1]].mean() or 1)

    shapes = (len(scale), training.dimensions), (training.dimensions, 2)
    parameters = [
        rng.normal(0, 0.01, shapes[0]),
        rng.normal(0, 0.3, shapes[1]),
        np.zeros(2),
    ]
    embeddings, weights, bias = parameters
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    for step in range(1, training.steps + 1):
        frequencies, vocab_indices = bags.matrix(
            np.concatenate(
                [rng.choice(rows, samples_per_label) for rows in rows_by_label]
            )
        )
        inputs = frequencies * scale[vocab_indices]
        embedding_grad, weight_grad, bias_grad = loss_gradients(
            inputs, targets, embeddings[vocab_indices], weights, bias
        )
        gradients = (
            training.weight_decay * embeddings,
            weight_grad + training.weight_decay * weights,
            bias_grad,
        )
        gradients[0][vocab_indices] += embedding_grad
        learning_rate = training.learning_rate * (1 - step / (training.steps + 1))
        for parameter, gradient, first_moment, second_moment in zip(
            parameters, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= (
                learning_rate
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
    return [embeddings * scale[:, None], weights, bias]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a classifier on the texts that ``labels`` (``doc_id``, ``label``) marks as toxic (1) or non-toxic (0).

    See ``sample_labelled_texts`` for null and duplicate handling. If either label has no examples, training is
    skipped and the model always predicts the smoothed fraction of toxic examples, or 0.5 for an empty sample.
    """
    examples = materialize(sample_labelled_texts(docs, labels, training.max_examples))
    vocabulary, abs_log_ratios = _select_discriminative_subwords(examples, training)
    bag_col = apply_text_udf(
        lambda texts: _compress_bags(
            build_subword_bags(split_words(texts, WORD_RULE), vocabulary)
        ),
        "binary",
    )
    sample = (
        examples.select("text_hash", "label", bag_col.alias("bag"))
        .toArrow()
        .sort_by("text_hash")
    )
    sample_labels = sample["label"].to_numpy()
    label_counts = np.bincount(sample_labels, minlength=2)
    if not label_counts.all():
        return ToxicityModel(
            vocabulary[:0], np.zeros((0, 1)), np.zeros((1, 2)), np.log1p(label_counts)
        )
    return ToxicityModel(
        vocabulary,
        *_train(
            _decompress_bags(sample["bag"]), sample_labels, abs_log_ratios, training
        ),
    )


def predict_toxicity_probabilities(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    bags = build_subword_bags(split_words(texts, WORD_RULE), model.vocabulary)
    pooled = [
        ragged.segment_sums(bags.shares * dimension[bags.entries], bags.bounds)
        for dimension in model.embeddings.T
    ]
    return _softmax(np.column_stack(pooled) @ model.weights + model.bias)[:, 1]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that the full ``text`` is toxic.

    The score depends only on the text, which is never truncated, so duplicate rows get equal scores. A null or
    empty text maps to the zero vector and is scored by the softmax bias alone. Empty input produces empty output.
    Input columns are preserved, except that an existing ``score`` column is overwritten.
    """
    get_model = broadcast_record(docs.sparkSession, model)
    return docs.withColumn(
        "score",
        apply_text_udf(
            lambda texts: pa.array(predict_toxicity_probabilities(texts, get_model())),
            "double",
        ),
    )
