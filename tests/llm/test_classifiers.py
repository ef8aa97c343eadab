"""Tests for the toxicity and quality classifiers, including held-out accuracy and data leakage."""

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from laneledger.llm import quality_vote, queries, toxicity
from laneledger.llm.examples import sample_labelled_texts
from laneledger.llm.quality_vote import QualityModel, fit_quality, score_quality
from laneledger.llm.toxicity import (
    fit_toxicity,
    score_toxicity,
    hash_subwords,
    predict_toxicity_probabilities,
)
from tests.llm import brute_force
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    generate_text,
    read_parquet_tuples,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)

# Stand-ins for insults in the synthetic test language.
TOXIC_WORDS = ("wrechquix", "chuwjyxth", "yqwhejich")

CLASSIFIERS = {
    "toxicity": (fit_toxicity, score_toxicity),
    "quality": (fit_quality, score_quality),
}


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), label=pa.int32())


def generate_toxic_text(seed, toxic_words=TOXIC_WORDS, num_words=150):
    return " ".join(
        [
            generate_text(seed, num_words),
            *random.Random(seed).choices(toxic_words, k=num_words // 50),
        ]
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rows = [
        (seed, generate_toxic_text(seed) if seed % 4 == 0 else generate_text(seed, 150))
        for seed in range(240)
    ]
    return fit_toxicity(
        documents(spark, rows),
        labels(spark, [(seed, int(seed % 4 == 0)) for seed, _ in rows]),
    )


@pytest.mark.parametrize(
    "query, label, folds, fold, threshold, least_recall",
    [
        (queries.toxicity_scores, "toxic", 3, 1, 0.7, 0.9),
        (queries.quality_scores, "quality", 5, 0, 0.3, 0.98),
    ],
)
def test_held_out_recall_and_false_positive_rate(
    spark, medium_dir, query, label, folds, fold, threshold, least_recall
):
    rows = collect_sorted_tuples(query(spark, medium_dir))
    true_labels = dict(read_parquet_tuples(medium_dir, "labels", "doc_id", label))
    assert sorted((row[0],) for row in rows) == sorted(
        read_parquet_tuples(medium_dir, "documents", "doc_id")
    )
    predictions_by_label = {0: [], 1: []}
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        assert 0 <= score <= 1 and predicted == (score >= threshold)
        if held_out and doc_id in true_labels:
            predictions_by_label[true_labels[doc_id]].append(predicted)
    assert (
        np.mean(predictions_by_label[1]) >= least_recall
        and np.mean(predictions_by_label[0]) <= 0.02
    )


@pytest.mark.parametrize(
    "query, folds, fold",
    [(queries.toxicity_scores, 3, 1), (queries.quality_scores, 5, 0)],
)
def test_no_leakage_from_held_out_labels_or_metadata_columns(
    spark, tiny_dir, tmp_path, query, folds, fold
):
    flipped_labels = pq.read_table(f"{tiny_dir}/labels.parquet").to_pylist()
    for row in flipped_labels:
        if zlib.crc32(str(row["doc_id"]).encode()) % folds == fold:
            row.update(quality=1 - row["quality"], toxic=1 - row["toxic"])
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    texts = pq.read_table(f"{tiny_dir}/documents.parquet", columns=["doc_id", "text"])
    pq.write_table(texts.sort_by("text"), tmp_path / "documents.parquet")
    actual, expected = (
        dict(collect_sorted_tuples(query(spark, data_dir), "doc_id", "score"))
        for data_dir in (str(tmp_path), tiny_dir)
    )
    assert actual == pytest.approx(expected, abs=1e-9)


def test_subwords_include_whole_word_and_character_ngrams():
    buckets, word_indices = hash_subwords(
        pa.array(["äb".encode(), "Äb".encode(), "äbc".encode()])
    )
    lowercase, capitalized, longer = (set(buckets[word_indices == i]) for i in range(3))
    assert lowercase == capitalized
    assert (len(lowercase), len(longer), len(lowercase & longer)) == (4, 7, 1)


def test_toxicity_scores_match_softmax_of_mean_subword_embedding(toxicity_model):
    texts = [
        generate_toxic_text(500),
        generate_text(501, 40),
        "Wrechquix!",
        *EDGE_CASE_TEXTS[:4],
    ]
    embeddings = dict(
        zip(toxicity_model.vocabulary.tolist(), toxicity_model.embeddings)
    )
    for text, score in zip(
        texts, predict_toxicity_probabilities(pa.array(texts), toxicity_model)
    ):
        buckets = brute_force.compute_subword_buckets(text, toxicity.NUM_BUCKETS)
        embedding_sum = sum(
            (embeddings[bucket] for bucket in buckets if bucket in embeddings),
            np.zeros(16),
        )
        exp_logits = np.exp(
            embedding_sum
            / (len(buckets) + toxicity.NEUTRAL_SUBWORDS)
            @ toxicity_model.weights
            + toxicity_model.bias
        )
        assert score == pytest.approx(exp_logits[1] / exp_logits.sum())


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    inputs, *parameters = (
        rng.normal(size=shape) for shape in [(6, 5), (5, 3), (3, 2), 2]
    )
    targets = np.eye(2)[[0, 1, 1, 0, 1, 1]]

    def compute_loss():
        exp_logits = np.exp(inputs @ parameters[0] @ parameters[1] + parameters[2])
        return -np.log(
            (exp_logits * targets).sum(axis=1) / exp_logits.sum(axis=1)
        ).mean()

    for parameter, gradient in zip(
        parameters, toxicity.loss_gradients(inputs, targets, *parameters)
    ):
        for index in np.ndindex(parameter.shape):
            baseline_loss = compute_loss()
            parameter[index] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_toxicity_model_generalizes_to_unseen_misspellings(toxicity_model):
    misspelled_texts = [
        generate_toxic_text(seed, ("wrechquiix", "CHUWJYXT", "yqwhejlch"))
        for seed in range(1000, 1020)
    ]
    clean_texts = [generate_text(seed, 150) for seed in range(1000, 1020)]
    assert (
        np.median(
            predict_toxicity_probabilities(pa.array(misspelled_texts), toxicity_model)
        )
        > 0.7
    )
    assert (
        predict_toxicity_probabilities(
            pa.array([*clean_texts, "", None]), toxicity_model
        ).max()
        < 0.3
    )


def test_long_texts_are_scored_without_truncation(toxicity_model):
    long_text = generate_text(1, 60_000)
    toxic_text = " ".join(TOXIC_WORDS * 400)
    scores = predict_toxicity_probabilities(
        pa.array([f"{long_text} {toxic_text}", f"{toxic_text} {long_text}", long_text]),
        toxicity_model,
    )
    assert scores[0] == pytest.approx(scores[1]) and scores[0] > 0.7 > scores[2]


def test_knn_scores_match_brute_force(spark):
    rows = [
        (seed, generate_text(seed, 40).upper() if seed % 3 else generate_text(seed, 40))
        for seed in range(60)
    ]
    model = fit_quality(
        documents(spark, rows), labels(spark, [(seed, seed % 2) for seed, _ in rows])
    )
    texts = pa.array([generate_text(seed, 30) for seed in range(100, 110)])
    for text, score in zip(texts, quality_vote.predict_knn_scores(texts, model, 5)):
        (query_vector,) = (
            quality_vote.compute_term_weights(pa.array([text])) @ model.axes
        )
        neighbors = sorted(
            zip(
                model.vectors @ query_vector / np.linalg.norm(query_vector),
                model.labels,
            )
        )[-5:]
        assert score == pytest.approx(
            sum(cosine * label for cosine, label in neighbors)
            / sum(cosine for cosine, _ in neighbors)
        )


def test_term_weights_match_brute_force():
    texts = [
        generate_text(1, 50),
        "So so so so SO, said 12 Men; so so so",
        *EDGE_CASE_TEXTS[3:],
    ]
    for text, actual in zip(texts, quality_vote.compute_term_weights(pa.array(texts))):
        words, counts = text.encode().split(), np.zeros(quality_vote.NUM_FEATURES)
        for i, word in enumerate(words):
            shape = re.sub(
                rb"(?s)(.)\1+", rb"\1", word.translate(quality_vote.SHAPE_RULE)
            )
            counts[
                xxhash.xxh3_64_intdigest(word.lower()) % quality_vote.WORD_COLUMNS
            ] += 1
            counts[
                quality_vote.WORD_COLUMNS
                + xxhash.xxh3_64_intdigest(shape) % quality_vote.SHAPE_COLUMNS
            ] += 1
            if i and word == words[i - 1]:
                counts[quality_vote.SAME_AS_LAST] += 1
            elif any(
                words[start : start + 3] == words[i - 2 : i + 1]
                for start in range(i - 2)
            ):
                counts[quality_vote.IN_REPEATED_PHRASE] += 1
            else:
                counts[quality_vote.FRESH] += 1
        assert actual == pytest.approx(np.sqrt(counts / counts.sum()))


def test_knn_includes_all_tied_neighbors():
    text = pa.array(["one two"])
    model = QualityModel(
        quality_vote.compute_term_weights(text).T,
        np.ones((4, 1)),
        np.array([1.0, 0, 0, 0]),
    )
    assert quality_vote.predict_knn_scores(text, model, 1) == pytest.approx([0.25])


def test_sampling_limits_size_and_handles_conflicting_or_invalid_labels(spark):
    docs_df = documents(
        spark,
        [
            (1, "b"),
            (1, "a"),
            (2, None),
            (3, "c"),
            (4, "c"),
            (5, "d"),
            (None, "e"),
            (6, "f"),
        ],
    )
    labels_df = labels(
        spark,
        [(1, 0), (1, 1), (2, 0), (3, 0), (4, 1), (5, None), (None, 1), (6, 7), (9, 1)],
    )
    assert collect_sorted_tuples(
        sample_labelled_texts(docs_df, labels_df, 100), "text", "label"
    ) == [("", 0), ("a", 1), ("c", 1)]
    rows = [(doc_id, str(doc_id)) for doc_id in range(500)]
    assert (
        sample_labelled_texts(
            documents(spark, rows),
            labels(spark, [(doc_id, 1) for doc_id, _ in rows]),
            40,
        ).count()
        == 40
    )


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_fit_and_score_handle_edge_case_rows(spark, name):
    fit, score = CLASSIFIERS[name]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 30_000)]),
        (3, "x"),
        (None, "x"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    scored = score(
        docs_df,
        fit(docs_df, labels(spark, [(doc_id, doc_id % 2) for doc_id in range(8)])),
    ).toArrow()
    assert_input_columns_preserved(scored, "score")
    scores = {
        text: round(value, 9)
        for text, value in collect_sorted_tuples(scored, "text", "score")
    }
    assert len(scored) == len(rows) and all(
        0 <= value <= 1 for value in scored["score"].to_pylist()
    )
    assert all(
        scores[text] == round(value, 9)
        for text, value in collect_sorted_tuples(scored, "text", "score")
    )
    assert scores[None] == scores[""] and (name == "toxicity" or scores[""] == 0)


@pytest.mark.parametrize("name, unlearnt", [("toxicity", 0.5), ("quality", 0.0)])
def test_empty_tables(spark, name, unlearnt):
    fit, score = CLASSIFIERS[name]
    model = fit(documents(spark, []), labels(spark, []))
    assert collect_sorted_tuples(score(documents(spark, []), model)) == []
    assert collect_sorted_tuples(
        score(documents(spark, [(1, "some text")]), model)
    ) == [(1, "some text", unlearnt)]
