"""Tests for text statistics, robust covariance estimation and the quality filter built on them."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, inline, lit

from laneledger.llm import queries
from laneledger.llm.quality_rules import evaluate_quality, text_statistics
from laneledger.llm.robust import (
    chi_square_cdf,
    chi_square_quantile,
    minimum_covariance_determinant,
    squared_mahalanobis_distance,
)
from tests.llm import brute_force
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    sort_rows,
    generate_text,
    read_parquet_tuples,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)

BASE_STAT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def make_docs_with_source(spark, rows):
    return table(
        spark,
        rows,
        doc_id=pa.int64(),
        text=pa.string(),
        lang=pa.string(),
        source=pa.string(),
    )


def test_query_matches_brute_force_and_rejects_low_quality_documents(spark, medium_dir):
    result = queries.quality_verdicts(spark, medium_dir).toArrow()
    docs = read_parquet_tuples(medium_dir, "documents", "doc_id", "text")
    quality_labels = dict(
        read_parquet_tuples(medium_dir, "labels", "doc_id", "quality")
    )
    expected = [
        (doc_id, *brute_force.compute_text_statistics(text)) for doc_id, text in docs
    ]
    expected = [(*row, row[1] < 10 or 5 * row[5] > row[1]) for row in expected]
    assert collect_sorted_tuples(
        result, "doc_id", *BASE_STAT_COLUMNS, "base_failed"
    ) == sort_rows(expected)
    kept_by_label = {0: [], 1: [], None: []}
    for doc_id, base_failed, kept in collect_sorted_tuples(
        result, "doc_id", "base_failed", "kept"
    ):
        assert not (base_failed and kept)
        kept_by_label[None if base_failed else quality_labels.get(doc_id)].append(kept)
    assert np.mean(kept_by_label[1]) > 0.995 and np.mean(kept_by_label[0]) < 0.05


def test_statistics_match_brute_force_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(2)
    fragments = ["a ", "a\n", "b\t", "b\r\n", "\n", "#<\v", "é\u00a0😀 "]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(1, 7)], k=rng.randint(0, 40)))
        for _ in range(300)
    ]
    rows = list(
        enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                "ab c d e f a bc d e f",
                f"{generate_text(1, 50_000, 9)}\n" * 2,
            ]
        )
    )
    stats_df = documents(spark, rows).select(
        "doc_id", inline(array(text_statistics(col("text"))))
    )
    assert collect_sorted_tuples(stats_df, "doc_id", *BASE_STAT_COLUMNS) == sort_rows(
        (doc_id, *brute_force.compute_text_statistics(text)) for doc_id, text in rows
    )


def test_chi_square_quantiles_match_reference_values():
    quantiles = [
        chi_square_quantile(0.975, 5),
        chi_square_quantile(0.5, 2),
        chi_square_quantile(0.999, 1),
    ]
    assert quantiles == pytest.approx([12.8325, 1.3863, 10.8276], abs=1e-4)


def test_mcd_is_robust_to_twenty_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.8, 0], [0.8, 1, -0.2], [0, -0.2, 0.5]])
    centres = {"a": np.zeros(3), "b": np.array([5.0, -5, 1])}
    rows = [
        (group, point.tolist())
        for group, centre in centres.items()
        for shift, count in (([0, 0, 0], 4000), ([4, -4, 0], 1000 * (group == "a")))
        for point in rng.multivariate_normal(centre + shift, covariance, count)
    ]
    points_df = table(spark, rows, group=pa.string(), point=pa.list_(pa.float64()))
    estimates_df = minimum_covariance_determinant(points_df, [0.01] * 3)
    distances_df = estimates_df.withColumn("point", lit([1.0, -1.0, 2.0])).withColumn(
        "distance", squared_mahalanobis_distance(3)
    )
    for group, centre, precision, point, distance in distances_df.collect():
        estimated_cov = np.linalg.inv(precision)
        offset = np.subtract(point, centre)
        assert centre == pytest.approx(centres[group], abs=0.1)
        # With outliers, the support covers more of the inliers, which inflates the covariance but preserves its shape.
        assert estimated_cov / (
            estimated_cov[0, 0] if group == "a" else 1
        ) == pytest.approx(covariance, abs=0.1)
        assert distance == pytest.approx(offset @ precision @ offset)


def test_mcd_matches_exhaustive_subset_search_on_small_groups(spark):
    rng = np.random.default_rng(1)
    outliers = [[9, -9], [-7, 12], [20, 3]]
    groups = {
        str(n): np.vstack([rng.normal(size=(9, 2)) @ [[1, 1], [0, 0.5]], outliers])
        for n in range(10)
    }
    rows = [
        (group, point.tolist())
        for group, group_points in groups.items()
        for point in group_points
    ]
    points_df = table(spark, rows, group=pa.string(), point=pa.list_(pa.float64()))
    consistency_factor = 0.75 / chi_square_cdf(chi_square_quantile(0.75, 2), 4)
    for group, centre, precision in minimum_covariance_determinant(
        points_df, [1e-4] * 2
    ).collect():
        subsets = map(np.array, itertools.combinations(groups[group], 9))
        best_subset = min(subsets, key=lambda subset: np.linalg.det(np.cov(subset.T)))
        assert centre == pytest.approx(best_subset.mean(axis=0))
        assert np.linalg.inv(precision) == pytest.approx(
            consistency_factor * np.cov(best_subset.T, bias=True), abs=1e-6
        )
    with pytest.raises(RuntimeError, match="has not converged in 1 steps"):
        minimum_covariance_determinant(points_df, [1e-4] * 2, max_steps=1)


def test_rejects_multivariate_outlier_with_typical_individual_features(spark):
    def generate_sentences(seed, capital_interval, period_interval):
        words = (
            word if n % capital_interval else word.title()
            for n, word in enumerate(generate_text(seed, 800).split())
        )
        return " ".join(
            word if n % period_interval else f"{word}." for n, word in enumerate(words)
        )

    rows = [
        (seed, generate_sentences(seed, 4 + seed % 20, 4 + seed % 20), "en", "web")
        for seed in range(80)
    ]
    result_df = evaluate_quality(
        make_docs_with_source(
            spark, [*rows, (-1, generate_sentences(99, 6, 22), "en", "web")]
        )
    )
    assert collect_sorted_tuples(result_df.where("NOT kept"), "doc_id") == [(-1,)]


def test_detects_outliers_per_language_and_source(spark):
    def generate_pipe_delimited_text(seed):
        return generate_text(seed, 100).replace(" ", "| ")

    repeated_phrase = generate_text(7, 5)
    rows = [
        *((seed, generate_text(seed, 100), "en", None) for seed in range(30)),
        *(
            (100 + seed, generate_pipe_delimited_text(seed), "en", "tables")
            for seed in range(30)
        ),
        *[(200, generate_text(1, 100), None, "copies")] * 20,
        (201, generate_text(2, 100), None, "copies"),
        (None, generate_pipe_delimited_text(1), None, None),
        (300, generate_text(3, 10), "en", None),
        (
            301,
            f"{repeated_phrase} {generate_text(4, 40)} {repeated_phrase}",
            "en",
            None,
        ),
        (-1, generate_pipe_delimited_text(1), "en", None),
        (-2, generate_text(1, 100).upper(), "en", None),
        (-3, generate_text(3, 9), "en", None),
        (-4, f"{repeated_phrase} {generate_text(4, 39)} {repeated_phrase}", "en", None),
        (-5, None, "de", "nothing"),
        (-6, "", "de", "nothing"),
    ]
    result = evaluate_quality(
        with_conflicting_columns(make_docs_with_source(spark, rows))
    ).toArrow()
    expected = [(doc_id, (doc_id or 0) < -2, (doc_id or 0) >= 0) for doc_id, *_ in rows]
    assert collect_sorted_tuples(result, "doc_id", "base_failed", "kept") == sort_rows(
        expected
    )
    assert_input_columns_preserved(result, "kept", "n_words")


def test_empty_table(spark):
    assert (
        collect_sorted_tuples(evaluate_quality(make_docs_with_source(spark, []))) == []
    )
