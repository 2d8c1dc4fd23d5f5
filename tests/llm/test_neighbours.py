"""Tests for approximate nearest neighbour search against exact inner-product results."""

import math

import numpy as np
import pytest

from shelfcast.llm import neighbours
from shelfcast.llm.neighbours import IndexSettings, build_index, search
from tests.helpers import assert_same_rows
from tests.llm.corpora import documents

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"
SMALL_TASK_SETTINGS = IndexSettings(
    sample_rows=1_500, leaf_size=16, shard_rows=300, queries_per_task=40
)


def make_vectors_df(spark, vectors):
    return documents(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)


def recall_at_k(results_pdf, vectors, k):
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert np.allclose(
        results_pdf.score, scores[results_pdf.query_id, results_pdf.vec_id], rtol=1e-12
    )
    assert set(results_pdf.groupby("query_id")["rank"].agg(frozenset)) == {
        frozenset(range(1, k + 1))
    }
    return (
        results_pdf.score >= np.sort(scores)[results_pdf.query_id, -k] - 1e-9
    ).mean()


@pytest.mark.parametrize("spread", [0, 1])
def test_meets_recall_target_on_unclustered_vectors(spark, spread):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3_000, 24)) * rng.lognormal(0, spread, (3_000, 1))
    vectors_df = make_vectors_df(spark, vectors)
    results_pdf = search(
        build_index(vectors_df, SMALL_TASK_SETTINGS),
        vectors_df.where("vec_id % 5 = 0"),
        k=10,
    ).toPandas()
    assert results_pdf.query_id.nunique() == 600
    assert recall_at_k(results_pdf, vectors, 10) >= 0.94


def test_probes_few_leaves_for_clustered_vectors(spark, monkeypatch):
    probe_counts = []
    original_routes = neighbours._routes
    monkeypatch.setattr(
        neighbours,
        "_routes",
        lambda *args: probe_counts.append(args[2]) or original_routes(*args),
    )
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(size=(60, 32)), 50, axis=0) + rng.normal(
        0, 0.1, (3_000, 32)
    )
    vectors_df = make_vectors_df(spark, vectors)
    index = build_index(vectors_df, SMALL_TASK_SETTINGS)
    assert (
        recall_at_k(
            search(index, vectors_df.where("vec_id % 20 = 0")).toPandas(), vectors, 20
        )
        >= 0.95
    )
    assert probe_counts[0] < 0.1 * np.count_nonzero(index.layout.sizes)


@pytest.mark.usefixtures("without_broadcasts")
def test_leaf_of_duplicates_spans_shards_and_ties_break_by_lowest_id(spark):
    vectors = np.random.default_rng(2).normal(size=(3_000, 13))
    vectors[::3] = np.arange(13) / 3
    vectors_df = make_vectors_df(spark, vectors)
    index = build_index(vectors_df, SMALL_TASK_SETTINGS)
    assert (
        index.rows.groupBy("shard").count().agg({"count": "max"}).first()[0] <= 2 * 300
    )
    results_df = search(index, vectors_df.where("vec_id IN (3, 2997)"), k=3)
    assert_same_rows(
        results_df.select("query_id", "rank", "vec_id"),
        [(3, 1, 0), (3, 2, 6), (3, 3, 9), (2997, 1, 0), (2997, 2, 3), (2997, 3, 6)],
    )


def test_search_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [-2.0, 1.0]),
        (2, [3.0, 1.0]),
        (2, [4.0, 0.0]),
    ]
    vectors_df = documents(
        spark,
        [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)],
        VECTOR_SCHEMA,
    )
    assert_same_rows(
        search(build_index(vectors_df), vectors_df.where("vec_id != 1")),
        [(0, 1, 2, 3.0), (0, 2, 1, -2.0), (2, 1, 0, 3.0), (2, 2, 1, -5.0)],
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["none", "one"])
def test_returns_no_neighbours_when_index_has_no_other_vectors(spark, rows):
    index = build_index(documents(spark, rows, VECTOR_SCHEMA))
    assert search(index, documents(spark, [(0, [1.0])], VECTOR_SCHEMA)).collect() == []
    assert search(index, documents(spark, [], VECTOR_SCHEMA)).collect() == []
