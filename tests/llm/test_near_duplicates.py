"""Tests for set sketch statistics, and for near-duplicate clustering against brute force."""

import itertools
import random
import re

import numpy as np
import pytest

from shelfcast.llm import near_duplicates, set_sketch
from shelfcast.llm.components import find_connected_components
from shelfcast.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from shelfcast.llm.set_sketch import JointEstimate
from tests.helpers import assert_same_rows, frame
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    apply_random_edits,
    words,
)


def sketches(*sets):
    return set_sketch.compute_set_sketches(
        np.concatenate(sets), np.array([len(elements) for elements in sets])
    )


def find_components(nodes, edges):
    components = {node: node for node in nodes}
    for a, b in edges:
        min_label, max_label = sorted([components[a], components[b]])
        components = {
            node: min_label if label == max_label else label
            for node, label in components.items()
        }
    return components


def brute_force(rows, threshold_pct):
    shingles = {}
    for doc_id, text in rows:
        tokens = re.findall(rb"\S+", (text or "").encode().lower())
        shingles[doc_id] = {
            tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, bool(tokens)))
        }
    edges = [
        (a, b)
        for a, b in itertools.combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= threshold_pct * len(shingles[a] | shingles[b])
    ]
    clusters = find_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in clusters.items()
    ]


def test_merged_sketches_equal_sketch_of_union():
    elements = np.random.default_rng(0).integers(2**64, size=3_000, dtype=np.uint64)
    for split in (0, 1, 40, 2_000):
        left, right, union = sketches(
            elements[:split], elements[split // 2 :], elements[::-1]
        )
        assert (set_sketch.merge(left, right) == union).all()


@pytest.mark.parametrize(
    "shared, own, their", [(17, 1, 2), (850, 150, 0), (300, 200, 500), (1, 0, 0)]
)
def test_joint_estimate_is_unbiased_and_never_excludes_true_jaccard(shared, own, their):
    rng = np.random.default_rng(1)
    jaccard = shared / (shared + own + their)
    estimates = []
    for _ in range(200):
        elements = rng.integers(2**64, size=own + shared + their, dtype=np.uint64)
        pair = sketches(elements[: own + shared], elements[own:])
        joint = JointEstimate(
            pair[0], own + shared, pair[1:], np.array([shared + their])
        )
        assert (
            joint.may_reach(jaccard, 1e-5).all()
            and not joint.may_reach(jaccard + 0.3, 1e-5).any()
        )
        estimates += list(joint.likeliest())
    assert np.mean(estimates) == pytest.approx(jaccard, abs=0.01)
    assert np.std(estimates) <= 1.1 * np.sqrt(
        jaccard * (1 - jaccard) / set_sketch.REGISTERS
    )


def test_connected_components_of_shuffled_chain_and_random_edges(spark):
    rng = random.Random(3)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *(rng.choices(range(100, 200), k=2) for _ in range(60)),
    ]
    expected = [
        pair
        for pair in find_components(range(200), edges).items()
        if pair[0] != pair[1]
    ]
    assert_same_rows(
        find_connected_components(frame(spark, edges, "x bigint, y bigint")), expected
    )


@pytest.mark.parametrize("slice_documents", [1_000, 7])
def test_clusters_match_brute_force(spark, request, slice_documents):
    if slice_documents < 1_000:
        request.getfixturevalue("without_broadcasts")
    rng, texts = random.Random(4), []
    for length, num_copies in [
        (150, 120),
        (60, 20),
        (400, 10),
        (8, 5),
        (3, 4),
        *[(100, 2)] * 20,
    ]:
        original = words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, length // 30 + 1))
            for _ in range(num_copies)
        ]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))
    settings = SimilaritySettings(0.85, slice_documents=slice_documents)
    clusters_df = find_near_duplicates(documents(spark, rows), settings)
    assert_same_rows(clusters_df, brute_force(rows, 85))


def test_near_duplicate_detection_handles_edge_cases(spark):
    long_text = " ".join(f"w{n}" for n in range(300_000))
    tokens = [f"t{n}" for n in range(24)]
    unique_id_rows = [
        *[
            (1, None),
            (2, None),
            (3, ""),
            (4, " \n"),
            (5, "One\ttwo"),
            (6, "one\x0bTWO "),
        ],
        *[(7, "É"), (8, "é"), (9, long_text), (10, f"{long_text} more")],
        *[
            (11, " ".join(tokens)),
            (12, " ".join(tokens[:21])),
            (13, " ".join(tokens[4:])),
        ],
    ]
    docs_df = documents(
        spark, [*unique_id_rows, (None, "one two"), (5, "One\ttwo"), (7, "also seven")]
    )
    assert_same_rows(
        find_near_duplicates(docs_df, SimilaritySettings(0.85)),
        [
            *brute_force(unique_id_rows, 85),
            (None, 1, None, True),
            (5, 1, 5, True),
            (7, 1, 7, True),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df, SimilaritySettings(0.85))
    assert_same_rows(
        deduped_df.select("doc_id"), zip([None, 1, 2, 3, 4, 5, 7, 8, 9, 11, 13])
    )
    assert_extra_columns_preserved(deduped_df)


@pytest.mark.parametrize("own_words, class_count", [(1, 1), (15, 3_000), (40, 3_000)])
def test_near_duplicates_and_templated_documents_scale_linearly(
    spark, monkeypatch, own_words, class_count
):
    assignment_counts = []
    original_compare = near_duplicates._compare

    def spy_compare(assignments_df, *args):
        assignment_counts.append(assignments_df.count())
        return original_compare(assignments_df, *args)

    monkeypatch.setattr(near_duplicates, "_compare", spy_compare)
    prefix = " ".join(words(random.Random(5), 100))
    texts = (
        prefix + "".join(f" {n}-{k}" for k in range(own_words)) for n in range(3_000)
    )
    docs_df = documents(spark, enumerate(texts))
    clusters_df = find_near_duplicates(docs_df, SimilaritySettings(slice_documents=50))
    assert clusters_df.filter("kept").count() == class_count
    assert sum(assignment_counts) < 3_200


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
