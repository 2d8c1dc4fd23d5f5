"""Tests for line deduplication against a brute-force pairwise reference."""

import random
import re
from fractions import Fraction

import pytest

from shelfcast.llm import line_dedup
from shelfcast.llm.line_dedup import remove_near_duplicate_lines
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    apply_random_edits,
    words,
)

RESULT_COLUMNS = ["doc_id", "text", "lines_kept", "lines_removed"]


def brute_force(rows, threshold):
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    seen_token_sets, results = [], []
    for doc_id, text in sorted(rows):
        lines, kept_lines = text.split("\n"), []
        for line in lines:
            tokens = set(re.findall("[^ \t\r]+", line.lower()))
            if not tokens or all(
                len(tokens & seen) * denominator < len(tokens | seen) * numerator
                for seen in seen_token_sets
            ):
                kept_lines.append(line)
            seen_token_sets.append(tokens)
        non_blank_count = sum(bool(line.strip(" \t\r")) for line in kept_lines)
        results.append(
            (
                doc_id,
                "\n".join(kept_lines),
                non_blank_count,
                len(lines) - len(kept_lines),
            )
        )
    return results


@pytest.mark.parametrize(
    "threshold, broadcasts", [(0.8, True), (0.5, False), (1.0, True)]
)
def test_line_dedup_matches_brute_force(
    spark, request, monkeypatch, threshold, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("without_broadcasts")
    monkeypatch.setattr(line_dedup, "_CROWDED_LEVEL", 6)
    monkeypatch.setattr(line_dedup, "_CROWDED_LINES", 8)
    rng, lines = random.Random(2), ["", " \t"] * 5
    for length in [1, 2, 3, 4, 5, 9, 10, 20, 40, 70, 80, 90, 170, 400] * 4:
        original = words(rng, length)
        variants = (
            apply_random_edits(rng, original, rng.randint(0, length // 4 + 1))
            for _ in range(12)
        )
        lines += map(" ".join, variants)
    rng.shuffle(lines)
    rows = [(n * 37 % 101 - 50, "\n".join(lines[n::101])) for n in range(101)]
    deduped_df = remove_near_duplicate_lines(documents(spark, rows), threshold)
    assert_same_rows(deduped_df.select(RESULT_COLUMNS), brute_force(rows, threshold))


def test_line_dedup_handles_edge_cases(spark):
    long_line = " ".join(f"w{n}" for n in range(30_000))
    many_lines = "\n".join(f"line{n}" for n in range(30_000))
    cases = [
        (None, "first of all", "first of all", 1, 0),
        (1, "a b c d\nFirst\tOF  all\r\n\nd c b a a", "a b c d\n", 1, 2),
        (2, "a b c d e\na b c d e f\na b c x", "a b c x", 1, 2),
        (3, None, None, 0, 0),
        (4, "", "", 0, 0),
        (5, "twice\ntwice", "twice", 1, 1),
        (5, "twice\ntwice", "twice", 1, 1),
        (5, "another text", "another text", 1, 0),
        (6, long_line, long_line, 1, 0),
        (7, f"{many_lines}\n{long_line} more", many_lines, 30_000, 1),
        (8, "ÉTÉ\nété", "ÉTÉ", 1, 1),
    ]
    deduped_df = remove_near_duplicate_lines(
        documents(spark, [case[:2] for case in cases])
    )
    assert_same_rows(
        deduped_df.select(RESULT_COLUMNS), [(case[0], *case[2:]) for case in cases]
    )
    assert_extra_columns_preserved(deduped_df)


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_later_matches = line_dedup._later_matches

    def spy_later_matches(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_later_matches(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_later_matches", spy_later_matches)
    prefix = " ".join(f"word{n}" for n in range(30))
    deduped_df = remove_near_duplicate_lines(
        documents(spark, [(n, f"{prefix} {n}") for n in range(4_000)])
    )
    assert_same_rows(deduped_df.filter("lines_kept > 0").select("doc_id"), [(0,)])
    assert sum(pair_counts) < 10 * 4_000


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert (
        remove_near_duplicate_lines(documents(spark, []))
        .select(RESULT_COLUMNS)
        .collect()
        == []
    )
    with pytest.raises(ValueError, match="threshold"):
        remove_near_duplicate_lines(documents(spark, []), 0)
