"""Benchmark contamination detection using word-level approximate matching.

By the pigeonhole principle, if an item is split into k + 1 n-grams and occurs with at most k edits,
at least one n-gram matches exactly. Documents are searched for these n-grams, and only the window
around each hit is verified with Myers' bit-parallel edit distance (JACM 1999). There are no false
negatives. The same search runs on every passage of an item to detect partial quotations.
"""

import math
from collections import defaultdict
from collections.abc import Collection, Hashable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.texts import (
    Words,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    iter_ngram_hashes,
)
from shelfcast.runtime.scratch import materialize

BLOCK_BYTES = 16 * 1024 * 1024

_PUNCTUATION = r"[^\pL\pN\pM \n]+"
_UNSPACED_SCRIPTS = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])"
_ITEM_OVERHEAD_BYTES = 32
_PREFILTER_BITS = 23


def find_benchmark_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    error_rate: float = 0.25,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
    passage_words: int = 13,
    passage_edits: int = 1,
) -> DataFrame:
    """Add a ``leaks`` column with the ``item_id`` and minimum ``edits`` of each matching item.

    An item of n words matches with up to ``floor(error_rate * n)`` word insertions, deletions or
    substitutions. It also matches on any ``passage_words`` consecutive words, with up to
    ``passage_edits`` edits, capped by the error rate. For passage-only matches, ``edits`` is the
    distance between the full item and the surrounding text, so it includes the missing words.
    Case, punctuation and whitespace are ignored, and scripts written without spaces are tokenized
    into one word per character.

    Documents are not shuffled. The benchmark's size is computed, and it is broadcast in blocks of
    about ``block_bytes``; each additional block requires another pass over the documents.

    Texts are never truncated. Null or empty texts have no leaks, and items without words never
    match. Items are deduplicated; an item with a null ID is reported with a null ``item_id``.
    An empty benchmark produces no leaks, and an empty input produces an empty result.
    """
    if not 0 <= error_rate < 1:
        raise ValueError(
            f"the error rate must be at least 0 and below 1, not {error_rate}"
        )
    if not 0 <= passage_edits < passage_words:
        raise ValueError(
            f"a passage of {passage_words} words can't have {passage_edits} edits"
        )
    items_df = benchmark_df.select(
        F.col(item_id_col).alias("item_id"),
        F.make_valid_utf8(item_text_col).alias("text"),
    )
    items_df = items_df.filter(F.col("text").isNotNull()).distinct()
    total_bytes = items_df.agg(
        F.sum(F.octet_length("text") + _ITEM_OVERHEAD_BYTES)
    ).first()[0]
    num_blocks = max(math.ceil((total_bytes or 0) / block_bytes), 1)
    leaks_type = f"array<struct<item_id: {items_df.schema[0].dataType.simpleString()}, edits: int>>"

    for block in range(num_blocks):
        block_items = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        ).toArrow()
        ids, texts = (column.combine_chunks() for column in block_items.columns)
        index = _ItemIndex(ids, texts, error_rate, passage_words, passage_edits)
        leaks = map_texts(
            docs_df.sparkSession, F.col(text_col), index.search, leaks_type
        )
        if block:
            docs_df = materialize(docs_df, "searched")
            leaks = F.concat("leaks", leaks)
        docs_df = docs_df.withColumn("leaks", F.sort_array(leaks))
    return docs_df


def fewest_edits(pattern: Sequence[Hashable], text: Sequence[Hashable]) -> int:
    """Return the minimum edit distance between a non-empty pattern and any substring of the text.

    Each column of the distance matrix is encoded as two bitmasks: ``vert_pos`` marks the rows with
    a vertical delta of +1, and ``vert_neg`` those with a delta of -1.
    """
    match_masks: dict[Hashable, int] = defaultdict(int)
    for row, symbol in enumerate(pattern):
        match_masks[symbol] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)

    vert_pos, vert_neg = full_mask, 0
    distance = min_distance = len(pattern)
    for symbol in text:
        matches = match_masks.get(symbol, 0)
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        min_distance = min(min_distance, distance)
        vert_neg = (horiz_pos << 1) & diag_zero & full_mask
        vert_pos = ((horiz_neg << 1) | ~((horiz_pos << 1) | diag_zero)) & full_mask
    return min_distance


class _ItemIndex:
    """Search index over the item and passage n-grams of one benchmark block."""

    def __init__(
        self,
        ids: pa.Array,
        texts: pa.Array,
        error_rate: float,
        passage_words: int,
        passage_edits: int,
    ):
        items = _words(texts)
        self._ids = ids
        self._words = items.hashes()
        self._offsets = items.offsets
        self._budgets = np.floor(items.counts * error_rate + 1e-9).astype(np.int64)
        self._passage_words = passage_words
        self._passage_budget = min(
            passage_edits, math.floor(passage_words * error_rate + 1e-9)
        )

        ngram_counts = np.minimum(self._budgets + 1, items.counts)
        item_idx, ngram_idx = _enumerate_ngrams(ngram_counts)
        start, end = (
            (ngram_idx + n) * items.counts[item_idx] // ngram_counts[item_idx]
            for n in (0, 1)
        )
        self._item_pieces = _NgramIndex(
            self._words, self._offsets, item_idx, start, end
        )

        # Overlapping passages share n-grams, so index one n-gram per word position in the item.
        self._piece_words = ngram_size = passage_words // (self._passage_budget + 1)
        item_idx, start = _enumerate_ngrams(
            np.where(items.counts > passage_words, items.counts - ngram_size + 1, 0)
        )
        self._passage_pieces = _NgramIndex(
            self._words, self._offsets, item_idx, start, start + ngram_size
        )

    def search(self, texts: pa.Array) -> pa.ListArray:
        """Return the items that match each text within the edit budget, in full or by passage."""
        docs = _words(texts)
        word_hashes = docs.hashes()
        item_hits = self._item_pieces.hits(word_hashes, docs.offsets)
        passage_hits = self._passage_pieces.hits(word_hashes, docs.offsets)
        leaks = []
        for doc_idx, item_idx in sorted(item_hits.keys() | passage_hits.keys()):
            pattern = self._words[
                self._offsets[item_idx] : self._offsets[item_idx + 1]
            ].tolist()
            doc_words, max_edits = (
                word_hashes[docs.offsets[doc_idx] : docs.offsets[doc_idx + 1]],
                self._budgets[item_idx],
            )
            edits = _min_edit_distance_near(
                pattern, doc_words, item_hits.get((doc_idx, item_idx), {}), max_edits
            )
            if edits <= max_edits:
                leaks.append((doc_idx, item_idx, edits))
            elif item_starts := [
                start
                for start, ngram_starts in passage_hits.get(
                    (doc_idx, item_idx), {}
                ).items()
                if self._holds_passage(pattern, doc_words, start, ngram_starts)
            ]:
                leaks.append(
                    (
                        doc_idx,
                        item_idx,
                        _min_edit_distance_near(
                            pattern, doc_words, item_starts, len(pattern)
                        ),
                    )
                )

        doc_idx, item_idx, edits = np.array(leaks, np.int32).reshape(-1, 3).T
        entries = pa.StructArray.from_arrays(
            [self._ids.take(item_idx), edits], ["item_id", "edits"]
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(doc_idx, minlength=len(texts))), entries
        )

    def _holds_passage(
        self,
        pattern: list[int],
        text: np.ndarray,
        item_start: int,
        ngram_starts: list[int],
    ) -> bool:
        """Return whether a passage with a matched n-gram is within the edit budget at this offset."""
        length = self._passage_words
        max_edits = self._passage_budget
        passage_starts = {
            ngram_start - n * self._piece_words
            for ngram_start in ngram_starts
            for n in range(max_edits + 1)
        }
        return any(
            _min_edit_distance_near(
                pattern[pos : pos + length], text, [item_start + pos], max_edits
            )
            <= max_edits
            for pos in passage_starts
            if 0 <= pos <= len(pattern) - length
        )


class _NgramIndex:
    """Sorted index of n-gram hashes, each covering words ``start`` to ``end`` of its item."""

    def __init__(
        self,
        word_hashes: np.ndarray,
        offsets: np.ndarray,
        item_idx: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
    ):
        self._lengths = set((end - start).tolist())
        hashes = np.zeros(len(item_idx), np.uint64)
        for length, ngram_hashes in self._runs(word_hashes):
            length_mask = end - start == length
            hashes[length_mask] = ngram_hashes[(offsets[item_idx] + start)[length_mask]]
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._items = item_idx.astype(np.int32)[order]
        self._starts = start.astype(np.int32)[order]
        self._sieve = np.zeros(2**_PREFILTER_BITS, bool)
        self._sieve[_prefilter_slots(hashes)] = True

    def hits(
        self, word_hashes: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], dict[int, list[int]]]:
        """Return matched n-gram offsets, keyed by (document, item) and then by implied item start."""
        hits = defaultdict(dict)
        for _, ngram_hashes in self._runs(word_hashes):
            positions = np.flatnonzero(self._sieve[_prefilter_slots(ngram_hashes)])
            lo, hi = (
                np.searchsorted(self._hashes, ngram_hashes[positions], side)
                for side in ("left", "right")
            )
            ngram_indices, positions = concat_ranges(lo, hi - lo), np.repeat(
                positions, hi - lo
            )
            doc_indices = np.searchsorted(offsets, positions, "right") - 1
            ngram_starts = self._starts[ngram_indices]
            hit_columns = [
                doc_indices,
                self._items[ngram_indices],
                positions - offsets[doc_indices] - ngram_starts,
                ngram_starts,
            ]
            for doc_idx, item_idx, item_start, ngram_start in np.column_stack(
                hit_columns
            ).tolist():
                hits[doc_idx, item_idx].setdefault(item_start, []).append(ngram_start)
        return hits

    def _runs(self, word_hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        hashes_by_length = iter_ngram_hashes(word_hashes, max(self._lengths, default=0))
        return (
            (length, hashes)
            for length, hashes in hashes_by_length
            if length in self._lengths
        )


def _words(texts: pa.Array) -> Words:
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), _PUNCTUATION, " ")
    return Words.of(pc.replace_substring_regex(normalized, _UNSPACED_SCRIPTS, r" \1 "))


def _enumerate_ngrams(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand per-item n-gram counts into each n-gram's item index and its index within the item."""
    return np.repeat(np.arange(len(counts)), counts), concat_ranges(
        np.zeros_like(counts), counts
    )


def _min_edit_distance_near(
    pattern: list[int], text: np.ndarray, starts: Collection[int], padding: int
) -> int:
    """Return the pattern's minimum edit distance over padded text windows at the given starts."""
    windows = (
        _merge_overlapping_windows(sorted(starts), padding, len(pattern) + padding)
        if starts
        else []
    )
    return min(
        (fewest_edits(pattern, text[window].tolist()) for window in windows),
        default=len(pattern),
    )


def _prefilter_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _PREFILTER_BITS)).view(np.int64)


def _merge_overlapping_windows(
    positions: list[int], before: int, after: int
) -> Iterator[slice]:
    """Yield windows around positions sorted in ascending order, merging any that overlap."""
    first = last = positions[0]
    for position in positions:
        if position - before > last + after:
            yield slice(max(first - before, 0), last + after)
            first = position
        last = position
    yield slice(max(first - before, 0), last + after)
