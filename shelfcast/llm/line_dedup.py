"""Removing lines that repeat or nearly repeat an earlier line, in built-in functions only.

This is an exact set-similarity self-join (Xiao, Wang, Lin and Yu, WWW 2008). With the tokens of
every line ordered rarest first, two similar lines must share a token near the start of both, so
only these prefixes are joined. Length, positional and bitmap filters in the join's condition drop
the pairs that cannot be similar, and the few that remain are verified on their words.

Large groups never turn into all their pairs. Lines with equal tokens are reduced to the first
before the join. And as one earlier match is enough to remove a line, the lines under a crowded
token are first compared with its earliest few only; two lines removed that way are not paired.
"""

import json
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.frames import let, unique_column_name, with_lookup_columns
from shelfcast.llm.line_filters import Bounds, bitmap_columns, filtered_join
from shelfcast.operators.joins import as_lookup, broadcast_if_small, join_null_safe
from shelfcast.runtime.scratch import intermediate_tables, materialize

# Words are counted in hashed counters, which every task gets: more of them for more documents.
_DOCUMENTS_PER_COUNTER = 4
_FEWEST_COUNTERS, _MOST_COUNTERS = 2**16, 2**22
# A token is one long: its frequency level above its word's hash, so sorting puts the rarest first.
_HASH_BITS = 56
_LEVELS_PER_DOUBLING = 2
# A token is crowded if it is this frequent, and in the prefixes of this many lines of like size.
_CROWDED_LEVEL = 10 * _LEVELS_PER_DOUBLING
_CROWDED_LINES = 128
_LEADERS_PER_TOKEN = 3
_SIZE_CLASS_RATIO = 1.5
_KEY_BITS = 40

_DOCUMENT_KEY = ["id", "version"]
_LINE_KEY = [*_DOCUMENT_KEY, "line_number"]


def remove_near_duplicate_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every line whose Jaccard similarity to an earlier line is at least ``threshold``.

    Lines end at line feeds. A line's tokens are its distinct lower-cased words, which spaces, tabs
    and carriage returns separate. Earlier means in a document with a smaller id, or further up in
    the same one; an earlier line counts even if it is itself removed. The text column is
    rewritten, and ``lines_kept`` and ``lines_removed`` count the lines that have words.

    Blank lines always stay, and a null or empty text stays as it is. Long texts and lines are
    compared whole. A null id is the smallest. Different texts under one id are ordered by their
    hash; rows equal in id and text are one document and all get its result. An empty table gives
    an empty result.
    """
    bounds = Bounds.of(threshold)
    text = F.col(text_col)
    document = {"id": F.col(id_col), "version": F.xxhash64(text)}
    texts = docs.select(
        *(key.alias(name) for name, key in document.items()), text.alias("text")
    )
    with intermediate_tables(docs.sparkSession) as keep:
        staying = _find_retained_lines(texts, bounds)
        kept = keep(
            staying.groupBy(*_DOCUMENT_KEY).agg(
                F.collect_list("line_number").alias("numbers")
            ),
            "kept-lines",
        )

    result = unique_column_name(docs, "result")
    rewritten = with_lookup_columns(
        docs,
        broadcast_if_small(kept),
        document,
        lambda found: {
            result: _rebuild_text(text, F.coalesce(found["numbers"], F.array()))
        },
    )
    fields = {text_col: "text", "lines_kept": "kept", "lines_removed": "removed"}
    return rewritten.withColumns(
        {name: F.col(result)[field] for name, field in fields.items()}
    ).drop(result)


def _find_retained_lines(texts: DataFrame, bounds: Bounds) -> DataFrame:
    hashed = _hash_lines(texts).persist()
    try:
        levels = _frequency_levels(hashed, texts.count())
        lines = materialize(_get_first_occurrences(hashed, bounds, levels), "lines")
    finally:
        hashed.unpersist(blocking=True)
    with_leaders = _find_leader_pairs(lines, bounds)
    removed_early = materialize(
        _later_matches(with_leaders, lines, texts, bounds), "removed"
    )
    remaining = _find_remaining_pairs(lines, removed_early, bounds)
    removed = removed_early.union(_later_matches(remaining, lines, texts, bounds))
    return lines.join(as_lookup(removed.select("line"), "removed"), "line", "left_anti")


def _hash_lines(texts: DataFrame) -> DataFrame:
    """The place of each line that has words, and the ``hashes`` of the distinct ones."""
    contents = F.posexplode(F.split(_normalize_text(F.col("text")), "\n"))
    hashes = F.transform(F.split("content", " "), lambda word: F.xxhash64(word))
    return (
        texts.select(*_DOCUMENT_KEY, contents.alias("line_number", "content"))
        .filter(F.ltrim("content") != "")
        .select(
            *_LINE_KEY,
            F.array_except(hashes, F.array(F.xxhash64(F.lit("")))).alias("hashes"),
        )
    )


def _frequency_levels(hashed: DataFrame, documents: int) -> list[int]:
    """For each counter, the logarithm of how many of all lines hold the words that hash to it.

    Words that share a counter seem more frequent than they are. That costs time, never a match.
    """
    wanted = 2 ** (documents // _DOCUMENTS_PER_COUNTER).bit_length()
    slots = min(max(wanted, _FEWEST_COUNTERS), _MOST_COUNTERS)
    by_level = (
        hashed.select(F.explode("hashes").alias("hash"))
        .groupBy(_counter_index(F.col("hash"), slots).alias("slot"))
        .count()
        .groupBy(F.floor(F.log2("count") * _LEVELS_PER_DOUBLING))
        .agg(F.collect_list("slot"))
    )
    levels = [0] * slots
    for level, slots_at_level in by_level.collect():
        for slot in slots_at_level:
            levels[slot] = level
    return levels


def _counter_index(word_hash: Column, slots: int) -> Column:
    return word_hash.bitwiseAND(slots - 1)


def _get_first_occurrences(
    hashed: DataFrame, bounds: Bounds, levels: list[int]
) -> DataFrame:
    """The first line with each set of tokens: its place, size, bitmaps and prefix."""
    level_table = F.from_json(
        F.lit(json.dumps(levels, separators=",:")), "array<bigint>"
    )

    def token(word_hash: Column) -> Column:
        level = level_table[_counter_index(word_hash, len(levels))]
        low_bits = F.shiftrightunsigned(word_hash, 64 - _HASH_BITS)
        # An array known to hold no nulls is sorted as plain longs.
        return F.coalesce(F.shiftleft(level, _HASH_BITS).bitwiseOR(low_bits), F.lit(0))

    tokenized = hashed.withColumn("tokens", F.sort_array(F.transform("hashes", token)))
    size = F.size("tokens").cast("bigint")
    described = tokenized.select(
        *_LINE_KEY,
        F.xxhash64("tokens").alias("fingerprint"),
        size.alias("size"),
        *bitmap_columns(F.col("hashes")),
        F.slice("tokens", 1, bounds.prefix_length(size).cast("int")).alias("prefix"),
    )
    copies = Window.partitionBy("fingerprint", "bits").orderBy(*_LINE_KEY)
    return (
        described.withColumn("copy", F.row_number().over(copies))
        .filter(F.col("copy") == 1)
        .drop("fingerprint", "copy")
        .withColumns(
            {
                "line": F.monotonically_increasing_id(),
                "class": _size_class(F.col("size")),
            }
        )
    )


def _build_postings(lines: DataFrame) -> DataFrame:
    return lines.select(
        "*", F.posexplode_outer("prefix").alias("position", "token")
    ).drop("prefix")


def _find_leader_pairs(lines: DataFrame, bounds: Bounds) -> DataFrame:
    """Pair the lines under each crowded token with the earliest few of them."""
    frequent = _with_size_class_key(
        _build_postings(lines).filter(F.col("token") >= _CROWDED_LEVEL << _HASH_BITS)
    )
    crowded_tokens = (
        frequent.groupBy("token").count().filter(F.col("count") > _CROWDED_LINES)
    )
    crowded = frequent.join(as_lookup(crowded_tokens.drop("count"), "crowded"), "token")
    crowded = materialize(crowded, "crowded")
    leaders = crowded.withColumn(
        "rank", F.row_number().over(Window.partitionBy("token").orderBy(*_LINE_KEY))
    ).filter(F.col("rank") <= _LEADERS_PER_TOKEN)
    leaders = as_lookup(leaders.drop("rank", *_LINE_KEY), "leaders")
    pairs = filtered_join(crowded, leaders, bounds, longer_first=False)
    return pairs.select("line", "other").distinct()


def _find_remaining_pairs(
    lines: DataFrame, removed: DataFrame, bounds: Bounds
) -> DataFrame:
    """All pairs that may be similar, unless both lines are ``removed`` already.

    The shorter line of a pair is met in its head, the longer one anywhere in its prefix.
    """
    marks = broadcast_if_small(removed.select("line", F.lit(True).alias("removed")))
    open_lines = (
        lines.drop(*_LINE_KEY)
        .join(marks, "line", "left")
        .filter(F.col("removed").isNull())
    )
    postings = _build_postings(open_lines)
    of_removed = as_lookup(_build_postings(removed.drop(*_LINE_KEY)), "removed")

    size = F.col("size")
    classes = F.sequence("class", _size_class(size * bounds.bottom / bounds.top))
    head_length = bounds.head_length(size, F.floor(F.pow(_SIZE_CLASS_RATIO, "class")))
    heads = open_lines.withColumn("class", F.explode_outer(classes)).withColumn(
        "prefix", F.slice("prefix", 1, head_length.cast("int"))
    )
    return (
        filtered_join(
            _with_size_class_key(postings),
            _with_size_class_key(_build_postings(heads)),
            bounds,
            longer_first=True,
        )
        .union(filtered_join(postings, of_removed, bounds, longer_first=False))
        .groupBy("line", "other", "matches_needed")
        .count()
        .filter(F.col("count") >= F.col("matches_needed"))
        .select("line", "other")
    )


def _size_class(size: Column) -> Column:
    return F.floor(F.log(size) / math.log(_SIZE_CLASS_RATIO))


def _with_size_class_key(postings: DataFrame) -> DataFrame:
    """Put the longer line's size class, and so most of the length filter, into the join key."""
    key = F.shiftrightunsigned(F.xxhash64("token", "class"), 64 - _KEY_BITS)
    return postings.withColumn("token", key)


def _later_matches(
    pairs: DataFrame, lines: DataFrame, texts: DataFrame, bounds: Bounds
) -> DataFrame:
    """Verify pairs on their words, and return the ``lines`` that have an earlier match."""
    pairs = materialize(pairs, "pairs")
    paired = pairs.select(F.explode(F.array("line", "other")).alias("line")).distinct()
    paired_lines = materialize(
        lines.join(as_lookup(paired, "paired"), "line"), "paired"
    )
    contents = materialize(_fetch_line_contents(paired_lines, texts), "contents")
    places = paired_lines.select("line", F.struct(*_LINE_KEY).alias("place"))
    is_later = F.col("place") > F.col("other_place")
    ordered = F.when(is_later, F.array("line", "other")).otherwise(
        F.array("other", "line")
    )
    partners = (
        pairs.join(places, "line")
        .join(places.toDF("other", "other_place"), "other")
        .select(ordered[0].alias("of"), ordered[1].alias("other"))
        .join(contents.toDF("other", "other_size", "other_content"), "other")
    )

    # The closing space ensures that the empty word is there, to be subtracted.
    together = F.split(F.concat_ws(" ", "content", "other_content", F.lit("")), " ")
    union = F.size(F.array_distinct(together)).cast("bigint") - 1
    size = F.col("size")
    other_size = F.col("other_size")
    similar = size + other_size - union >= bounds.overlap(size, other_size)
    matched = contents.join(
        partners, (F.col("line") == F.col("of")) & similar, "left_semi"
    )
    return paired_lines.join(matched, "line", "left_semi")


def _fetch_line_contents(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch lines from their documents: rows of ``line``, ``size`` and ``content``."""
    wanted = lines.groupBy(*_DOCUMENT_KEY).agg(
        F.collect_list(F.struct("line", "line_number", "size")).alias("wanted")
    )
    fetched = let(
        F.split("text", "\n"),
        lambda all_lines: F.transform(
            "wanted",
            lambda one: one.withField("content", F.get(all_lines, one["line_number"])),
        ),
    )
    return (
        join_null_safe(texts, as_lookup(wanted, "wanted"), _DOCUMENT_KEY, "inner")
        .select(F.inline_outer(fetched))
        .select("line", "size", _normalize_text(F.col("content")).alias("content"))
        .distinct()
    )


def _rebuild_text(text: Column, kept_numbers: Column) -> Column:
    """A struct of the ``text`` with only these and the blank lines, and the counts."""

    def from_lines(lines: Column) -> Column:
        blank = F.transform(lines, lambda line, n: F.when(~line.rlike("[^ \t\r]"), n))
        return let(
            F.sort_array(F.concat(kept_numbers, F.array_compact(blank))),
            lambda numbers: F.struct(
                F.array_join(F.transform(numbers, lambda n: lines[n]), "\n").alias(
                    "text"
                ),
                F.size(kept_numbers).alias("kept"),
                F.coalesce(F.array_size(lines) - F.size(numbers), F.lit(0)).alias(
                    "removed"
                ),
            ),
        )

    return let(F.split(text, "\n"), from_lines)


def _normalize_text(text: Column) -> Column:
    """Lower case, with only spaces between the words of a line."""
    spaced = F.replace(
        F.replace(text, F.lit("\t"), F.lit(" ")), F.lit("\r"), F.lit(" ")
    )
    return F.lower(
        F.when(text.contains("\t") | text.contains("\r"), spaced).otherwise(text)
    )
