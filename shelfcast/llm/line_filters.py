"""Cheap candidate filters that never drop a pair of lines meeting the Jaccard threshold."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TOKENS_PER_BITMAP = 64
# Each block of this many tokens adds one prefix token and one required match (Wang, Li and Feng,
# SIGMOD 2012), because long lines share rare tokens by chance and saturate their bitmaps.
_TOKENS_PER_EXTRA_MATCH = 64


@dataclass(frozen=True)
class Bounds:
    """Integer bounds implied by a Jaccard similarity threshold of ``top / bottom``."""

    top: int
    bottom: int

    @classmethod
    def of(cls, threshold: float) -> "Bounds":
        if not 0.1 <= threshold <= 1:
            raise ValueError(f"the threshold must be from 0.1 to 1, not {threshold}")
        return cls(*Fraction(threshold).limit_denominator(10_000).as_integer_ratio())

    def reached(self, numerator: Column, denominator: Column) -> Column:
        return numerator * self.bottom >= denominator * self.top

    def overlap(self, size: Column, other_size: Column) -> Column:
        """Return the minimum number of tokens shared by two similar lines of these sizes."""
        return _ceil_div((size + other_size) * self.top, self.top + self.bottom)

    def prefix_length(self, size: Column) -> Column:
        """Return the prefix length (rarest tokens first) needed to match any similar line."""
        return (
            size - _ceil_div(size * self.top, self.bottom) + _min_required_matches(size)
        )

    def head_length(self, size: Column, other_size: Column) -> Column:
        """Return the prefix length needed to match similar lines no shorter than either size."""
        return (
            size
            - self.overlap(size, F.greatest(size, other_size))
            + _min_required_matches(size)
        )


def bitmap_columns(hashes: Column) -> list[Column]:
    """Return the bitmap columns ``filtered_join`` requires in addition to ``line`` and ``size``."""
    half_bitmap = F.when(
        F.size(hashes) > _TOKENS_PER_BITMAP, _bitmap(hashes, of_half=True)
    )
    return [
        _bitmap(hashes, of_half=False).alias("bits"),
        half_bitmap.alias("half_bits"),
    ]


def filtered_join(
    a: DataFrame, b: DataFrame, bounds: Bounds, longer_first: bool
) -> DataFrame:
    """Join (``token``, ``position``) postings, applying length, bitmap and positional filters."""
    # Pack size and position into one shuffle column. Capping the position only loosens the filter.
    packed = F.shiftleft("size", 8) + F.least("position", F.lit(255))
    a, b = (side.withColumn("extent", packed) for side in (a, b))
    size_a, size_b = (F.shiftright(f"{side}.extent", 8) for side in "ab")
    position_a, position_b = (F.col(f"{side}.extent").bitwiseAND(255) for side in "ab")

    line_a, line_b = F.col("a.line"), F.col("b.line")
    is_longer = (size_a > size_b) | ((size_a == size_b) & (line_a > line_b))
    pair_filter = is_longer if longer_first else line_a != line_b
    length_filter = bounds.reached(size_a, size_b) & bounds.reached(size_b, size_a)

    min_distance = _hamming_lower_bound()
    bitmap_filter = bounds.reached(
        size_a + size_b - min_distance, size_a + size_b + min_distance
    )

    matches_needed = _min_required_matches(F.least(size_a, size_b))
    remaining_tokens = F.least(size_a - position_a, size_b - position_b)
    positional_filter = (
        remaining_tokens > bounds.overlap(size_a, size_b) - matches_needed
    )

    same_token = F.col("a.token") == F.col("b.token")
    join_condition = (
        same_token & bitmap_filter & pair_filter & length_filter & positional_filter
    )
    return (
        a.alias("a")
        .join(b.alias("b"), join_condition)
        .select(
            "a.line",
            F.col("b.line").alias("other"),
            matches_needed.alias("matches_needed"),
        )
    )


def _bitmap(hashes: Column, of_half: bool) -> Column:
    """Build a 64-bit XOR bitmap from a line's hashes (Sandes, Teodoro and Melo, 2020)."""

    def flip_bit(acc: Column, word_hash: Column) -> Column:
        bit = (
            F.shiftrightunsigned(word_hash, 63) if of_half else F.lit(1).cast("bigint")
        )
        bit_index = word_hash.bitwiseAND(63).cast("int")
        return acc.bitwiseXOR(F.call_function("shiftleft", bit, bit_index))

    return F.aggregate(hashes, F.lit(0).cast("bigint"), flip_bit)


def _hamming_lower_bound() -> Column:
    """Return a lower bound on the Hamming distance between the token sets of ``a`` and ``b``.

    Each differing bit implies a token present in only one line. Long lines have a second bitmap
    covering half their tokens, so differences are counted separately for each half.
    """
    full_xor = F.col("a.bits").bitwiseXOR(F.col("b.bits"))
    half_xor = F.coalesce(
        F.col("a.half_bits").bitwiseXOR(F.col("b.half_bits")), F.lit(0)
    )
    return F.bit_count(full_xor.bitwiseXOR(half_xor)) + F.bit_count(half_xor)


def _min_required_matches(size: Column) -> Column:
    return _ceil_div(size + 1, _TOKENS_PER_EXTRA_MATCH)


def _ceil_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend + (divisor - 1), F.lit(divisor))
