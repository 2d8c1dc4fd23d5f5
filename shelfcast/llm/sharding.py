"""Stable shards by jump consistent hashing (Lamping and Veach, 2014), in built-in functions only.

A row's shard follows from its key and the number of shards, with no ring or table to keep. Going
from n shards to n + 1 moves one row in n + 1, and all of those into the new shard.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from shelfcast.llm.frames import let, unique_column_name
from shelfcast.operators.joins import as_lookup
from shelfcast.runtime.scratch import materialize_with_metric

ROWS_PER_CELL = 20_000

# The multiplier of the paper's 64-bit linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757
_LOW_32_BITS_MASK = 2**32 - 1
# A key makes about ln(shards) jumps. Even with 2^31 shards, the odds of this many are below 1e-50.
_MAX_JUMPS = 128


def jump_hash(seed: Column, shards: int) -> Column:
    """The shard, from 0, of a 64-bit number; equal to that of any other jump hash."""
    if not 0 < shards < 2**31:
        raise ValueError(f"the number of shards must be a positive int, not {shards}")

    def jump(state: Column, _step: Column) -> Column:
        def land(random: Column) -> Column:
            stride = F.lit(2.0**31) / (F.shiftright(random["high"], 1) + 1)
            return _state(random, state["next"], F.floor((state["next"] + 1) * stride))

        return F.when(
            state["next"] < shards, let(_advance_lcg(state["random"]), land)
        ).otherwise(state)

    zero = F.lit(0).cast("bigint")
    start = _state(_uint64_struct(F.shiftrightunsigned(seed, 32), seed), zero, zero)
    steps = F.sequence(F.lit(1), F.lit(min(shards, _MAX_JUMPS)))
    return F.aggregate(steps, start, jump, lambda state: state["shard"].cast("int"))


def shard_for_key(key: Column, shards: int) -> Column:
    """The shard of a key of any type. Keys are hashed as text, so 7 and "7" go together."""
    return jump_hash(_key_hash(key), shards)


def assign_shards(
    rows: DataFrame,
    shards: int,
    key_col: str = "doc_id",
    rows_per_cell: int = ROWS_PER_CELL,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` there, which counts from 0 without gaps.

    Slots follow the keys' hashes, so a shard is well mixed and its order doesn't depend on how the
    input is partitioned. No task numbers a whole shard: it is cut into cells of about
    ``rows_per_cell`` rows, each numbered by itself from the count of the cells before it.

    Null is a key like any other. Rows with equal keys, repeated rows included, share a shard and
    get different slots; a cell that such a key overfills is split further, in no defined order.
    Other columns may hold anything. An empty table gives an empty result.
    """
    key = F.col(key_col)
    stored, total = materialize_with_metric(
        rows.select(
            F.struct("*").alias("row"),
            shard_for_key(key, shards).alias("shard"),
            F.shiftrightunsigned(_key_hash(key), 1).alias("order"),
            F.xxhash64(key, *_atomic_columns(rows)).alias("content"),
            F.monotonically_increasing_id().alias("serial"),
        ),
        "sharded",
        F.count("*"),
    )
    cell_bits = (total // (shards * rows_per_cell)).bit_length()
    in_cells = stored.withColumn("cell", F.shiftright("order", 63 - cell_bits))
    in_parts = _split_oversized_cells(in_cells, 2 * rows_per_cell)

    part = ["shard", "cell", "part"]
    before = Window.partitionBy("shard").orderBy("cell", "part")
    starts = (
        in_parts.groupBy(*part)
        .count()
        .select(*part, (F.sum("count").over(before) - F.col("count")).alias("start"))
    )
    within = Window.partitionBy(*part).orderBy("order", "content", "serial")
    numbered = in_parts.join(as_lookup(starts, "cell-starts"), part).withColumn(
        "slot", F.col("start") + F.row_number().over(within) - 1
    )
    place = unique_column_name(rows, "place")
    return (
        numbered.select("row.*", F.struct("shard", "slot").alias(place))
        .withColumns({name: F.col(place)[name] for name in ("shard", "slot")})
        .drop(place)
    )


def write_shards(assigned: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write ``assign_shards``' result to a new folder: ``shard=N/chunk=M``, in order of slot."""
    (
        assigned.withColumn("chunk", F.floor(F.col("slot") / rows_per_file))
        .repartition("shard", "chunk")
        .sortWithinPartitions("shard", "chunk", "slot")
        .write.partitionBy("shard", "chunk")
        .parquet(path)
    )


def _split_oversized_cells(in_cells: DataFrame, most_rows: int) -> DataFrame:
    full = (
        in_cells.groupBy("shard", "cell")
        .agg(F.ceil(F.count("*") / most_rows).alias("parts"))
        .filter(F.col("parts") > 1)
    )
    return in_cells.join(
        as_lookup(full, "full-cells"), ["shard", "cell"], "left"
    ).withColumn("part", F.pmod(F.xxhash64("serial"), F.coalesce("parts", F.lit(1))))


def _key_hash(key: Column) -> Column:
    return F.xxhash64(key.cast("string"))


def _atomic_columns(rows: DataFrame) -> list[Column]:
    return [
        F.col("`" + field.name.replace("`", "``") + "`")
        for field in rows.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]


def _state(random: Column, shard: Column, following: Column) -> Column:
    return F.struct(
        random.alias("random"), shard.alias("shard"), following.alias("next")
    )


def _uint64_struct(high: Column, low: Column) -> Column:
    return F.struct(
        high.bitwiseAND(_LOW_32_BITS_MASK).alias("high"),
        low.bitwiseAND(_LOW_32_BITS_MASK).alias("low"),
    )


def _advance_lcg(random: Column) -> Column:
    """``random * _MULTIPLIER + 1`` modulo 2^64, in halves because ANSI arithmetic doesn't wrap.

    The multiplier's lower half is taken as a signed number, so that no product exceeds 63 bits.
    """
    upper = (_LCG_MULTIPLIER + 2**31) >> 32
    lower = _LCG_MULTIPLIER - (upper << 32)
    low = random["low"] * lower + 1
    crossed = (random["high"] * lower).bitwiseAND(_LOW_32_BITS_MASK) + random[
        "low"
    ] * upper
    return _uint64_struct(crossed + F.shiftright(low, 32), low)
