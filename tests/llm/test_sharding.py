"""Tests for jump consistent hashing against the published algorithm, and for slot assignment."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfcast.llm.sharding import assign_shards, jump_hash, shard_for_key, write_shards
from tests.helpers import assert_same_rows, frame, to_tuples
from tests.llm.corpora import assert_extra_columns_preserved, documents


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_positions(sharded_df):
    positions = to_tuples(sharded_df.select("shard", "slot"))
    sizes = Counter(shard for shard, _ in positions)
    assert sorted(positions) == [
        (shard, n) for shard in sorted(sizes) for n in range(sizes[shard])
    ]


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(1)
    shard_counts = (1, 2, 40, 100_000, 2**31 - 1)
    seeds = [
        0,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
    ]
    seeds_df = frame(spark, zip(seeds), "seed bigint")
    assert to_tuples(
        seeds_df.select(
            *(jump_hash(F.col("seed"), n).alias(str(n)) for n in shard_counts)
        )
    ) == [tuple(reference_jump_hash(seed, n) for n in shard_counts) for seed in seeds]


def test_adding_shard_rebalances_by_moving_keys_only_to_new_shard(spark):
    shards = to_tuples(
        spark.range(20_000).select(*(shard_for_key(F.col("id"), n) for n in (9, 10)))
    )
    destination_shards = [after for before, after in shards if before != after]
    assert set(destination_shards) == {9}
    assert all(
        1_850 < size < 2_150 for size in Counter(after for _, after in shards).values()
    )


def test_slots_are_independent_of_partitioning(spark):
    ids_df = spark.range(3_000).toDF("doc_id")
    sharded_df = assign_shards(ids_df, 4, rows_per_cell=50)
    assert_contiguous_positions(sharded_df)
    assert_same_rows(sharded_df, assign_shards(ids_df.repartition(7), 4))


def test_skewed_null_and_duplicate_keys_get_unique_slots(spark):
    rows = [(7, "same")] * 600 + [(None, None)] * 50 + [(1, ""), (2, "x" * 2_000_000)]
    docs_df = documents(spark, rows).withColumn(
        "slot", F.create_map(F.lit("a"), F.lit(1))
    )
    sharded_df = assign_shards(docs_df, 3, rows_per_cell=20)
    assert_contiguous_positions(sharded_df)
    assert_same_rows(sharded_df.select("doc_id", "text"), rows)
    assert sharded_df.select("doc_id", "shard").distinct().count() == 4
    assert_extra_columns_preserved(sharded_df)


def test_shards_are_written_in_slot_order(spark, tmp_path):
    sharded_df = assign_shards(spark.range(200), 2, key_col="id")
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=30)
    second_chunk_df = spark.read.parquet(str(tmp_path / "shards/shard=1/chunk=1"))
    assert [row.slot for row in second_chunk_df.collect()] == list(range(30, 60))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 200


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, []), 5).collect() == []
    with pytest.raises(ValueError, match="positive"):
        shard_for_key(F.col("id"), 0)
