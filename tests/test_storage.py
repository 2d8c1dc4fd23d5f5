"""Tests for scratch tables, releases and idempotent table writes."""

import datetime as dt
import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfcast.runtime import files
from shelfcast.runtime.scratch import materialize, scratch_path
from shelfcast.runtime.session import session_settings
from shelfcast.schemas import BIGINT, DATE, TEXT, table_schema
from shelfcast.sources import upserts
from shelfcast.sources.releases import ReleaseStore
from shelfcast.sources.upserts import InsertOnlyTable, UpsertTable
from tests.helpers import SimulatedCrash, assert_same_rows, frame, stopping_at

SCHEMA = table_schema(day=DATE, key=TEXT, amount=BIGINT)
MAY = dt.date(2015, 5, 1)
JUNE = dt.date(2015, 6, 1)


def add_up(rows):
    return rows.groupBy("day", "key").agg(F.sum("amount").alias("amount"))


def data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def test_scratch_tables_use_session_checkpoint_dir(spark, tmp_path):
    allow_core_conf_changes = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"
    }
    with session_settings(spark, allow_core_conf_changes):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            scratch_df = materialize(spark.range(3), "numbers")
    assert scratch_df.count() == 3
    assert all(str(tmp_path) in path for path in scratch_df.inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "anything")


@pytest.mark.parametrize(
    "name", ["", "..", "../x", "a/b", "_hidden", "a=b", "a*", "a\n"]
)
def test_rejects_unsafe_folder_names(name):
    with pytest.raises(ValueError):
        files.validate_folder_name(name)


def test_only_published_releases_are_visible(spark, tmp_path):
    releases = ReleaseStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        releases.table("t")
    first = releases.draft()
    releases.publish(first)
    unpublished = releases.draft()
    files.write_text(spark, files.join(unpublished, "t"), "half")
    assert releases.latest() == first

    third = releases.draft()
    releases.publish(third)
    assert third not in (first, unpublished)
    assert releases.table("t") == files.join(third, "t")


def test_merge_is_idempotent_and_writes_only_affected_keys(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["day", "key"], "day")
    initial_rows = [(MAY, "x", 1), (JUNE, "x", 2), (JUNE, None, 3), (JUNE, "y", 4)]
    table.merge("a", frame(spark, initial_rows, SCHEMA), add_up)
    snapshot_df = table.read()
    initial_files = data_files(tmp_path)
    for _ in range(2):
        table.merge(
            "b", frame(spark, [(JUNE, "x", 10), (JUNE, None, 20)], SCHEMA), add_up
        )
    table.merge("nothing", frame(spark, [], SCHEMA), add_up)

    updated_rows = [(JUNE, "x", 12), (JUNE, None, 23)]
    assert_same_rows(table.read(), [(MAY, "x", 1), (JUNE, "y", 4), *updated_rows])
    assert_same_rows(table.written_by("b"), updated_rows)
    assert_same_rows(snapshot_df, initial_rows)
    new_files = data_files(tmp_path) - initial_files
    assert sum(pq.read_metadata(path).num_rows for path in new_files) == 2


def test_failed_merge_is_not_visible_and_retry_applies_once(
    spark, tmp_path, monkeypatch
):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["day", "key"])

    def merge(change_id, amount):
        table.merge(change_id, frame(spark, [(MAY, "x", amount)], SCHEMA), add_up)

    for change_id, amount, next_change_id in [("a", 1, "b"), ("c.json", 100, "d")]:
        snapshot_df = table.read()
        with stopping_at(monkeypatch, files, "publish_json"), pytest.raises(
            SimulatedCrash
        ):
            merge(change_id, amount)
        assert_same_rows(table.read(), snapshot_df)
        merge(next_change_id, amount * 10)
        merge(change_id, amount)
    assert_same_rows(table.read(), [(MAY, "x", 1111)])


def test_upserts_and_deletes_match_reference_dict_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "MAX_REVISIONS", 2)
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    rng, expected, input_dir_counts = random.Random(2), {}, []
    for batch_id in range(8):
        keys = rng.sample("abcdefghijkl", 3 if batch_id else 12)
        amounts = {key: rng.choice([None, batch_id, batch_id]) for key in keys}
        batch_df = frame(
            spark, [(MAY, key, amount) for key, amount in amounts.items()], SCHEMA
        )
        table.upsert(
            f"change-{batch_id}", batch_df, delete_where=F.col("amount").isNull()
        )
        expected = {key: n for key, n in (expected | amounts).items() if n is not None}
        assert_same_rows(table.read().drop("day"), list(expected.items()))
        input_dir_counts.append(
            len({Path(path).parent for path in table.read().inputFiles()})
        )
    assert max(input_dir_counts) == 3
    assert 1 in input_dir_counts[1:]


def test_insert_writes_each_key_once_even_after_crash(spark, tmp_path, monkeypatch):
    table = InsertOnlyTable(spark, str(tmp_path), SCHEMA, "key", "day")
    x = (MAY, "x", 1)
    y = (None, "y", 2)
    z = (JUNE, "z", 3)
    table.insert_missing("01", frame(spark, [x, x, y], SCHEMA))
    initial_files = data_files(tmp_path)
    with stopping_at(monkeypatch, files, "write_text"), pytest.raises(SimulatedCrash):
        table.insert_missing("1", frame(spark, [x, y, z], SCHEMA))
    for _ in range(2):
        assert_same_rows(
            table.insert_missing("1", frame(spark, [x, y, z], SCHEMA)), [z]
        )
    assert_same_rows(table.read(), [x, y, z])
    assert initial_files < data_files(tmp_path)
