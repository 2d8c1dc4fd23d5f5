"""Tests for scratch table cleanup and shipping the library to executors."""

import sys
from pathlib import Path
from urllib.parse import urlparse

import pytest

from shelfcast.runtime.scratch import intermediate_tables, materialize
from shelfcast.runtime.shipping import ship_library
from tests.helpers import SimulatedCrash


def input_files_exist(df) -> bool:
    return all(Path(urlparse(uri).path).exists() for uri in df.inputFiles())


def test_only_retained_tables_survive_context_exit(spark):
    original_conf = spark.conf.getAll
    with intermediate_tables(spark) as retain_outer:
        with intermediate_tables(spark) as retain_inner:
            scratch_df = materialize(spark.range(5), "step")
            partial_df = retain_inner(scratch_df.filter("id > 1"), "partial")
        assert input_files_exist(partial_df) and not input_files_exist(scratch_df)
        result_df = retain_outer(partial_df.filter("id > 2"), "result")
    assert result_df.count() == 2 and not input_files_exist(partial_df)
    assert spark.conf.getAll == original_conf


def test_intermediate_tables_are_deleted_on_failure(spark):
    with pytest.raises(SimulatedCrash), intermediate_tables(spark):
        scratch_df = materialize(spark.range(5), "step")
        raise SimulatedCrash
    assert not input_files_exist(scratch_df) and input_files_exist(
        materialize(spark.range(5), "later")
    )


def test_ship_library_is_idempotent(spark):
    ship_library(spark)
    ship_library(spark)
    sys_path_rdd = spark.sparkContext.parallelize([0], 1).flatMap(lambda _: sys.path)
    assert (
        sum(entry.endswith("shelfcast-modules.zip") for entry in sys_path_rdd.collect())
        == 1
    )
