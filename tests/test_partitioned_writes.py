"""Tests for skipping the sort when writing to a small number of partitions."""

import pytest
from shelfcast.runtime.session import enable_unsorted_writes, session_settings

MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def test_unsorted_writes_preserve_configured_open_file_limit(spark):
    with session_settings(spark, {MAX_OPEN_FILES_SETTING: "5"}):
        enable_unsorted_writes(spark)
        assert spark.conf.get(MAX_OPEN_FILES_SETTING) == "5"
