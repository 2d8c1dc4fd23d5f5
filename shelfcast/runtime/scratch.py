"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table truncates lineage, survives executor loss, can be read by several branches
of a plan with independent column pruning, and gives the optimizer accurate size statistics.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from shelfcast.runtime import files
from shelfcast.runtime.session import session_settings

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = threading.Lock()
_application_folders: dict[tuple[str, str], str] = {}
_working_folder: ContextVar[str | None] = ContextVar("working_folder", default=None)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique temporary path on shared storage.

    It is deleted when the Spark application or the enclosing ``intermediate_tables`` context exits.
    """
    return _new_path(_working_folder.get() or application_folder(spark), label)


def application_folder(spark: SparkSession) -> str:
    """Return this application's scratch folder on shared storage, which is deleted on exit."""
    with _lock:
        checkpoint_dir = _checkpoint_folder(spark)
        cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
        if cache_key not in _application_folders:
            _application_folders[cache_key] = files.make_temporary_folder(
                spark, checkpoint_dir, "shelfcast"
            )
    return _application_folders[cache_key]


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back to avoid recomputation."""
    return _write_and_read_back(df, scratch_path(df.sparkSession, label))


def materialize_with_metric(
    df: DataFrame, label: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Like ``materialize``, but also return an aggregate metric observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, metric.alias("measure")), label
    )
    return materialized_df, observation.get["measure"]


@contextmanager
def intermediate_tables(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete the scratch tables created inside this context when it exits.

    Yields a function like ``materialize`` for results that must outlive the context. Inside the
    context, shuffle files are deleted as each query finishes, not at a later garbage collection.
    """
    parent_dir = _working_folder.get() or application_folder(spark)
    # When contexts overlap, only the first one overrides and restores the setting.
    cleanup_settings = (
        {}
        if spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "true"
        else {_SHUFFLE_CLEANUP_SETTING: "true"}
    )
    with session_settings(spark, cleanup_settings), files.working_folder(
        spark, parent_dir, "work"
    ) as folder:
        token = _working_folder.set(folder)
        try:
            yield lambda df, label: _write_and_read_back(
                df, _new_path(parent_dir, label)
            )
        finally:
            _working_folder.reset(token)


def enable_checkpoints(spark: SparkSession) -> None:
    """Point ``checkpoint()`` at shared storage if the SparkContext has no checkpoint directory."""
    folder = application_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)


def _new_path(folder: str, label: str) -> str:
    return files.join(folder, f"{label}-{uuid.uuid4().hex}")


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfcast-"))
    return sc.getCheckpointDir()
