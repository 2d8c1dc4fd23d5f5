"""Batch and streaming I/O for Parquet tables."""

import re
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.runtime import files
from shelfcast.schemas import INPUT_TABLES

FILES_PER_BATCH = 1_000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table in a data folder."""
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of a data folder's input tables with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns and cast them to its types, e.g. string IDs to numeric."""
    if missing := [name for name in schema.names if name not in df.columns]:
        raise ValueError(f"the table lacks the required columns: {', '.join(missing)}")
    return df.select(*(F.col(field.name).cast(field.dataType) for field in schema))


def read_conformed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table that another program may have written, and apply ``conform_to_schema``."""
    return conform_to_schema(spark.read.parquet(path), schema)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet data from a single file or recursively from a folder."""
    parent, separator, name = str(path).rstrip("/").rpartition("/")
    # Spark can only stream a single file through a glob, so build one that matches just this name.
    pattern = "{" + re.sub(r"([*?\[\]{},\\])", r"\\\1", name) + "}"
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return reader.schema(schema).parquet(parent + separator + pattern)


def write_and_count(df: DataFrame, path: str, **options: Any) -> int:
    """Write Parquet with ``DataFrameWriter.parquet`` options and return the observed row count."""
    observation = Observation()
    df.observe(observation, F.count("*").alias("rows")).write.parquet(path, **options)
    return observation.get["rows"]


def replace_table(df: DataFrame, folder: str, name: str) -> tuple[DataFrame, int]:
    """Overwrite the output table ``name`` in a folder; return the written table and row count."""
    path = files.join(folder, name)
    row_count = write_and_count(df, path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path), row_count


def rebalance_for_write(df: DataFrame, partition_column: str) -> DataFrame:
    """Rebalance before a partitioned write to avoid small files and split skewed partitions."""
    return df.hint("rebalance", partition_column)
