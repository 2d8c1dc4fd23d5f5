"""Parquet tables that apply each named change (an upload or a micro-batch) exactly once.

A change writes only its own rows to avoid write amplification: late-arriving sales span almost
every month, so rewriting the affected months would rewrite the whole table. Each table supports
only one writer at a time.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, StructType

from shelfcast.operators.joins import join_null_safe
from shelfcast.runtime import files
from shelfcast.schemas import TEXT, table_schema
from shelfcast.sources.parquet import (
    rebalance_for_write,
    conform_to_schema,
    empty_table,
    write_and_count,
)

# Maximum number of revisions that readers merge with the base.
MAX_REVISIONS = 12

_KEY_FILTER_BUCKETS = 2**22
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key, stored as a base plus later revisions.

        parts/<id>/                      immutable data files
        commits/<number>.<change>.json   the active parts after a change, with their row counts

    Changes are atomic: each becomes visible once its commit file exists, so readers never see a
    partial or failed write. Parts that the latest commit doesn't reference can be deleted.
    ``partition_by`` may name a non-null date column in the key; a merge then reads only the
    affected partitions.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    key: Sequence[str]
    partition_by: str | None = None

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return not self._commit_count()

    def has_applied(self, change: str) -> bool:
        """Return whether the change has been committed."""
        return self._commit(change=files.validate_folder_name(change)) is not None

    def read(self) -> DataFrame:
        """Read the current snapshot of the table. Later changes don't affect the result."""
        return self._resolve(list(self._parts())).drop("deleted")

    def read_among(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows that match ``keys_df``, whose columns must be a subset of the key.

        Each part is prefiltered by the keys' hash buckets, which are few enough to broadcast.
        This avoids shuffling the other rows, both when merging revisions and in the exact join.
        """
        buckets_df = F.broadcast(
            keys_df.select(_mesh(keys_df.columns).alias("_mesh")).distinct()
        )
        candidates_df = self._resolve(
            list(self._parts()),
            lambda df: df.join(
                buckets_df, _mesh(keys_df.columns) == F.col("_mesh"), "left_semi"
            ),
        )
        return join_null_safe(
            candidates_df.drop("deleted"), keys_df, keys_df.columns, "left_semi"
        )

    def written_by(self, change: str, **extra_columns: DataType) -> DataFrame:
        """Read the rows that a change upserted or deleted, with any requested extra columns."""
        commit = self._commit(change=files.validate_folder_name(change))
        if commit is None:
            raise ValueError(f"{change} has not been applied to {self.folder}")
        return self._scan(commit["written"], **extra_columns).drop("deleted")

    def upsert(
        self, change: str, rows: DataFrame, delete_where: Column | None = None
    ) -> None:
        """Upsert or delete rows (at most one per key). No-op if the change is already applied."""
        if self.has_applied(change):
            return
        is_deleted = (
            F.lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        new_part = self._write(rows.withColumn("deleted", is_deleted))
        commit = {
            "written": next(iter(new_part)),
            "parts": self._compacted(self._parts() | new_part),
        }
        filename = f"{self._commit_count():09d}.{change}.json"
        files.publish_json(self.spark, files.join(self._commits, filename), commit)

    def merge(
        self, change: str, rows: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``combine`` to ``rows`` (one per key) and matching stored rows, then upsert."""
        rows = conform_to_schema(rows, self.schema)
        if self.is_new() or self.has_applied(change):
            self.upsert(change, rows)
            return
        rows.persist()
        try:
            existing_df = self.read_among(rows.select(*self.key))
            if self.partition_by:
                affected_dates = _collect_distinct_dates(rows, self.partition_by)
                existing_df = existing_df.filter(
                    F.col(self.partition_by).cast("string").isin(affected_dates)
                )
            self.upsert(change, combine(existing_df.unionByName(rows)))
        finally:
            rows.unpersist()

    def _resolve(
        self,
        parts: list[str],
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        if not parts:
            return empty_table(self.spark, self.schema)
        base, *revisions = parts
        rows = prefilter(self._scan(base))
        if revisions:
            revisions_df = prefilter(self._revised_rows(revisions))
            unchanged_df = join_null_safe(
                rows, revisions_df.select(*self.key), self.key, "left_anti"
            )
            rows = unchanged_df.union(self._newest(revisions_df))
        return rows.filter(~F.col("deleted"))

    def _compacted(self, parts: dict[str, int]) -> dict[str, int]:
        """Rewrite the base if revisions exceed its row count, or merge them if too numerous."""
        base, *revisions = parts
        if sum(parts[revision] for revision in revisions) > parts[base]:
            return self._write(self._resolve(list(parts)))
        if len(revisions) > MAX_REVISIONS:
            return {base: parts[base]} | self._write(
                self._newest(self._revised_rows(revisions))
            )
        return parts

    def _revised_rows(self, revisions: list[str]) -> DataFrame:
        revision_dfs = [
            self._scan(part_id).withColumn("_revision", F.lit(number))
            for number, part_id in enumerate(revisions)
        ]
        return reduce(DataFrame.union, revision_dfs)

    def _newest(self, revisions_df: DataFrame) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("_revision"))
        )
        return (
            revisions_df.withColumn("_rank", rank)
            .filter("_rank = 1")
            .drop("_rank", "_revision")
        )

    def _write(self, rows: DataFrame) -> dict[str, int]:
        part_id = uuid.uuid4().hex
        rows = rows.withColumns(
            {f.name: F.col(f.name).cast(f.dataType) for f in self.schema}
        )
        if self.partition_by:
            rows = rebalance_for_write(rows, self.partition_by)
        return {
            part_id: write_and_count(
                rows, self._path(part_id), partitionBy=self.partition_by
            )
        }

    def _scan(self, part_id: str, **extra_columns: DataType) -> DataFrame:
        schema = table_schema(*self.schema, deleted=BooleanType(), **extra_columns)
        return (
            self.spark.read.schema(schema)
            .parquet(self._path(part_id))
            .select(*schema.names)
        )

    def _path(self, part_id: str) -> str:
        return files.join(self.folder, "parts", part_id)

    def _parts(self) -> dict[str, int]:
        count = self._commit_count()
        return self._commit(number=f"{count - 1:09d}")["parts"] if count else {}

    def _commit_count(self) -> int:
        return files.count_names(self.spark, self._commits, "*.json")

    def _commit(self, number: str = "?" * 9, change: str = "*") -> dict | None:
        for filename in files.list_names(
            self.spark, self._commits, f"{number}.{change}.json"
        ):
            return files.read_json(self.spark, files.join(self._commits, filename))
        return None

    @property
    def _commits(self) -> str:
        return files.join(self.folder, "commits")


@dataclass(frozen=True)
class InsertOnlyTable:
    """A plain Parquet table in ``rows/`` that deduplicates incoming rows by key.

    Each change writes to its own folder within a date partition, so existing rows are never
    rewritten and a retried change overwrites only its own output.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    key: str
    partition_by: str

    def read(self) -> DataFrame:
        """Read the whole table."""
        paths = [self._rows] if files.exists(self.spark, self._rows) else []
        return self._scan(paths).drop("change")

    def insert_missing(
        self, change: str, rows: DataFrame, exclude_df: DataFrame | None = None
    ) -> DataFrame:
        """Insert rows whose key is not in this table or ``exclude_df``; return the written rows.

        Rows with the same key must be exact duplicates. They then share a date, so only the
        incoming rows' partitions are listed and scanned, however long ago a key first arrived.
        """
        marker_path = files.join(
            self.folder, "applied", files.validate_folder_name(change)
        )
        rows = conform_to_schema(rows, self.schema).persist()
        try:
            dates = _collect_distinct_dates(rows, self.partition_by)
            if not files.exists(self.spark, marker_path):
                existing_keys_df = (
                    self._partitions(dates)
                    .filter(F.col("change") != change)
                    .select(self.key)
                )
                if exclude_df is not None:
                    date_col = F.col(self.partition_by)
                    pruned_df = exclude_df.filter(
                        date_col.cast("string").isin(dates) | date_col.isNull()
                    )
                    existing_keys_df = existing_keys_df.union(
                        pruned_df.select(self.key)
                    )
                self._write(
                    change,
                    rows.distinct().join(existing_keys_df, self.key, "left_anti"),
                )
                files.write_text(self.spark, marker_path, "")
        finally:
            rows.unpersist()
        return self._partitions(dates).filter(F.col("change") == change).drop("change")

    def _write(self, change: str, rows: DataFrame) -> None:
        writer = (
            rebalance_for_write(rows, self.partition_by)
            .withColumn("change", F.lit(change))
            .write
        )
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(self.partition_by, "change").parquet(self._rows)

    def _partitions(self, dates: Sequence[str | None]) -> DataFrame:
        requested = {f"{self.partition_by}={date or _NULL_PARTITION}" for date in dates}
        existing = requested.intersection(files.list_names(self.spark, self._rows))
        return self._scan([files.join(self._rows, name) for name in sorted(existing)])

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema = table_schema(*self.schema, change=TEXT)
        if not paths:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self._rows)
        return reader.parquet(*paths).select(*schema.names)

    @property
    def _rows(self) -> str:
        return files.join(self.folder, "rows")


def _mesh(columns: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(_KEY_FILTER_BUCKETS))


def _collect_distinct_dates(rows: DataFrame, column: str) -> list[str | None]:
    """Collect a date column's distinct values as strings; their low cardinality makes this safe."""
    return [
        date
        for (date,) in rows.select(F.col(column).cast("string")).distinct().collect()
    ]
