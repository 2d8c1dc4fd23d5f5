"""Lookup joins.

A table's size is always estimated before it is broadcast. Lookups within the limit are broadcast
to avoid shuffling the large side; larger ones use a shuffle join, where AQE handles skewed keys.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from shelfcast.runtime.scratch import materialize_with_metric

BROADCAST_LIMIT_SETTING = "spark.shelfcast.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
_CODE = "_attribute_code"


@dataclass(frozen=True)
class AttributeLookup:
    """A lookup from a join key to low-cardinality attributes.

    A table too large to broadcast is dictionary-encoded: ``by_key`` maps keys to codes and
    ``coded`` maps codes to attributes. This is several times smaller, and is broadcast if it fits.
    """

    key: str
    by_key: DataFrame
    coded: DataFrame | None = None

    @classmethod
    def of(cls, rows: DataFrame, key: str, label: str) -> "AttributeLookup":
        """Materialize the table and choose a representation based on its estimated size."""
        lookup, can_broadcast = materialize_lookup(rows, label)
        if can_broadcast:
            return cls(key, F.broadcast(lookup))
        attributes = lookup.drop(key).distinct()
        with_codes = attributes.withColumn(_CODE, F.monotonically_increasing_id())
        dictionary, can_broadcast_dictionary = materialize_lookup(
            with_codes, f"{label}-coded"
        )
        if not can_broadcast_dictionary:
            return cls(key, lookup)
        codes = join_null_safe(
            lookup, F.broadcast(dictionary), attributes.columns
        ).select(key, _CODE)
        return cls(key, as_lookup(codes, f"{label}-codes"), F.broadcast(dictionary))

    def attach(self, rows: DataFrame) -> DataFrame:
        """Left join the attributes by key; unmatched rows get nulls. Supports streaming input."""
        rows = rows.join(self.by_key, self.key, "left")
        return (
            rows
            if self.coded is None
            else rows.join(self.coded, _CODE, "left").drop(_CODE)
        )


def materialize_lookup(rows: DataFrame, label: str) -> tuple[DataFrame, bool]:
    """Materialize a lookup table; return it and whether it is small enough to broadcast."""
    lookup, size_bytes = materialize_with_metric(
        rows, label, _estimate_memory_size(rows)
    )
    return lookup, _within_broadcast_limit(rows, size_bytes)


def as_lookup(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if it is within the size limit."""
    lookup, can_broadcast = materialize_lookup(rows, label)
    return F.broadcast(lookup) if can_broadcast else lookup


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` is within the broadcast limit. It should be cheap to scan."""
    return _within_broadcast_limit(df, df.agg(_estimate_memory_size(df)).first()[0])


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the size limit. It should be cheap to scan."""
    return F.broadcast(df) if fits_broadcast(df) else df


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def flag_known_ids(
    rows: DataFrame, column: str, known_ids: DataFrame, flag: str
) -> DataFrame:
    """Add a boolean ``flag``: whether ``column`` is in a one-column table of unique ids."""
    (id_column,) = known_ids.columns
    lookup = known_ids.select(
        F.col(id_column).try_cast(rows.schema[column].dataType).alias(flag)
    )
    joined = rows.join(lookup, F.col(column) == F.col(flag), "left")
    return joined.withColumn(flag, F.col(flag).isNotNull())


def _estimate_memory_size(rows: DataFrame) -> Column:
    """Return an aggregate estimating hash table size in bytes, which can be 100x the Parquet size."""
    return F.sum(_estimate_value_size(F.struct("*"), rows.schema) + 16)


def _estimate_value_size(value: Column, data_type: DataType) -> Column:
    base_size = F.lit(8).cast("bigint")
    if isinstance(data_type, StringType | BinaryType):
        return base_size + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_size(value[field.name], field.dataType)
                for field in data_type
            ),
            base_size,
        )
    if isinstance(data_type, ArrayType):
        total = F.aggregate(
            value,
            base_size,
            lambda acc, x: acc + _estimate_value_size(x, data_type.elementType),
        )
        return F.coalesce(total, base_size)
    return base_size


def _within_broadcast_limit(rows: DataFrame, size_bytes: int | None) -> bool:
    limit = rows.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)
    )
    return (size_bytes or 0) <= int(limit)
