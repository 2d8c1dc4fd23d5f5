"""Helpers for casting and generating ids.

Published tables store ids as decimal strings. Operators also accept numeric ids, provided all their
inputs use the same type, so plans can join and shuffle on numeric keys and cast in the final step.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ID_COLUMNS = {
    "shop_id",
    "item_id",
    "target_id",
    "item_category_id",
    "category_id",
    "date_block_num",
}


def cast_ids_to_string(df: DataFrame) -> DataFrame:
    """Cast any shop, item, category and block id columns to string."""
    id_columns = [name for name in df.columns if name in _ID_COLUMNS]
    return df.withColumns({name: F.col(name).cast("string") for name in id_columns})


def cast_keys_to_numeric(df: DataFrame) -> DataFrame:
    """Cast any shop and item id columns to bigint for faster joins and sorts."""
    id_columns = [
        name for name in df.columns if name in ("shop_id", "item_id", "target_id")
    ]
    return df.withColumns({name: F.col(name).cast("bigint") for name in id_columns})


def name_uuid(name: Column) -> Column:
    """Return the version 5 UUID of a name, deterministic across task retries and reruns."""
    digest = F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = F.translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    return F.concat_ws(
        "-",
        digest.substr(1, 8),
        digest.substr(9, 4),
        F.concat(F.lit("5"), digest.substr(14, 3)),
        F.concat(variant, digest.substr(18, 3)),
        digest.substr(21, 12),
    )
