"""Parsing and normalization of shop, category and item names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The town is the first capitalized word in a shop name, with an optional "St. " prefix.
_TOWN_PATTERN = r"(?:St\.\p{IsWhite_Space})?[A-Z][a-z]+"
_CATEGORY_SEPARATOR = " - "


def extract_town(shop_name: Column | str) -> Column:
    """Extract the town from a shop name, or return null if there is no match."""
    return F.regexp_substr(shop_name, F.lit(_TOWN_PATTERN))


def extract_category_part(category_name: Column | str, index: int) -> Column:
    """Return the part of a "main - sub" name at a zero-based index, or null if out of range."""
    return F.get(F.split(category_name, _CATEGORY_SEPARATOR), index)


def normalize_item_name(item_name: Column | str) -> Column:
    """Lowercase an item name, collapse and trim whitespace, and strip leading ``!`` and ``*``."""
    single_spaced = F.regexp_replace(item_name, r"[ \t\r\n]+", " ")
    return F.lower(F.regexp_replace(single_spaced, r"\A[ !*]+| \z", ""))
