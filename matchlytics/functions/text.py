"""Validation and parsing of text from users and game clients."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that Python's str.strip removes, so that both list parsers below agree.
_WHITESPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only whitespace, including Unicode whitespace."""
    return text.rlike(rf"\A{_WHITESPACE}*+\z")


def parse_long(text: Column) -> Column:
    """Parse a 64-bit integer, returning null for fractions, surrounding whitespace and overflow."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("long"))


def split_list_items(text: Column) -> Column:
    """Split on commas into distinct, trimmed, non-empty items. Null yields an empty array."""
    items = F.transform(
        F.split(F.coalesce(text, F.lit("")), ","),
        lambda item: F.regexp_replace(item, rf"\A{_WHITESPACE}+|{_WHITESPACE}+\z", ""),
    )
    return F.array_distinct(F.array_remove(items, ""))


def parse_items(value: str | Iterable[str] | None) -> list[str]:
    """Parse a Python string or iterable like ``split_list_items``, returning a sorted list."""
    items = value.split(",") if isinstance(value, str) else value or ()
    return sorted(set(map(str.strip, items)) - {""})
