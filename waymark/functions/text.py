"""Cleaning of names and free text. Trimming removes ASCII spaces only; tabs and non-breaking spaces are preserved."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"


def has_text(text: Column | str) -> Column:
    """Check that a string is neither null nor empty."""
    return F.octet_length(text) > 0


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null so that both are treated as missing."""
    return F.nullif(text, F.lit(""))


def or_unknown(text: Column | str) -> Column:
    """Replace null with 'unknown', leaving empty strings unchanged."""
    return F.coalesce(text, F.lit(UNKNOWN))


def fold(name: Column | str) -> Column:
    """Trim and lowercase a name for case-insensitive comparison."""
    return F.lower(F.trim(name))


def hyphenate_list(items: Column | str) -> Column:
    """Replace the commas in a comma-separated list with hyphens, or return 'unknown' for null."""
    return or_unknown(F.trim(F.replace(items, F.lit(","), F.lit("-"))))


def first_segment(text: Column | str, separator: str = ":") -> Column:
    """Return the trimmed text before the first separator, or the whole trimmed string if there is none."""
    return F.trim(F.substring_index(text, separator, 1))


def item_set(items: Column | str) -> Column:
    """Split a comma-separated list into a sorted array of distinct, non-empty, trimmed and lowercased items.

    Null input yields an empty array.
    """
    normalised_items = F.transform(F.split(F.coalesce(items, F.lit("")), ","), fold)
    return F.sort_array(F.array_distinct(F.array_remove(normalised_items, "")))
