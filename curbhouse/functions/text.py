"""Text comparison and formatting."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    format_string,
    lit,
    nullif,
    sort_array,
    translate,
    trim,
)

# The customer id is zero-padded to five characters. Longer ids are not truncated.
LOYALTY_NUMBER_FORMAT = "LP%05d"


def fold_case(text: Column) -> Column:
    """Lowercase ASCII letters only, so matching is independent of locale and Unicode version."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def equals_ignoring_case(text: Column, value: str) -> Column:
    """Return whether ``text`` equals ``value``, ignoring ASCII case."""
    return fold_case(text) == fold_case(lit(value))


def matches_ignoring_case(text: Column, pattern: str) -> Column:
    """Return whether ``text`` contains a case-insensitive regex match; false for null text."""
    return coalesce(text.rlike(f"(?i){pattern}"), lit(False))


def empty_as_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return nullif(text, lit(""))


def normalize_match_key(text: Column) -> Column:
    """Normalize text for identity matching: trim, lowercase ASCII and convert empty to null."""
    return empty_as_null(fold_case(trim(text)))


def loyalty_number(customer_id: Column) -> Column:
    """Format a customer id as a loyalty number."""
    return format_string(LOYALTY_NUMBER_FORMAT, customer_id)


def format_id_list(ids: Column) -> Column:
    """Format an array of ids as a comma-separated string in ascending order."""
    return array_join(sort_array(ids).cast("array<string>"), ",")
