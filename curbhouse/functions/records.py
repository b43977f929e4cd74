"""Column expression helpers for aliases, structs, literals and predicates."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    from_json,
    inline,
    isnull,
    lit,
    struct,
    try_element_at,
)


def named(**columns: object) -> list[Column]:
    """Alias each column or literal with its keyword, for use in ``select`` or ``agg``."""
    return [lit(value).alias(name) for name, value in columns.items()]


def make_struct(**fields: object) -> Column:
    """Build a struct from named columns or literals."""
    return struct(*named(**fields))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Generate one row per struct, with the struct's fields as columns."""
    return inline(array(*structs))


def typed_literal(value: object, data_type: str) -> Column:
    """Convert nested lists and dicts to a single literal of the given type."""
    return from_json(lit(json.dumps(value, default=str)), data_type)


def look_up(key: Column | str, mapping: Mapping[str, object], data_type: str) -> Column:
    """Look up ``key`` in a small static mapping of ``data_type`` values; null if it is missing."""
    return try_element_at(
        typed_literal(dict(mapping), f"map<string, {data_type}>"), key
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Return whether at least one of the conditions is true."""
    return reduce(operator.or_, conditions, lit(False))


def any_null(columns: Iterable[str]) -> Column:
    """Return whether at least one of the columns is null."""
    return any_of(isnull(column) for column in columns)
