"""Deterministic pseudorandom column expressions.

Each value is derived by hashing a seed, a salt and the row key. Unlike ``rand``, the result is
stable across partitioning, input order and task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    datediff,
    get,
    lit,
    pmod,
    shiftrightunsigned,
    size,
    xxhash64,
)

_FRACTION_BITS = 53


class RandomDraws:
    """Per-row random value generator. Each distinct ``salt`` gives an independent draw."""

    def __init__(self, seed: int, namespace: str, *key_cols: Column | str):
        self._seed = seed
        self._subject = namespace
        self._identity = key_cols

    def bits(self, salt: str) -> Column:
        """Return 64 random bits."""
        return xxhash64(lit(f"{self._seed}/{self._subject}/{salt}"), *self._identity)

    def integer(self, salt: str, low: Column | int, high: Column | int) -> Column:
        """Sample an integer uniformly from ``low`` to ``high``, inclusive."""
        return pmod(self.bits(salt), lit(high - low + 1)) + low

    def chance(self, salt: str, probability: float) -> Column:
        """Return true with the given probability."""
        fraction = shiftrightunsigned(self.bits(salt), 64 - _FRACTION_BITS)
        return fraction < int(probability * 2**_FRACTION_BITS)

    def choice(self, salt: str, options: Sequence[str] | Column) -> Column:
        """Sample an element uniformly from a list or an array column."""
        array = options if isinstance(options, Column) else lit(list(options))
        return get(array, self.integer(salt, 0, size(array) - 1).cast("int"))

    def day(self, salt: str, start: Column, end: Column) -> Column:
        """Sample a date uniformly from ``start`` to ``end``, inclusive."""
        return date_add(start, self.integer(salt, 0, datediff(end, start)).cast("int"))
