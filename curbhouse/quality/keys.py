"""Primary and foreign key validation without joins.

The key profile counts primary key values and the foreign key values that reference them together,
using one scan per table and one shuffle. All duplicate and orphan metrics derive from these counts,
and partial aggregation reduces a hot key to one row per task before the shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count_if,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    when,
)

from curbhouse.frames.basics import union_all
from curbhouse.functions.numbers import total
from curbhouse.functions.records import (
    any_null,
    explode_structs,
    typed_literal,
    named,
    make_struct,
)
from curbhouse.schema import FOREIGN_KEYS, GATED_FOREIGN_KEYS, TABLES, ForeignKey, Table
from curbhouse.warehouse import Warehouse

_DESCRIPTIONS_TYPE = "array<struct<table_name: string, column_name: string, parent_table: string, width: int>>"


class _KeyConstraint(NamedTuple):
    """The primary key of ``table``, or a foreign key from ``table`` to ``parent``."""

    table: Table
    columns: tuple[str, ...]
    parent: Table | None = None

    def describe(self) -> dict[str, object]:
        return {
            "table_name": self.table.name,
            "column_name": ",".join(self.columns),
            "parent_table": self.parent.name if self.parent else None,
            "width": len(self.columns),
        }


class KeyProfile:
    """Value counts for the primary keys of ``tables`` and the foreign keys that reference them.

    Results identify a key by ``table_name``, ``column_name`` and, if foreign, ``parent_table``.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        tables: Sequence[Table] = TABLES,
        foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS,
    ):
        self._warehouse = warehouse
        self._parts = [
            f"part_{i}" for i in range(max(len(table.key) for table in tables))
        ]
        # A family is a primary key followed by the foreign keys that reference it. Only their
        # indexes are shuffled, not their metadata.
        self._families = [
            [_KeyConstraint(table, table.key)]
            + [
                _KeyConstraint(key.child, (key.column,), table)
                for key in foreign_keys
                if key.parent == table
            ]
            for table in tables
        ]
        descriptions = [[key.describe() for key in family] for family in self._families]
        self._descriptions = typed_literal(descriptions, f"array<{_DESCRIPTIONS_TYPE}>")
        self._key = get(get(self._descriptions, "family_no"), "key_no")

    def summary(self, scopes: DataFrame | None = None) -> DataFrame:
        """Return one row of metrics per key constraint, with zeros for an empty table.

        A scoped warehouse is reported per scope. Pass the expected ``scopes`` so that their empty
        tables are reported too.
        """
        row_count = col("rows")
        pk_count = col("holders")
        is_non_null = ~any_null(self._parts)
        metrics = {
            "total_rows": total(row_count),
            "null_rows": total(when(~is_non_null, row_count)),
            # A null single-column key is not counted, but null is a regular value in a composite key.
            "distinct_keys": count_if(
                (row_count > 0) & (is_non_null | (self._key["width"] > 1))
            ),
            "repeated_keys": count_if(is_non_null & (row_count > 1)),
            "orphan_rows": total(when(is_non_null & (pk_count == 0), row_count)),
            "missing_parents": count_if(
                is_non_null & (pk_count == 0) & (row_count > 0)
            ),
            "unused_parents": count_if(is_non_null & (pk_count > 0) & (row_count == 0)),
        }
        scope = self._warehouse.scope
        value_counts = self._values()
        if not scope:
            scopes = value_counts.sparkSession.range(1, numPartitions=1)
        if scopes is not None:
            value_counts = union_all([value_counts, self._every_key(scopes)])
        return (
            value_counts.groupBy(*scope, "family_no", "key_no")
            .agg(*named(key=self._key, **metrics))
            .select(
                *scope,
                "key.table_name",
                "key.column_name",
                "key.parent_table",
                *metrics,
            )
        )

    def violations(self) -> DataFrame:
        """Return each value that violates a key constraint, with its row count.

        ``violation`` is ``duplicate_key``, ``null_key`` (once per table) or ``unknown_parent``.
        """
        row_count = col("rows")
        has_null = any_null(self._parts)
        is_primary = col("key_no") == 0
        key_parts = F.slice(array(*self._parts), 1, self._key["width"]).cast(
            "array<string>"
        )
        violation_columns = named(
            violation=when(has_null, when(is_primary, "null_key"))
            .when(is_primary & (row_count > 1), "duplicate_key")
            .when(col("holders") == 0, "unknown_parent"),
            table_name=self._key["table_name"],
            column_name=self._key["column_name"],
            key_value=when(~has_null, array_join(key_parts, ",")),
        )
        return (
            self._values()
            .filter(row_count > 0)
            .groupBy(*self._warehouse.scope, *violation_columns)
            .agg(F.sum(row_count).alias("row_count"))
            .filter(isnotnull("violation"))
        )

    def _values(self) -> DataFrame:
        """Return one row per key constraint and distinct value in its family.

        ``rows`` counts the value's occurrences in the constraint's own table, and ``holders``
        counts its occurrences as the family's primary key. Either may be 0.
        """
        key_structs: dict[Table, list[Column]] = defaultdict(list)
        for family_no, family in enumerate(self._families):
            for key_no, key in enumerate(family):
                key_parts = dict(
                    zip_longest(self._parts, map(col, key.columns), fillvalue=0)
                )
                key_structs[key.table].append(
                    make_struct(family_no=family_no, key_no=key_no, **key_parts)
                )

        scope = self._warehouse.scope
        family_sizes = [len(family) for family in self._families]
        counts = array(
            *(count_if(col("key_no") == i) for i in range(max(family_sizes)))
        )
        return (
            union_all(
                self._warehouse[t].select(*scope, explode_structs(key_structs[t]))
                for t in key_structs
            )
            .groupBy(*scope, "family_no", *self._parts)
            .agg(counts.alias("counts"))
            .select("*", posexplode("counts").alias("key_no", "rows"))
            .filter(col("key_no") < get(lit(family_sizes), "family_no"))
            .withColumn("holders", get("counts", 0))
        )

    def _every_key(self, scopes: DataFrame) -> DataFrame:
        key_indexes = [
            {"family_no": family_no, "key_no": key_no}
            for family_no, family in enumerate(self._families)
            for key_no in range(len(family))
        ]
        index_array = typed_literal(
            key_indexes, "array<struct<family_no: int, key_no: int>>"
        )
        return scopes.select(*self._warehouse.scope, inline(index_array))


def build_foreign_key_report(
    warehouse: Warehouse, foreign_keys: Sequence[ForeignKey] = GATED_FOREIGN_KEYS
) -> DataFrame:
    """Report orphaned rows, missing parents and unreferenced parents for each foreign key."""
    parent_tables = list(dict.fromkeys(key.parent for key in foreign_keys))
    return (
        KeyProfile(warehouse, parent_tables, foreign_keys)
        .summary()
        .filter(~is_primary_key())
        .drop("distinct_keys", "repeated_keys")
        .withColumnRenamed("orphan_rows", "violations")
        .withColumn("status", when(col("violations") > 0, "fail").otherwise("pass"))
    )


def is_primary_key() -> Column:
    """Return whether a key summary row describes a primary key."""
    return isnull("parent_table")
