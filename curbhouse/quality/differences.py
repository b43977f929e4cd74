"""Row-level diffs between two warehouses, such as a source and its loaded copy, or two releases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    col,
    concat_ws,
    lit,
    struct,
    when,
)

from curbhouse.errors import JobError
from curbhouse.frames.basics import union_all
from curbhouse.functions.records import named
from curbhouse.schema import TABLES, Table
from curbhouse.warehouse import Warehouse


def diff_snapshots(old: Warehouse, new: Warehouse) -> DataFrame:
    """Return one row per table and key that differs between snapshots, ignoring exact duplicates.

    ``change`` is ``removed``, ``added`` or ``changed``. For changed keys, ``changed_columns`` lists
    the columns that differ. If several rows differ for a key, the maximum old row is compared with
    the maximum new row. Rows are compared in full rather than by hash, so an empty result
    guarantees there are no differences.
    """
    if old.scope != new.scope:
        raise JobError(
            "Warehouses can be compared only if their ids have the same scope"
        )
    return union_all(_diff_table(old, new, table) for table in TABLES)


def _diff_table(old: Warehouse, new: Warehouse, table: Table) -> DataFrame:
    is_new = col("is_new")
    row = struct(*table.columns)
    tagged_snapshots = [
        snapshot[table].withColumn("is_new", lit(i == 1))
        for i, snapshot in enumerate((old, new))
    ]
    unmatched_rows = (
        union_all(tagged_snapshots)
        .groupBy(*old.scope, *table.columns)
        .agg(*named(is_new=bool_or(is_new), is_old=bool_or(~is_new)))
        .filter(is_new != col("is_old"))
    )
    old_row, new_row = col("was"), col("now")
    change_type = (
        when(old_row.isNull(), "added")
        .when(new_row.isNull(), "removed")
        .otherwise("changed")
    )
    changed_columns = [
        when(~old_row[name].eqNullSafe(new_row[name]), name) for name in table.columns
    ]
    return (
        unmatched_rows.groupBy(*old.scope, *table.key)
        .agg(*named(was=F.max(when(~is_new, row)), now=F.max(when(is_new, row))))
        .select(
            *old.scope,
            *named(
                table_name=table.name,
                key_value=array_join(
                    array(*table.key).cast("array<string>"), ",", "null"
                ),
                change=change_type,
                changed_columns=when(
                    change_type == "changed", concat_ws(",", *changed_columns)
                ),
            ),
        )
    )
