"""Container for the seven model tables, passed between operators and jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from curbhouse import schema
from curbhouse.errors import JobError
from curbhouse.schema import Table


class TableCounts(NamedTuple):
    """A table's row count (``rows``) and null count per required column (``nulls``)."""

    rows: int
    nulls: Mapping[str, int]


class Warehouse:
    """One DataFrame per model table, each loaded lazily on first access.

    ``scope`` names extra columns, present in every table, that partition the warehouse into
    independent id namespaces, such as ``drop_id`` for deliveries. Quality checks and SQL views
    honour the scope. The named accessors below raise on a scoped warehouse, since their callers
    join on ids alone.

    ``is_distinct`` declares that no table contains duplicate rows. Loads publish this flag with
    their tables, so deduplication runs once rather than in every query.

    ``counts`` holds the counts a job collected while writing these tables, which avoids a second
    scan. They are valid only for the full tables and are not propagated to transformed ones.
    """

    def __init__(
        self,
        open_table: Callable[[Table], DataFrame],
        scope: Sequence[str] = (),
        is_distinct: bool = False,
        counts: Mapping[Table, TableCounts] | None = None,
    ):
        self._open_table = cache(open_table)
        self.scope = tuple(scope)
        self.is_distinct = is_distinct
        self.counts = counts

    @classmethod
    def of(cls, dataframes: Mapping[Table, DataFrame]) -> Warehouse:
        """Create a warehouse from existing DataFrames."""
        return cls(dataframes.__getitem__)

    def __getitem__(self, table: Table) -> DataFrame:
        return self._open_table(table)

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> Warehouse:
        """Apply the same transformation to every table."""
        return Warehouse(lambda table: transform(self[table]), self.scope)

    def distinct(self) -> Warehouse:
        """Return a warehouse with duplicate rows removed from every table."""
        if self.is_distinct:
            return self
        return Warehouse(
            lambda table: self[table].distinct(), self.scope, is_distinct=True
        )

    def replacing(self, overrides: Mapping[Table, DataFrame]) -> Warehouse:
        """Return a copy of this warehouse with the given tables replaced."""
        return Warehouse(
            lambda table: overrides[table] if table in overrides else self[table],
            self.scope,
        )

    @property
    def spark(self) -> SparkSession:
        return self[schema.TRUCKS].sparkSession

    @property
    def trucks(self) -> DataFrame:
        return self._unscoped(schema.TRUCKS)

    @property
    def employees(self) -> DataFrame:
        return self._unscoped(schema.EMPLOYEES)

    @property
    def customers(self) -> DataFrame:
        return self._unscoped(schema.CUSTOMERS)

    @property
    def menu_items(self) -> DataFrame:
        return self._unscoped(schema.MENU_ITEMS)

    @property
    def orders(self) -> DataFrame:
        return self._unscoped(schema.ORDERS)

    @property
    def lines(self) -> DataFrame:
        return self._unscoped(schema.LINES)

    @property
    def distinct_lines(self) -> DataFrame:
        """Deduplicated order lines. Rows that share a key but differ in quantity are all kept."""
        return self.distinct().lines

    @property
    def lots(self) -> DataFrame:
        return self._unscoped(schema.LOTS)

    def _unscoped(self, table: Table) -> DataFrame:
        if self.scope:
            raise JobError(
                f"Ids here hold only within a {', '.join(self.scope)}; use the views"
            )
        return self[table]
