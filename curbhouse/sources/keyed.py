"""Published merge-on-read tables for frequent small upserts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from curbhouse.frames.basics import empty_frame
from curbhouse.sources.store import Draft, Release

_RELEASE = "_release"
_TOMBSTONE = "_removed"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per ``key``. Upserts write only the changed rows.

    Reads return the latest version of each key. Once the table has ``max_parts`` parts, the next
    upsert compacts the recent ones with its changes, so a key never has more versions than that.
    Files are sorted by ``sorted_by``, if set, to enable data skipping for range filters on it.
    """

    name: str
    key: tuple[str, ...]
    columns: str
    sorted_by: str | None = None
    max_parts: int = 32

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def read(
        self,
        release: Release,
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys.

        ``prefilter`` is applied before deduplication to reduce the amount of data shuffled.
        If it keeps a version of a key, it must also keep all newer versions.
        """
        parts = release.folders.get(self.name)
        if not parts:
            return empty_frame(release.store.spark, self.schema)
        versions = (
            prefilter(release.read(self.name)) if prefilter else release.read(self.name)
        )
        latest = self._newest(versions) if len(parts) > 1 else versions
        return latest.filter(~col(_TOMBSTONE)).drop(_RELEASE, _TOMBSTONE)

    def upsert(
        self, draft: Draft, df: DataFrame, removed: Column | bool = False
    ) -> None:
        """Upsert ``df`` (at most one row per key), deleting the keys where ``removed`` is true."""
        release_number = lit(draft.number).cast("long")
        changes = df.select(
            *(col(field.name).cast(field.dataType) for field in self.schema),
            release_number.alias(_RELEASE),
            lit(removed).alias(_TOMBSTONE),
        )
        if parts_to_compact := self._parts_to_fold(draft):
            versions = draft.read(self.name, parts_to_compact).unionByName(changes)
            changes = self._newest(versions).withColumn(_RELEASE, release_number)
            if len(parts_to_compact) == len(draft.folders[self.name]):
                changes = changes.filter(~col(_TOMBSTONE))
        if self.sorted_by:
            changes = changes.sortWithinPartitions(self.sorted_by)
        draft.append(self.name, changes, instead_of=parts_to_compact)

    def clear(self, draft: Draft) -> None:
        """Remove all rows."""
        draft.clear(self.name, self.schema)

    def _parts_to_fold(self, draft: Draft) -> list[str]:
        """Select parts to compact, skipping the oldest while each exceeds all newer ones combined."""
        parts = draft.folders.get(self.name, {})
        if len(parts) < self.max_parts:
            return []
        sizes = [draft.store.path(folder).size() for folder in parts.values()]
        start = 0
        while start < len(sizes) - 1 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        return list(parts)[start:]

    def _newest(self, df: DataFrame) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc(_RELEASE))
        )
        return df.withColumn(_RELEASE, version_rank).filter(col(_RELEASE) == 1)
