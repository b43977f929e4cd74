"""Write-audit-publish storage for atomic updates to multiple Parquet tables.

Overwriting folders in place would expose partial writes to readers and lose the previous data if a
job fails. Instead, each job writes to a new folder and then publishes a small JSON manifest that
lists the folders of each table::

    <root>/data/<draft>/<table>/      immutable once written
    <root>/releases/<number>.json     readers use the highest-numbered manifest

A job that fails before publishing has no visible effect. This module never deletes data;
:meth:`Store.unused_folders` lists what a retention policy can remove. Run one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping
from copy import deepcopy
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from curbhouse.errors import NotPublishedError, PublishConflictError
from curbhouse.frames.basics import empty_frame
from curbhouse.paths import SharedPath
from curbhouse.schema import TABLES
from curbhouse.scratch import new_scratch_path
from curbhouse.session import run_concurrently
from curbhouse.warehouse import Warehouse

_PARTITION_COLUMN = "part"


@dataclass
class Release:
    """A consistent snapshot of a store's tables.

    ``folders`` maps each table to its partitions, and each partition to a folder under the root.
    ``notes`` holds job metadata committed with the data, such as a batch ID.
    """

    store: Store
    number: int = 0
    schemas: dict[str, dict] = field(default_factory=dict)
    folders: dict[str, dict[str, str]] = field(default_factory=dict)
    notes: dict[str, object] = field(default_factory=dict)

    def paths(self, name: str, partitions: Collection[str] | None = None) -> list[str]:
        """Return a table's folder paths, optionally limited to the given partitions."""
        if name not in self.folders:
            raise NotPublishedError(
                f"No table {name} has been published in {self.store.root}"
            )
        return [
            f"{self.store.root}/{folder}"
            for partition, folder in self.folders[name].items()
            if partitions is None or partition in partitions
        ]

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given partitions."""
        spark = self.store.spark
        paths = self.paths(name, partitions)
        schema = StructType.fromJson(self.schemas[name])
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_frame(spark, schema)
        )

    def warehouse(self) -> Warehouse:
        """Return the seven model tables as a warehouse, using their published metadata."""
        scope = self.notes.get("scope", ())
        is_distinct = self.notes.get("is_distinct", False)
        return Warehouse(lambda table: self.read(table.name), scope, is_distinct)

    def next_draft(self) -> Draft:
        """Create a draft of the next release, based on this one."""
        manifest = deepcopy((self.schemas, self.folders, self.notes))
        return Draft(self.store, self.number + 1, *manifest)


@dataclass
class Draft(Release):
    """A staged release that can be read and audited, but is hidden from others until published.

    Each table can be written once per draft. Tables that are not written remain unchanged.
    """

    own_folder: str = field(default_factory=lambda: f"data/{uuid4().hex}")

    def replace_with(
        self, name: str, schema: StructType, write_fn: Callable[[str], None]
    ) -> None:
        """Replace a table with the data that ``write_fn`` writes to the path passed to it."""
        self.folders[name] = {str(self.number): self._write(name, schema, write_fn)}

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None, **options: str
    ) -> None:
        """Replace a table. Reads that filter on ``partition_by`` benefit from partition pruning."""
        writer = (
            _build_partitioned_writer(df, partition_by) if partition_by else df.write
        )
        self.replace_with(name, df.schema, writer.options(**options).parquet)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace several tables, writing them concurrently."""
        run_concurrently(
            self.store.spark, lambda name: self.replace(name, tables[name]), tables
        )

    def replace_warehouse(self, warehouse: Warehouse) -> None:
        """Replace the seven model tables, keeping their scope and declared columns."""
        self.notes.update(scope=warehouse.scope, is_distinct=warehouse.is_distinct)
        self.replace_all(
            {t.name: warehouse[t].select(*warehouse.scope, *t.columns) for t in TABLES}
        )

    def clear(self, name: str, schema: StructType) -> None:
        """Replace a table with an empty one."""
        self.schemas[name] = schema.jsonValue()
        self.folders[name] = {}

    def append(
        self, name: str, df: DataFrame, instead_of: Collection[str] = ()
    ) -> None:
        """Append rows as a partition named after this release, dropping any in ``instead_of``."""
        folder = self._write(name, df.schema, df.write.parquet)
        self.folders[name] = self._parts_except(name, instead_of) | {
            str(self.number): folder
        }

    def replace_parts(
        self,
        name: str,
        df: DataFrame,
        partition_expr: Column,
        outdated: Collection[str] | None = None,
    ) -> None:
        """Replace a table's ``outdated`` partitions (all by default) with those of ``df``.

        ``partition_expr`` assigns each row to a partition and must evaluate to a non-null number
        or date. Other partitions are not rewritten.
        """
        writer = _build_partitioned_writer(
            df.withColumn(_PARTITION_COLUMN, partition_expr), _PARTITION_COLUMN
        )
        folder = self._write(name, df.schema, writer.parquet)
        partitions = {} if outdated is None else self._parts_except(name, outdated)
        for entry in self.store.path(folder).names():
            if entry.startswith(f"{_PARTITION_COLUMN}="):
                partitions[entry.removeprefix(f"{_PARTITION_COLUMN}=")] = (
                    f"{folder}/{entry}"
                )
        self.folders[name] = partitions

    def publish(self, **notes: object) -> Release:
        """Atomically commit this draft, making its changes visible to readers."""
        manifest = {
            "schemas": self.schemas,
            "folders": self.folders,
            "notes": self.notes | notes,
        }
        manifest_path = self.store.path(f"{self.own_folder}/release.json")
        manifest_path.create_text(json.dumps(manifest))
        if not manifest_path.move_to_free_name(
            self.store.path(f"releases/{self.number:012d}.json")
        ):
            raise PublishConflictError(
                f"Release {self.number} of {self.store.root} exists already"
            )
        return Release(self.store, self.number, **manifest)

    def _parts_except(self, name: str, outdated: Collection[str]) -> dict[str, str]:
        partitions = self.folders.get(name, {})
        return {
            partition: folder
            for partition, folder in partitions.items()
            if partition not in outdated
        }

    def _write(
        self, name: str, schema: StructType, write_fn: Callable[[str], None]
    ) -> str:
        folder = f"{self.own_folder}/{name}"
        write_fn(f"{self.store.root}/{folder}")
        self.schemas[name] = schema.jsonValue()
        return folder


@dataclass(frozen=True)
class Store:
    """A folder of published tables."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Store:
        """Return the store at ``root``, or a new one in the scratch folder if no root is given."""
        return cls(spark, root or new_scratch_path(spark, "store"))

    def __truediv__(self, name: str) -> Store:
        return Store(self.spark, f"{self.root}/{name}")

    def path(self, relative_path: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/{relative_path}")

    def latest(self) -> Release:
        """Return the latest published release, or an empty release numbered 0 if there is none."""
        name = self.path("releases").last_name()
        if name is None:
            return Release(self)
        manifest = json.loads(self.path(f"releases/{name}").read_text())
        return Release(self, int(name.removesuffix(".json")), **manifest)

    def current(self) -> Release:
        """Return the latest published release, or raise ``NotPublishedError`` if there is none."""
        release = self.latest()
        if not release.number:
            raise NotPublishedError(f"Nothing has been published in {self.root}")
        return release

    def draft(self) -> Draft:
        """Create a draft of the next release."""
        return self.latest().next_draft()

    def unused_folders(self) -> list[str]:
        """List data folders used only by superseded releases or unpublished drafts."""
        tables = self.latest().folders.values()
        referenced = {
            folder.split("/")[1]
            for partitions in tables
            for folder in partitions.values()
        }
        names = self.path("data").names()
        return [f"{self.root}/data/{name}" for name in names if name not in referenced]


def get_partition_names(df: DataFrame, partition_expr: Column) -> list[str]:
    """Return the partition names that :meth:`Draft.replace_parts` would use for ``df``."""
    return [
        row[0] for row in df.select(partition_expr.cast("string")).distinct().collect()
    ]


def _build_partitioned_writer(df: DataFrame, column: str) -> DataFrameWriter:
    """Return a writer partitioned by ``column``.

    Rebalancing writes each small partition to a single file and splits large ones across tasks.
    """
    return df.hint("rebalance", column).write.partitionBy(column)
