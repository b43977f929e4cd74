"""Helpers for running this package's vectorized code in Spark tasks."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import TypeVar
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col, ifnull, lit

import curbhouse
from curbhouse.paths import SharedPath
from curbhouse.scratch import new_scratch_path

Model = TypeVar("Model")

# Process batches in slices, because peak memory is many times the size of the input text.
SLICE_BYTES = 4 << 20
_ROW_OVERHEAD_BYTES = 64

_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library so that Python workers can import it without having it installed."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    package_dir = Path(curbhouse.__file__).parent
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.write(module, module.relative_to(package_dir.parent))
    path = SharedPath(spark, f"{new_scratch_path(spark, 'library')}.zip")
    path.create_bytes(buffer.getvalue())
    sc.addPyFile(str(path))
    _shipped_app_ids.add(sc.applicationId)


def make_text_udf(
    spark: SparkSession,
    model: Model,
    apply: Callable[[Model, pa.Array], pa.Array],
    return_type: str,
) -> Callable[[str], Column]:
    """Build a UDF that applies a broadcast model to slices of texts, treating null as empty.

    Each slice contains texts of similar length. Workers reuse the model and its caches across
    tasks.
    """
    ship_library(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @arrow_udf(return_type)
    def apply_model(texts: pa.Array) -> pa.Array:
        sizes = text_sizes(texts)
        size_order = np.argsort(sizes, kind="stable")
        chunks = slices(sizes[size_order])
        results = [
            apply(broadcast_model.value, texts.take(size_order[chunk]))
            for chunk in chunks
        ]
        return pa.concat_arrays(results).take(np.argsort(size_order))

    return lambda column: apply_model(text_or_empty(column))


def text_or_empty(column: str = "text") -> Column:
    return ifnull(col(column).cast("string"), lit("")).alias(column)


def text_sizes(texts: pa.Array) -> np.ndarray:
    """Return each text's byte size plus a fixed overhead, so empty rows count toward a slice."""
    return pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES


def slices(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split items into contiguous slices, each totalling under ``limit`` without its last item."""
    offsets = np.cumsum(sizes) - sizes
    starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])
