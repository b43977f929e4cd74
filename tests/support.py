"""Test helpers for building small source datasets and comparing results against DuckDB."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import (
    DateType,
    DecimalType,
    StructField,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from curbhouse import Warehouse
from curbhouse.schema import SOURCE_SCHEMAS
from curbhouse.sources.folders import table_path
from curbhouse.sources.store import Draft

_CONCURRENT_CASES = 6
_PARSERS_BY_TYPE = {
    DateType: date.fromisoformat,
    TimestampNTZType: datetime.fromisoformat,
    DecimalType: Decimal,
}
_DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def create_arrow_table(schema: StructType, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table from rows. Dates, timestamps and decimals may be given as strings."""

    def build_column(index: int, field: StructField) -> list:
        parse = _PARSERS_BY_TYPE.get(type(field.dataType), str)
        return [
            parse(row[index]) if isinstance(row[index], str) else row[index]
            for row in rows
        ]

    columns = [build_column(index, field) for index, field in enumerate(schema)]
    return pa.table(columns, schema=to_arrow_schema(schema))


def create_dataframe(
    spark: SparkSession, table_or_ddl: str, rows: Sequence[tuple]
) -> DataFrame:
    """Create a DataFrame whose schema is given by a source table name or a DDL string."""
    schema = SOURCE_SCHEMAS.get(table_or_ddl) or StructType.fromDDL(table_or_ddl)
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def create_warehouse(spark: SparkSession, **tables: Sequence[tuple]) -> Warehouse:
    """Create a warehouse with the given rows. Unspecified tables are empty."""
    return Warehouse(
        lambda table: create_dataframe(spark, table.name, tables.get(table.name, []))
    )


def add_files(source_dir: Path, **tables: Sequence[tuple]) -> str:
    """Add one Parquet file to each of the given tables, in order.

    Each file is renamed into place atomically, so a running stream never reads a partial file.
    """
    for name, rows in tables.items():
        table_dir = Path(table_path(str(source_dir), name))
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(SOURCE_SCHEMAS[name], rows), table_dir / ".arriving"
        )
        (table_dir / ".arriving").rename(table_dir / f"{uuid4()}.parquet")
    return str(source_dir)


def write_source_tables(source_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write all source tables and return their directory. Unspecified tables are empty."""
    return add_files(source_dir, **(dict.fromkeys(SOURCE_SCHEMAS, ()) | tables))


def connect_duckdb(source: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with each source table registered as a view."""
    connection = duckdb.connect()
    for name in SOURCE_SCHEMAS:
        path = Path(table_path(source, name))
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset.

    Floats are rounded to 13 significant digits, which keeps sub-cent precision in all these tests.
    """
    return Counter(
        tuple(
            float(f"{value:.13g}") if isinstance(value, float) else value
            for value in row
        )
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, f"surplus: {extra[:5]}, lacking: {missing[:5]}"


def assert_matches_sql(result_df: DataFrame, source: str, sql: str) -> None:
    """Assert that column names, types and rows match the result of running ``sql`` in DuckDB."""
    with connect_duckdb(source) as connection:
        expected = connection.sql(sql)
        types = [
            _DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, types, strict=True))
        assert_rows_equal(result_df, expected.fetchall())


def get_final_plan(df: DataFrame) -> str:
    """Execute a query and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stopping_before_publication() -> Iterator[None]:
    """Simulate a job failure after all output is written but before it is published."""
    with patch.object(Draft, "publish", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            yield


@contextmanager
def recording_writes() -> Iterator[dict[SparkSession, list[DataFrame]]]:
    """Record the DataFrames that each session writes, including intermediate results."""
    writes_by_session = defaultdict(list)
    original_init = DataFrameWriter.__init__

    def record_write(writer: DataFrameWriter, df: DataFrame) -> None:
        writes_by_session[df.sparkSession].append(df)
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", record_write):
        yield writes_by_session


@contextmanager
def side_by_side(
    request: pytest.FixtureRequest, check: Callable
) -> Iterator[dict[object, Future]]:
    """Run ``check`` concurrently on each selected ``case`` in the module, in separate Spark sessions.

    On small tables, runtime is dominated by single-threaded query planning. The cases therefore
    run in a thread pool, and each test waits only for its own future.
    """
    spark = request.getfixturevalue("spark")
    tests = [test for test in request.session.items if test.module is request.module]
    cases = [
        test.callspec.params["case"] for test in tests if "case" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(_CONCURRENT_CASES)
    try:
        yield {case: pool.submit(check, spark.newSession(), case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)
