"""Tests for reading drop files. The malformed CSV here is synthetic test data."""

from __future__ import annotations

import re
from itertools import accumulate, count, groupby, takewhile
from random import Random

import pytest

from curbhouse.errors import InvalidSourceError
from curbhouse.schema import TABLES_BY_NAME
from curbhouse.session import overridden_settings
from curbhouse.sources.folders import read_records
from curbhouse.sources.queries import csv_empty_as_null
from curbhouse.sources.record_files import read_drop_files
from tests.awkward import EDGE_CASE_STRINGS, build_drop_records
from tests.support import assert_rows_equal


def write_landing_file(directory, path, text):
    (directory / path).parent.mkdir(exist_ok=True)
    (directory / path).write_bytes(text.encode())
    return str(directory)


@pytest.mark.usefixtures("without_broadcast")
def test_edge_case_strings_are_preserved_across_input_splits(spark, tmp_path):
    pairs = [(first, last) for first in EDGE_CASE_STRINGS for last in EDGE_CASE_STRINGS]
    customers = [(n, first, last, None, 1) for n, (first, last) in enumerate(pairs)]
    records = [
        text for *_, text in build_drop_records(0, {"truck_customers": customers})
    ]
    write_landing_file(tmp_path, "7/truck_customers.csv", "\n".join(records))
    source = write_landing_file(
        tmp_path, "8/customer.csv", "\ufeff" + "\r\n".join(records) + "\r\n"
    )
    with overridden_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        actual_df = csv_empty_as_null(spark, source)
    expected = [
        [str(value) if value not in (None, "") else None for value in row]
        for row in customers
    ]
    assert_rows_equal(
        actual_df,
        [(drop_id, n, *row) for drop_id in (7, 8) for n, row in enumerate(expected, 2)],
    )


def test_unbalanced_quote_does_not_affect_other_records(spark, tmp_path):
    records = [
        "head",
        '1,O"k',
        '2,"two\n9,made,up\n\nlines"',
        "3,fine",
        '4,"open',
        '5,"a\nb","c\nd"',
    ]
    records += ['6,"\n","\n"', '"\n"', '"\n"', '7,"never closed', "8,last"]
    actual_df = read_drop_files(
        spark, write_landing_file(tmp_path, "1/trucks.csv", "\n".join(records))
    )
    assert_rows_equal(
        actual_df.select("line_no", "csv_text"), enumerate(records, start=1)
    )


@pytest.mark.usefixtures("without_broadcast")
def test_record_boundaries_match_sequential_parser_on_random_files(spark, tmp_path):
    field = r'(?:"(?:[^"]|"")*"|[^",\r\n]*)'
    record_pattern = re.compile(rf"{field}(?:,{field})*")
    rng = Random(1)
    expected = []
    for drop_id in range(3):
        lines = ["".join(rng.choices('"a,', k=rng.randrange(4))) for _ in range(600)]
        source = write_landing_file(
            tmp_path, f"{drop_id}/trucks.csv", "".join(f"{line}\n" for line in lines)
        )
        for line_no in takewhile(lambda _: lines, count(1)):
            candidates = accumulate(lines, lambda acc, line: f"{acc}\n{line}")
            record = next(filter(record_pattern.fullmatch, candidates), lines[0])
            expected.append((drop_id, "trucks", line_no, record))
            del lines[: record.count("\n") + 1]
    with overridden_settings(spark, {"spark.sql.files.maxPartitionBytes": "600"}):
        assert_rows_equal(read_drop_files(spark, source), expected)


def test_records_read_from_files_match_records_table(spark, data_root, tmp_path):
    records_df = read_records(spark, str(data_root / "sf0.001"))
    rows = sorted(
        row for row in records_df.collect() if row.table_name in TABLES_BY_NAME
    )
    for (drop_id, name), records in groupby(rows, key=lambda row: row[:2]):
        write_landing_file(
            tmp_path,
            f"{drop_id}/{name}.csv",
            "".join(f"{row.csv_text}\r\n" for row in records),
        )
    assert_rows_equal(read_records(spark, str(tmp_path)), rows)


def test_reads_17_mib_record_without_truncation(spark, tmp_path):
    name = f"9,{'x' * 1020},,\n" * 17 * 1024
    records = [
        text
        for *_, text in build_drop_records(
            0, {"truck_customers": [(2, name, "Ray", None, 1)]}
        )
    ]
    source = write_landing_file(
        tmp_path, "1/truck_customers.csv", "\n".join([*records, "3,Bo,Ray,,1"])
    )
    actual_df = csv_empty_as_null(spark, source).selectExpr(
        "line_no", "length(customer_fn)"
    )
    assert_rows_equal(actual_df, [(2, len(name)), (3, 2)])


def test_skipped_drops_are_not_read(spark, tmp_path):
    write_landing_file(tmp_path, "1/trucks.csv", "old")
    source = write_landing_file(tmp_path, "02/trucks.csv", "new")
    for last_skipped, expected in [(1, [(2, "trucks", 1, "new")]), (2, [])]:
        skip_df = spark.range(last_skipped + 1).toDF("drop_id")
        assert_rows_equal(read_drop_files(spark, source, skip_df), expected)


def test_unrecognized_files_and_directories_are_ignored(spark, tmp_path):
    with pytest.raises(InvalidSourceError):
        read_drop_files(spark, str(tmp_path))
    for path in (
        "1/truck.csv",
        "1/notes.csv",
        "1/trucks.txt",
        "1st/truck.csv",
        "old/truck.csv",
    ):
        write_landing_file(tmp_path, path, "head")
    assert_rows_equal(read_drop_files(spark, str(tmp_path)), [(1, "trucks", 1, "head")])
