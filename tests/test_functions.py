"""Tests comparing column expressions with plain Python. The malformed CSV input is synthetic."""

from __future__ import annotations

import csv
from collections import Counter
from datetime import date, datetime
from decimal import ROUND_HALF_EVEN, Decimal
from itertools import product

import pandas as pd
import pytest
from pyspark.sql.functions import array_size, col, get, length, transform

from curbhouse.functions import csv_text, dates, numbers
from curbhouse.functions.draws import RandomDraws
from curbhouse.schema import FieldKind
from tests.support import assert_rows_equal, create_dataframe


def parse_csv_record_strictly(text):
    """Parse a record with ``csv``, returning None unless some valid quoting reproduces ``text``."""
    try:
        (fields,) = csv.reader([text], strict=True)
    except csv.Error:
        return None
    quoting_variants = [
        [
            '"' + field.replace('"', '""') + '"',
            *([] if set(field) & set(',"\r\n') else [field]),
        ]
        for field in fields
    ]
    can_round_trip = any(
        ",".join(variant) == text for variant in product(*quoting_variants)
    )
    return [field or None for field in fields] if can_round_trip else None


def test_split_record_matches_csv_module_for_all_short_records(spark):
    records = [
        "".join(chars)
        for size in range(1, 7)
        for chars in product('a,"\n\\', repeat=size)
    ]
    values = transform(csv_text.split_record(col("text")), csv_text.field_value)
    parsed_df = create_dataframe(
        spark, "text string", [(text,) for text in records]
    ).select("text", values)
    assert dict(parsed_df.collect()) == {
        text: parse_csv_record_strictly(text) for text in records
    }


def test_long_records_are_parsed_without_truncation(spark):
    records = ['"' + '""' * 200_000 + '"', '"a",' * 200_000 + "z", '"' + "a" * 400_000]
    fields = csv_text.split_record(col("text"))
    sizes_df = create_dataframe(
        spark, "text string", [(text,) for text in records]
    ).select(array_size(fields), length(csv_text.field_value(get(fields, 0))))
    assert_rows_equal(sizes_df, [(1, 200_000), (200_001, 1), (None, None)])


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            FieldKind.INTEGER,
            {"-007": -7, "2147483647": 2**31 - 1},
            ["2147483648", "+1", " 1", "1\n"],
        ),
        (
            FieldKind.ID,
            {str(-(2**63)): -(2**63), "0" * 40 + "1": 1},
            [str(2**63), "1.0", "٣", "-"],
        ),
        (
            FieldKind.PRICE,
            {"3.5": Decimal("3.50"), "-9999": -9999},
            ["10000", "1.234", ".5", "1."],
        ),
        (
            FieldKind.DATE,
            {"2024-02-29": date(2024, 2, 29), "1582-10-10": date(1582, 10, 10)},
            ["2025", "2025-02-29", "0000-01-01", "2025-1-1", "2025-01-01 "],
        ),
        (
            FieldKind.TIME,
            {"23:59:59": "23:59:59"},
            ["24:00:00", "1:00:00", "12:60:00", "12:00:00\n"],
        ),
    ],
)
def test_values_are_parsed_strictly(spark, kind, readable, unreadable):
    text = col("text")
    df = create_dataframe(
        spark, "text string", [(value,) for value in [None, *readable, *unreadable]]
    )
    is_unparseable = csv_text.is_unparseable(text, kind)
    assert_rows_equal(df.where(is_unparseable), [(value,) for value in unreadable])
    assert_rows_equal(
        df.where(~is_unparseable).select(text, csv_text.parse_value(text, kind)),
        [(None, None), *readable.items()],
    )


def test_percentages_round_half_to_even(spark):
    ratios = [
        (numerator, denominator)
        for denominator in (*range(1, 81), 2000)
        for numerator in range(denominator + 1)
    ]
    numerator = col("part")
    denominator = col("whole")
    actual_df = create_dataframe(spark, "part long, whole long", ratios).select(
        numerator,
        denominator,
        numbers.percent(numerator, denominator),
        numbers.format_percent(numerator, denominator),
    )
    pandas_percents = pd.Series([k / n * 100 for k, n in ratios]).round(1)
    decimal_percents = [
        (Decimal(100 * k) / n).quantize(Decimal("0.1"), ROUND_HALF_EVEN)
        for k, n in ratios
    ]
    expected = zip(ratios, pandas_percents, decimal_percents, strict=True)
    assert_rows_equal(
        actual_df, [(*ratio, number, f"{text}%") for ratio, number, text in expected]
    )


def test_wall_clock_timestamps_ignore_daylight_saving(spark):
    date_times = [
        ("2025-03-09", "02:30:15"),
        ("2025-11-02", "01:30:00"),
        ("9999-12-31", "23:59:59"),
    ]
    timestamp = dates.clock_timestamp(dates.clock_seconds(col("day"), col("time")))
    actual_df = create_dataframe(spark, "day date, time string", date_times).select(
        timestamp, dates.hour_start(timestamp)
    )
    expected = [datetime.fromisoformat(" ".join(parts)) for parts in date_times]
    assert_rows_equal(
        actual_df, [(ts, ts.replace(minute=0, second=0)) for ts in expected]
    )


def test_random_draws_are_uniform_independent_and_unaffected_by_partitioning(spark):
    draws = RandomDraws(1, "test", "id")
    columns = [
        "id",
        draws.integer("a", 1, 4),
        draws.choice("b", "xyz"),
        draws.chance("c", 0.5),
    ]
    rows = spark.range(24_000, numPartitions=1).select(columns).collect()
    assert_rows_equal(spark.range(24_000, numPartitions=7).select(columns), rows)
    outcome_counts = Counter(tuple(row[1:]) for row in rows)
    assert set(outcome_counts) == set(product(range(1, 5), "xyz", (False, True)))
    assert all(abs(count - 1000) < 130 for count in outcome_counts.values())
