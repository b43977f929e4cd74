"""Tests that applying the POS feed in batches, out of order or twice matches applying it once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    input_file_name,
    isnull,
    lit,
    month,
    regexp_extract,
)

from curbhouse.catalog import get_reference_sql
from curbhouse.operators.feed import Feed
from curbhouse.plans import feed_merge, monthly_revenue, queries
from curbhouse.plans.monthly_revenue import MONTHLY_REVENUE
from curbhouse.schema import LINES, ORDERS
from curbhouse.sources.folders import read_table, read_warehouse
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_dataframe,
    stopping_before_publication,
    create_warehouse,
)


@pytest.fixture
def pieces(spark, awkward):
    """Return two halves of the feed, each with old and new versions, followed by a full replay."""
    messages_df = read_table(spark, awkward, "order_feed")
    lines_df = read_table(spark, awkward, "order_feed_lines")
    is_even = col("message_id") % 2 == 0
    return [
        Feed(messages_df.filter(predicate), lines_df)
        for predicate in (is_even, ~is_even, lit(True))
    ]


@pytest.fixture
def three_months(spark):
    return create_warehouse(
        spark,
        trucks=[(1, "North", "Pies", None)],
        truck_customers=[(1, "Bo", "Ray", None, 1)],
        menu_items=[(1, "Pie", "2.00", None, 1)],
        truck_orders=[
            (n * 10, f"2025-0{n}-05", "12:00:00", None, 0, 1) for n in (1, 2, 3)
        ],
        order_lines=[(10, 1, 1), (20, 1, 1), (30, 1, 1)],
    )


@pytest.fixture
def january_order_moves_to_february(spark):
    message = (
        1,
        "2026-01-01",
        "2026-01-01",
        None,
        10,
        "2025-02-09",
        "12:00:00",
        None,
        0,
        1,
    )
    lines_df = create_dataframe(spark, "order_feed_lines", [(1, 1, 4)])
    return Feed(create_dataframe(spark, "order_feed", [message]), lines_df)


def test_batched_merge_is_idempotent_and_matches_reference_sql(
    spark, store, awkward, pieces
):
    source = read_warehouse(spark, awkward)
    feed_merge.initialize_order_store(source, store, ids_per_part=50)
    feed_merge.merge_feed(pieces[0], store)
    with stopping_before_publication():
        feed_merge.merge_feed(pieces[1], store)
    merged = feed_merge.merge_feed(pieces[1], store)
    replayed = feed_merge.merge_feed(pieces[2], store)

    assert replayed.folders == merged.folders
    reference_sql = get_reference_sql(queries.order_feed_merge)
    assert_matches_sql(feed_merge.read_merged_orders(replayed), awkward, reference_sql)
    has_null_id = isnull("order_id")
    assert_rows_equal(
        merged.read(feed_merge.QUARANTINED),
        pieces[2].messages.filter(has_null_id).distinct(),
    )
    assert_rows_equal(
        merged.read(LINES.name).filter(has_null_id),
        source.lines.filter(has_null_id).distinct(),
    )


def test_merge_rewrites_only_affected_partitions(
    store, three_months, january_order_moves_to_february
):
    before = feed_merge.initialize_order_store(three_months, store, ids_per_part=10)
    after = feed_merge.merge_feed(january_order_moves_to_february, store)
    assert_rows_equal(after.read(LINES.name), [(10, 1, 4), (20, 1, 1), (30, 1, 1)])
    for table in (ORDERS, LINES):
        assert len(set(before.paths(table.name)) & set(after.paths(table.name))) == 2


def test_partition_size_stays_bounded_as_order_count_grows(spark, store, three_months):
    feed_merge.initialize_order_store(three_months, store, ids_per_part=10)
    order_values = ("2026-01-01", "12:00:00", None, 0, 1)
    messages = [
        (n, "2026-01-01", "2026-01-01", None, n, *order_values) for n in range(25, 325)
    ]
    feed = Feed(
        create_dataframe(spark, "order_feed", messages),
        create_dataframe(spark, "order_feed_lines", []),
    )
    release = feed_merge.merge_feed(feed, store)
    by_partition = release.read(ORDERS.name).groupBy(
        regexp_extract(input_file_name(), r"part=\d+", 0)
    )
    assert_rows_equal(
        by_partition.count().agg(F.sum("count"), F.max("count")), [(302, 10)]
    )
    assert_rows_equal(release.read(LINES.name), [(10, 1, 1), (20, 1, 1)])
    assert feed_merge.merge_feed(feed, store).folders == release.folders


def test_batched_revenue_refresh_is_idempotent_and_matches_reference_sql(
    spark, store, awkward, pieces
):
    source = read_warehouse(spark, awkward)
    monthly_revenue.build_monthly_revenue(source, store)
    *_, applied, replayed = [
        monthly_revenue.apply_feed(source, batch, store) for batch in pieces
    ]
    assert replayed.paths(MONTHLY_REVENUE) == applied.paths(MONTHLY_REVENUE)
    reference_sql = get_reference_sql(queries.revenue_incremental_refresh)
    assert_matches_sql(
        monthly_revenue.compare_with_baseline(replayed), awkward, reference_sql
    )


def test_revenue_refresh_drops_empty_partitions_and_keeps_unaffected_ones(
    store, three_months, january_order_moves_to_february
):
    before = monthly_revenue.build_monthly_revenue(three_months, store)
    after = monthly_revenue.apply_feed(
        three_months, january_order_moves_to_february, store
    )
    monthly_df = after.read(MONTHLY_REVENUE).select(
        month("order_month"), "order_count", "cents"
    )
    assert_rows_equal(monthly_df, [(2, 2, 1000), (3, 1, 200)])
    (march_path,) = before.paths(MONTHLY_REVENUE, ["2025-03-01"])
    assert march_path in after.paths(MONTHLY_REVENUE)
