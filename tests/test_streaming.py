"""Arrival order, batch boundaries and restarts do not change what a stream stores."""

from __future__ import annotations

from contextlib import contextmanager
from datetime import date, datetime
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from curbhouse.catalog import get_reference_sql
from curbhouse.paths import SharedPath
from curbhouse.session import overridden_settings
from curbhouse.sources.folders import table_path
from curbhouse.sources.store import Draft
from curbhouse.streaming import monitor, queries, runner, sales, visits
from curbhouse.streaming.runner import (
    Pace,
    deduplicate_stream,
    start_publishing_stream,
    read_stream,
)
from tests.awkward import generate_edge_case_tables
from tests.support import (
    add_files,
    assert_matches_sql,
    assert_rows_equal,
    side_by_side,
    write_source_tables,
)

STREAMED_TABLES = {
    queries.stream_feed_ingest: ["order_feed"],
    queries.stream_order_upsert: ["order_feed"],
    queries.stream_revenue_by_truck: ["order_feed"],
    queries.stream_quality_monitor: ["order_feed"],
    queries.stream_hourly_orders: ["truck_orders"],
    queries.stream_customer_visits: ["truck_orders"],
    queries.stream_top_items: ["order_lines"],
    queries.stream_order_line_match: ["truck_orders", "order_lines"],
}


def make_order(order_id, day, time):
    return order_id, day, time, "Window", 1, 7


def message(message_id, customer_id=7):
    order = make_order(message_id, "2026-01-01", "12:00:00")[:-1]
    return message_id, "2026-01-01", "2026-01-01", None, *order, customer_id


@pytest.fixture
def one_sale(tmp_path):
    return write_source_tables(
        tmp_path,
        trucks=[(1, "North", "Pies", None)],
        truck_customers=[(7, "Bo", "Ray", None, 1)],
        menu_items=[(1, "Pie", "2.00", None, 1)],
        order_lines=[(1, 1, 3), (1, 2, 4)],
        order_feed=[message(1)],
        order_feed_lines=[(1, 1, 3)],
    )


@contextmanager
def running(query, spark, source, store):
    """Start a ready-made job with an interval, and yield a function that lets it catch up."""
    with patch.object(
        StreamingQuery, "awaitTermination", StreamingQuery.processAllAvailable
    ):
        query(
            spark, source, store.root, interval="200 milliseconds", state_partitions=2
        )
    (stream,) = spark.streams.active
    try:
        yield stream.processAllAvailable
    finally:
        stream.stop()


@pytest.mark.parametrize("published_first", [False, True])
def test_a_stop_around_publication_neither_loses_nor_doubles_a_batch(
    spark, tmp_path, store, monkeypatch, published_first
):
    tables = generate_edge_case_tables(seed=3)
    query = queries.stream_quality_monitor
    source = write_source_tables(tmp_path, **tables)
    publish = Draft.publish

    def stop(draft, **notes):
        if published_first:
            publish(draft, **notes)
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(Draft, "publish", stop)
        query(spark, source, store.root)
    add_files(tmp_path, order_feed=tables["order_feed"][::2])
    assert_matches_sql(
        query(spark, source, store.root), source, get_reference_sql(query)
    )


def test_a_cancellation_takes_back_a_trucks_only_sale_and_an_older_message_cannot_revive_it(
    spark, tmp_path, store
):
    source = write_source_tables(
        tmp_path,
        trucks=[(1, "North", "Pies", None)],
        truck_customers=[(7, "Bo", "Ray", None, 1)],
        menu_items=[(1, "Pie", "2.00", None, 1)],
        order_feed_lines=[(1, 1, 3), (2, 1, 3), (3, 1, 3)],
    )
    for message_id, sent, voided, expected in [
        (1, "2026-01-01", False, [(1, "North", 1, 6.0)]),
        (2, "2026-01-03", True, []),
        (3, "2026-01-02", False, []),
    ]:
        message = (
            message_id,
            sent,
            sent,
            voided,
            *make_order(5, "2026-01-01", "12:00:00"),
        )
        add_files(tmp_path, order_feed=[message])
        assert_rows_equal(
            queries.stream_revenue_by_truck(spark, source, store.root), expected
        )


def test_a_late_order_joins_two_visits_across_midnight_in_a_running_stream(
    spark, tmp_path, store
):
    apart = [
        make_order(1, "2025-05-01", "23:30:00"),
        make_order(2, "2025-05-02", "00:30:00"),
    ]
    orders = read_stream(
        spark, write_source_tables(tmp_path, truck_orders=apart), "truck_orders"
    )
    stream = visits.start_visits_stream(
        orders, store, Pace(interval="1 second", state_partitions=2)
    )
    try:
        stream.processAllAvailable()
        assert visits.read_customer_visits(store.current()).count() == 2
        add_files(
            tmp_path, truck_orders=[make_order(3, "2025-05-02", "00:00:00"), apart[0]]
        )
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert_rows_equal(
        visits.read_customer_visits(store.current()),
        [(7, datetime(2025, 5, 1, 23, 30), datetime(2025, 5, 2, 0, 30), 3, 3)],
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_visits_are_found_again_in_every_year_of_a_scattered_batch(
    spark, tmp_path, store
):
    years = range(1990, 2010)
    eves = [make_order(year, f"{year}-12-31", "23:50:00") for year in years]
    source = write_source_tables(tmp_path, truck_orders=eves)
    queries.stream_customer_visits(spark, source, store.root)
    add_files(
        tmp_path,
        truck_orders=[make_order(-y, f"{y + 1}-01-01", "00:10:00") for y in years],
    )
    found = queries.stream_customer_visits(spark, source, store.root)
    assert_rows_equal(found.select("order_count"), [(2,)] * len(years))


def test_live_revenue_sees_new_lines_customers_and_items(
    spark, tmp_path, store, one_sale
):
    with running(queries.stream_revenue_by_truck, spark, one_sale, store) as catch_up:
        assert_rows_equal(sales.truck_revenue(store.current()), [(1, "North", 1, 6.0)])
        add_files(
            tmp_path,
            truck_customers=[(8, "Al", "Day", None, 1)],
            menu_items=[(2, "Tart", "5.00", None, 1)],
            order_feed_lines=[(2, 2, 2)],
            order_feed=[message(2, customer_id=8)],
        )
        catch_up()
    assert_rows_equal(sales.truck_revenue(store.current()), [(1, "North", 2, 16.0)])


def test_the_live_monitor_knows_new_customers(spark, tmp_path, store, one_sale):
    with running(queries.stream_quality_monitor, spark, one_sale, store) as catch_up:
        messages = [message(2, customer_id=8), message(3, customer_id=9), message(1)]
        add_files(
            tmp_path, truck_customers=[(8, "Al", "Day", None, 1)], order_feed=messages
        )
        catch_up()
    hours = monitor.FEED_QUALITY.read(store.current())
    assert_rows_equal(
        hours.select("total_rows", "duplicate_rows", "orphan_rows"), [(4, 1, 1)]
    )


def test_the_live_leaderboard_counts_sales_from_before_a_listing(
    spark, tmp_path, store, one_sale
):
    with running(queries.stream_top_items, spark, one_sale, store) as catch_up:
        assert_rows_equal(sales.LEADERBOARD.read(store.current()), [(1, 1, 1, 3)])
        add_files(
            tmp_path, menu_items=[(2, "Tart", "5.00", None, 1)], order_lines=[(2, 2, 1)]
        )
        catch_up()
    assert_rows_equal(
        sales.LEADERBOARD.read(store.current()), [(1, 1, 2, 5), (1, 2, 1, 3)]
    )


@pytest.mark.parametrize(("chosen", "expected"), [(0, 11), (3, 3)])
def test_state_partitions_default_to_the_sessions(
    spark, store, one_sale, chosen, expected
):
    with overridden_settings(spark, {"spark.sql.shuffle.partitions": "11"}):
        queries.stream_feed_ingest(spark, one_sale, store.root, state_partitions=chosen)
    assert sum(map(str.isdigit, store.path("checkpoint/state/0").names())) == expected


def test_a_flood_of_one_row_is_merged_before_the_shuffle(spark, tmp_path, store):
    source = write_source_tables(tmp_path, order_lines=[(1, 1, 1)] * 10_000)
    arrivals = deduplicate_stream(read_stream(spark, source, "order_lines"))
    stream = start_publishing_stream(
        arrivals, store, lambda draft, new: draft.replace("new", new), Pace()
    )
    stream.awaitTermination()
    assert_rows_equal(store.current().read("new"), [(1, 1, 1)])
    node = stream._jsq.streamingQuery().lastExecution().executedPlan()
    while not node.metrics().contains("shuffleRecordsWritten"):
        node = node.children().head()
    assert node.metrics().apply("shuffleRecordsWritten").value() == 1


def test_the_match_keeps_only_bare_lines_in_its_state(spark, tmp_path, store):
    headers = [make_order(order_id, "2026-01-01", "12:00:00") for order_id in (1, 2)]
    source = write_source_tables(
        tmp_path, truck_orders=headers, order_lines=[(1, 1, 3), (None, 1, 3)]
    )
    queries.stream_order_line_match(spark, source, store.root, state_partitions=2)
    state = spark.read.format("statestore").load(f"{store.root}/checkpoint")
    assert_rows_equal(state.select("key.*"), [(1, 1, 3)])


def test_repeated_and_incomplete_halves_match_across_restarts(spark, tmp_path, store):
    day = "2026-01-01"
    headers = [make_order(order_id, day, "12:00:00") for order_id in (1, 2, None)]
    headers += [(4, None, None, None, None, None)]
    lines = [(1, 1, 3), (1, 1, -1), (1, None, None), (3, None, None), (None, 1, 1)]
    source = write_source_tables(
        tmp_path, truck_orders=headers * 2, order_lines=lines * 2
    )
    queries.stream_order_line_match(spark, source, store.root, state_partitions=2)
    add_files(tmp_path, truck_orders=headers, order_lines=[*lines, (4, 1, None)])
    queries.stream_order_line_match(spark, source, store.root)
    add_files(tmp_path, truck_orders=headers)
    assert_rows_equal(
        queries.stream_order_line_match(spark, source, store.root),
        [
            (1, "matched", date.fromisoformat(day), 7, 3, 2),
            (2, "no_lines", date.fromisoformat(day), 7, 0, 0),
            (3, "no_header", None, None, 1, 0),
            (4, "matched", None, None, 1, 0),
        ],
    )


def test_the_match_starts_before_any_header_has_landed(spark, tmp_path, store):
    source = add_files(tmp_path, order_lines=[(1, 1, 3)])
    result = queries.stream_order_line_match(
        spark, source, store.root, state_partitions=2
    )
    assert_rows_equal(result, [(1, "no_header", None, None, 1, 3)])


@pytest.mark.parametrize(("chosen", "expected"), [(0, 5), (2, 2)])
def test_the_match_cuts_a_large_backlog_into_more_tasks(
    spark, tmp_path, store, monkeypatch, chosen, expected
):
    source = write_source_tables(
        tmp_path, order_lines=[(n, n % 7, 1) for n in range(2_000)]
    )
    backlog = SharedPath(spark, table_path(source, "order_lines")).size()
    monkeypatch.setattr(runner, "SOURCE_BYTES_PER_TASK", backlog // 5 + 1)
    with overridden_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        before = spark.conf.getAll
        result = queries.stream_order_line_match(
            spark, source, store.root, state_partitions=chosen
        )
        assert spark.conf.getAll == before
    assert_matches_sql(
        result, source, get_reference_sql(queries.stream_order_line_match)
    )
    assert sum(map(str.isdigit, store.path("checkpoint/state/0").names())) == expected


@pytest.fixture(scope="module")
def deliveries(request, tmp_path_factory):
    root = tmp_path_factory.mktemp("deliveries")
    all_tables = generate_edge_case_tables(seed=3)

    def check(session, query):
        tables = dict(all_tables)
        folder = root / query.__name__
        streamed = {name: tables.pop(name) for name in STREAMED_TABLES[query]}
        source = write_source_tables(folder, **tables)
        for delivery in range(3):
            add_files(
                folder, **{name: rows[delivery::3] for name, rows in streamed.items()}
            )
            result = query(session, source, str(folder / "store"))
        assert_matches_sql(result, source, get_reference_sql(query))

    with side_by_side(request, check) as cases:
        yield cases


@pytest.mark.parametrize("case", STREAMED_TABLES)
def test_three_shuffled_deliveries_with_restarts_equal_one_batch(deliveries, case):
    deliveries[case].result()
