"""Tests that hot keys are split across tasks on a large cluster and executor loss drops no rows."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

import pytest

from curbhouse.catalog import get_all_queries, get_reference_sql
from curbhouse.frames.basics import id_range_filter
from curbhouse.models.recommendations import item_recommendations
from curbhouse.operators import baskets, revenue
from curbhouse.plans import layout, refresh
from curbhouse.schema import NEXT_SNAPSHOT_NAMES
from curbhouse.session import overridden_settings
from curbhouse.sources.folders import read_warehouse
from tests.support import (
    add_files,
    assert_matches_sql,
    assert_rows_equal,
    get_final_plan,
    create_dataframe,
    recording_writes,
    side_by_side,
    create_warehouse,
)

QUERIES = get_all_queries()
ROWS, FILES, PARTITIONS = 12_000, 8, 16

# Spark's defaults scaled down for tests, with forced skew join optimization disabled.
LARGE_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": str(PARTITIONS),
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture(scope="module")
def skewed(tmp_path_factory):
    """Write skewed tables: half of all foreign key values are 1, and row 1 is heavily duplicated."""
    rng, ids = Random(8), range(1, ROWS + 1)

    def skewed_id():
        return rng.choice([1, rng.choice(ids)])

    def random_date():
        return date(2025, 12, 31) - timedelta(rng.randrange(45))

    def add_duplicates(rows):
        return rows + rows[:1] * ROWS

    lines = [(skewed_id(), skewed_id(), n) for n in range(4 * ROWS)]
    sent_at = datetime(2026, 1, 1)
    tables = {
        "trucks": [(n, f"Van {skewed_id()}", "Pies", skewed_id()) for n in ids],
        "employees": [
            (
                n,
                "A",
                "B",
                random_date(),
                random_date(),
                n % 99,
                "Cook",
                skewed_id(),
                skewed_id(),
            )
            for n in ids
        ],
        "truck_customers": add_duplicates(
            [(n, "A", f"B{n}", None, skewed_id()) for n in ids]
        ),
        "menu_items": [(n, "Donut", "2.50", n, skewed_id()) for n in ids],
        "truck_orders": add_duplicates(
            [(n, random_date(), "12:00:00", "Window", 5, skewed_id()) for n in ids]
        ),
        "order_lines": add_duplicates(lines),
        "inventory_lots": add_duplicates(
            [
                (n, "Flour", random_date(), random_date(), skewed_id(), skewed_id())
                for n in ids
            ]
        ),
        "order_feed": [
            (1, sent_at, sent_at, None, 1, random_date(), "12:00:00", "Window", 5, 1)
        ],
        "order_feed_lines": [(1, 1, 1)],
        "csv_records": [(n, "order_lines", 1, "order_id,menu_item_id") for n in ids]
        + [(skewed_id(), "order_lines", n + 1, f"{n},1") for n in range(1, 4 * ROWS)],
    }
    tables |= {
        name: tables[table.name][1:] for table, name in NEXT_SNAPSHOT_NAMES.items()
    }
    directory = tmp_path_factory.mktemp("skewed")
    for file_index in range(FILES):
        add_files(
            directory,
            **{name: rows[file_index::FILES] for name, rows in tables.items()},
        )
    return str(directory)


@pytest.fixture
def large_cluster(spark):
    with overridden_settings(spark, LARGE_CLUSTER_CONF):
        yield


def overloaded_shuffles(result):
    """Run a query and list shuffles with an unsplit partition over four times the mean size."""

    def find_skewed_shuffles(node, is_split):
        node_type = node.getClass().getSimpleName()
        if (
            node_type == "ShuffleQueryStageExec"
            and not is_split
            and node.mapStats().isDefined()
        ):
            sizes = list(node.mapStats().get().bytesByPartitionId())
            if max(sizes) > max(4 * sum(sizes) / PARTITIONS, 10_000) and len(sizes) > 1:
                yield node.outputPartitioning().toString()
        if node_type.endswith("QueryStageExec"):
            yield from find_skewed_shuffles(node.plan(), False)
        has_skew_split = node_type == "AQEShuffleReadExec" and node.hasSkewedPartition()
        for index in range(node.children().size()):
            yield from find_skewed_shuffles(
                node.children().apply(index), has_skew_split
            )

    return list(find_skewed_shuffles(get_executed_plan(result), False))


def get_executed_plan(result):
    execution = result._jdf.queryExecution()
    execution.toRdd().count()
    plan = execution.executedPlan()
    return plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan


def capture_query_dataframes(run_query):
    """Return the intermediate DataFrames a query writes, followed by its result."""
    with recording_writes() as written:
        result = run_query()
    return [*written[result.sparkSession], result]


def get_max_output_rows(node):
    """Return the largest output row count of any operator in an executed plan."""
    if node.nodeName().endswith("QueryStage"):
        return get_max_output_rows(node.plan())
    metric = node.metrics().get("numOutputRows")
    children = node.children()
    child_counts = (
        get_max_output_rows(children.apply(index)) for index in range(children.size())
    )
    return max([metric.get().value() if metric.isDefined() else 0, *child_counts])


@pytest.mark.usefixtures("large_cluster")
def test_detects_skew_in_naive_plan(spark, skewed):
    warehouse = read_warehouse(spark, skewed)
    joined_df = warehouse.lines.join(warehouse.menu_items, "menu_item_id")
    assert overloaded_shuffles(joined_df.distinct())


@pytest.fixture(scope="module")
def overloads(request, skewed):
    """Collect the skewed shuffles in each query's intermediate writes and final result."""

    def collect_skewed_shuffles(session, name):
        with overridden_settings(session, LARGE_CLUSTER_CONF):
            result = QUERIES[name](session, skewed)
            return sum(
                map(overloaded_shuffles, [*written.pop(session, []), result]), []
            )

    with recording_writes() as written, side_by_side(
        request, collect_skewed_shuffles
    ) as futures:
        yield futures


@pytest.mark.parametrize(
    "case",
    [
        "adhoc_sql",
        "approx_customer_reach",
        "daily_stock_on_hand",
        "dimension_history",
        "dq_consistency_rules",
        "dq_key_uniqueness",
        "dq_report",
        "expiring_stock_demand",
        "frequent_item_sets",
        "item_pair_affinity",
        "item_recommendations",
        "layout_pruned_read",
        "loyalty_points_ledger",
        "menu_revenue_classes",
        "monthly_revenue_trend",
        "most_regular_per_truck",
        "non_loyalty_orders",
        "order_feed_merge",
        "paid_more_than_boss",
        "payroll_by_role",
        "reporting_chains",
        "revenue_attribution_gap",
        "revenue_by_truck",
        "revenue_incremental_refresh",
        "revenue_restatement",
        "revenue_subtotals",
        "sold_without_fresh_stock",
        "top_items_per_truck",
        "unordered_items_in_month",
    ],
)
def test_hot_key_does_not_cause_shuffle_skew(overloads, case):
    assert overloads[case].result() == []


@pytest.mark.usefixtures("large_cluster")
@pytest.mark.parametrize("name", ["pattern_only_customers"])
def test_hot_truck_key_does_not_cause_shuffle_skew(spark, skewed, name):
    assert overloaded_shuffles(QUERIES[name](spark, skewed, "Van 1")) == []


@pytest.mark.usefixtures("large_cluster")
def test_item_in_all_large_baskets_does_not_cause_skew_at_high_threshold(spark):
    items = [(n, "Pie", "1.00", None, 1) for n in range(40)]
    lines = [(n, item, 1) for n in range(45_000) for item in (0, n % 39 + 1)]
    warehouse = create_warehouse(spark, menu_items=items, order_lines=lines)
    dfs = capture_query_dataframes(
        lambda: baskets.item_pair_affinity(warehouse, 1100, ordinary_items=1)
    )
    assert not any(map(overloaded_shuffles, dfs))


def test_duplicate_orders_and_lines_do_not_cause_join_fanout(spark):
    warehouse = create_warehouse(
        spark,
        truck_customers=[(1, "Bo", "Ray", None, 1)],
        menu_items=[(n, "Pie", "1.00", None, 1) for n in (1, 2)],
        truck_orders=[(1, "2025-01-01", "12:00:00", None, 0, 1)] * 10_000,
        order_lines=[(1, 1, 1)] * 10_000,
    )
    dfs = capture_query_dataframes(
        lambda: item_recommendations(warehouse, date(2025, 6, 30))
    )
    assert max(get_max_output_rows(get_executed_plan(df)) for df in dfs) <= 10_000
    assert_rows_equal(dfs[-1], [(1, 1, 2)])


@pytest.mark.parametrize("name", ["loyalty_points_ledger", "customer_identity_groups"])
def test_result_is_recomputed_after_executor_loss(spark, awkward, name):
    result = QUERIES[name](spark, awkward)
    result.collect()
    jsc = spark.sparkContext._jsc
    for cached_rdd in jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        jsc.sc().env().executorId()
    )
    assert_matches_sql(result, awkward, get_reference_sql(QUERIES[name]))


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("inventory_expiring_30d", "LessThanOrEqual(expiration_date,2026-01-14)"),
        ("unordered_items_in_month", "GreaterThanOrEqual(order_date,2025-12-01)"),
        ("unordered_items_in_month", "GreaterThanOrEqual(order_id,"),
        ("expiring_stock_demand", "GreaterThanOrEqual(order_id,"),
        ("dq_report", "Or(IsNull(order_date),IsNull(order_time))"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, awkward, name, pushed):
    with overridden_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert pushed in get_final_plan(QUERIES[name](spark, awkward))


def test_id_range_filter_pushes_down_min_and_max_bounds(spark, awkward):
    ids_df = create_dataframe(spark, "order_id long", [(5,), (9,), (None,)])
    lines_df = read_warehouse(spark, awkward).lines.transform(
        id_range_filter(ids_df, "order_id")
    )
    assert (
        "GreaterThanOrEqual(order_id,5), LessThanOrEqual(order_id,9)"
        in get_final_plan(lines_df)
    )
    assert {line.order_id for line in lines_df.collect()} == {5, 9}


def test_published_and_bucketed_tables_reduce_order_id_shuffles(spark, store, awkward):
    source = read_warehouse(spark, awkward)
    published = refresh.full_refresh(source, store / "published").warehouse()
    bucketed = layout.with_partitioned_tables(
        source, layout.write_partitioned_tables(source, store / "bucketed", buckets=8)
    )
    shuffle_counts = []
    for warehouse in (source, published, bucketed):
        result = revenue.revenue_by_truck(warehouse)
        assert_matches_sql(
            result, awkward, get_reference_sql(QUERIES["revenue_by_truck"])
        )
        plan = get_final_plan(result).partition("Initial Plan")[0]
        shuffle_counts.append(plan.count("Exchange hashpartitioning(order_id"))
    assert shuffle_counts == [3, 2, 0]
