"""Job entry points that run against a source directory.

Each job writes under ``target`` and returns a result read from its output. If no target is given,
it writes to the scratch directory as a trial run.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curbhouse.defaults import (
    AS_OF,
    NEXT_SNAPSHOT_DATE,
    SNAPSHOT_DATE,
    SPRING_FIRST_DAY,
    SPRING_LAST_DAY,
)
from curbhouse.operators.facts import deduplicate_tables
from curbhouse.operators.feed import Feed
from curbhouse.plans import (
    drops,
    end_to_end,
    export,
    extract,
    feed_merge,
    history,
    layout,
    monthly_revenue,
    quarantine,
    refresh,
    reports,
    views,
)
from curbhouse.quality.checks import ANY_SIZE_SUITE, RowRanges, Suite
from curbhouse.quality.differences import diff_snapshots
from curbhouse.scratch import materialize
from curbhouse.sources.folders import (
    read_next_snapshot,
    read_records,
    read_table,
    read_warehouse,
)
from curbhouse.sources.sizing import get_sized_session, task_sizing_context
from curbhouse.sources.store import Store

ORDER_TYPES_BY_TRUCK_SQL = """
    SELECT truck_id, restaurant_name, order_type, type_orders, type_points, total_revenue
    FROM vw_revenue_by_truck
    JOIN (
        SELECT truck_id, order_type, count(*) AS type_orders, sum(points) AS type_points
        FROM `order`
        JOIN truck_customers USING (customer_id)
        GROUP BY truck_id, order_type
    ) USING (truck_id)
"""


def end_to_end_run(
    spark: SparkSession, source: str, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Export, load, define views and run the quality gate; publish only if every check passes."""
    with task_sizing_context(spark, source):
        return end_to_end.run(
            read_warehouse(spark, source), Store.at(spark, target), as_of
        ).summary


def csv_export(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the seven tables as CSV, then read the files back and profile each column."""
    store = Store.at(spark, target)
    export.export_csv(read_warehouse(spark, source), store)
    return export.profile_export(store)


def load_reconciliation(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Round-trip the tables through CSV and return every row that differs from the source."""
    warehouse = read_warehouse(spark, source)
    store = Store.at(spark, target)
    export.export_csv(warehouse, store)
    return diff_snapshots(warehouse, read_warehouse(spark, store.root))


def tables_full_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Fully refresh the seven stored tables and report their row and null counts."""
    snapshot = read_warehouse(spark, source)
    return refresh.build_refresh_report(
        snapshot, refresh.full_refresh(snapshot, Store.at(spark, target))
    )


def load_key_violations(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load with key constraints enforced. Any returned violation means the load was rejected."""
    snapshot = read_warehouse(spark, source)
    with task_sizing_context(spark, source):
        return refresh.refresh_with_key_enforcement(snapshot, Store.at(spark, target))


def schema_conform(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Store the valid input records and return every rule violation for the rejected ones."""
    records = read_records(spark, source)
    return drops.get_rejection_reasons(
        drops.conform_records(records, Store.at(spark, target))
    )


def csv_load_and_transform(
    spark: SparkSession, source: str, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Rebuild the warehouse from the file drops that load successfully and report their revenue."""
    drops.load(read_records(spark, source), Store.at(spark, target), as_of)
    return spark.table(views.REVENUE)


def gated_drop_publish(
    spark: SparkSession, source: str, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Publish the file drops that load and pass the quality gate, and report on every drop."""
    store = Store.at(spark, target)
    records = read_records(
        spark, source, skip=drops.get_published_drops(store.latest())
    )
    return drops.build_publication_report(
        drops.publish_passing_drops(records, store, as_of=as_of)
    )


def views_register(
    spark: SparkSession, source: str, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Define the views, load their base tables, and summarize each view before and after."""
    store = Store.at(spark, target)
    refresh.register_empty_tables(store)
    views.define_views(spark, as_of)
    rows_before = col("row_count").alias("rows_before")
    before = materialize(views.describe_views(spark).select("view_name", rows_before))
    refresh.full_refresh(read_warehouse(spark, source), store)
    after = views.describe_views(spark).withColumnRenamed("row_count", "rows_after")
    return after.join(before, "view_name").select(
        "view_name", "column_names", "rows_before", "rows_after", "measure_total"
    )


def adhoc_sql(
    spark: SparkSession,
    source: str,
    query: str = ORDER_TYPES_BY_TRUCK_SQL,
    as_of: date = AS_OF,
) -> DataFrame:
    """Run a SQL query against the tables and views; defaults to order types by truck."""
    sized_session = get_sized_session(spark, source)
    for session in {spark, sized_session}:
        views.register_tables_and_views(
            deduplicate_tables(read_warehouse(session, source)), as_of
        )
    return sized_session.sql(query)


def vw_top_menu_items_by_truck(spark: SparkSession, source: str) -> DataFrame:
    """Query the SQL view of sales per menu item."""
    return adhoc_sql(spark, source, f"TABLE {views.POPULARITY}")


def vw_inventory_expiring_30d(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Query the SQL view of each truck's lots that expire within 30 days."""
    return adhoc_sql(spark, source, f"TABLE {views.EXPIRING}", as_of)


def vw_revenue_by_truck(spark: SparkSession, source: str) -> DataFrame:
    """Query the SQL view of orders and revenue per home truck."""
    return adhoc_sql(spark, source, f"TABLE {views.REVENUE}")


def vw_employees_paid_more_than_boss(spark: SparkSession, source: str) -> DataFrame:
    """Query the SQL view that counts employees paid more than their boss."""
    return adhoc_sql(spark, source, f"TABLE {views.PAY_ANOMALIES}")


def revenue_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank trucks by total revenue, highest first."""
    return reports.revenue_ranking(vw_revenue_by_truck(spark, source))


def expiring_ranking(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Rank trucks by number of expiring lots, highest first."""
    return reports.rank_expiring_stock(vw_inventory_expiring_30d(spark, source, as_of))


def analysis_reports(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = AS_OF,
    row_ranges: RowRanges = ANY_SIZE_SUITE.row_ranges,
) -> DataFrame:
    """Rerun the quality checks, write the five standard reports, and rank their rows."""
    warehouse = read_warehouse(spark, source)
    store = Store.at(spark, target)
    with task_sizing_context(spark, source):
        release = reports.write_reports(warehouse, store, as_of, Suite(row_ranges))
    return reports.build_ranked_overview(release)


def layout_pruned_read(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    start_date: date = SPRING_FIRST_DAY,
    end_date: date = SPRING_LAST_DAY,
) -> DataFrame:
    """Write partitioned orders, lines and lots, then summarize daily activity for a date range."""
    release = layout.write_partitioned_tables(
        read_warehouse(spark, source), Store.at(spark, target)
    )
    return layout.summarize_daily_activity(release, start_date, end_date)


def order_feed_merge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge the POS feed into the stored orders, initializing the store first if needed."""
    store = Store.at(spark, target)
    if not store.latest().number:
        feed_merge.initialize_order_store(read_warehouse(spark, source), store)
    return feed_merge.read_merged_orders(
        feed_merge.merge_feed(_read_feed(spark, source), store)
    )


def revenue_incremental_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply the POS feed to monthly revenue (built if missing) and compare with the baseline."""
    session = get_sized_session(spark, source)
    warehouse = read_warehouse(session, source)
    store = Store.at(session, target)
    if not store.latest().number:
        monthly_revenue.build_monthly_revenue(warehouse, store)
    release = monthly_revenue.apply_feed(warehouse, _read_feed(spark, source), store)
    return monthly_revenue.compare_with_baseline(release)


def dimension_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_date: date = SNAPSHOT_DATE,
    next_load_date: date = NEXT_SNAPSHOT_DATE,
) -> DataFrame:
    """Apply both snapshots to the SCD Type 2 dimension tables and return every version."""
    store = Store.at(spark, target)
    history.apply_snapshot(read_warehouse(spark, source), load_date, store)
    release = history.apply_snapshot(
        read_next_snapshot(spark, source), next_load_date, store
    )
    return history.read_all_versions(release)


def quarantine_cascade(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Split the tables into valid and quarantined rows, and report counts by reason."""
    warehouse = read_warehouse(spark, source)
    release = quarantine.quarantine(warehouse, Store.at(spark, target))
    return quarantine.build_quarantine_report(warehouse, release)


def consistent_test_extract(
    spark: SparkSession, source: str, target: str | None = None, fraction: float = 0.1
) -> DataFrame:
    """Write a test extract and return order and line counts for each sampled customer."""
    warehouse = read_warehouse(spark, source)
    release = extract.write_extract(warehouse, Store.at(spark, target), fraction)
    return extract.compute_customer_volumes(release.warehouse())


def _read_feed(spark: SparkSession, source: str) -> Feed:
    return Feed(
        read_table(spark, source, "order_feed"),
        read_table(spark, source, "order_feed_lines"),
    )
