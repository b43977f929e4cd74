"""Tests for job outputs, including after reruns, rejected loads and interruptions."""

from __future__ import annotations

import logging
from collections import Counter
from datetime import date
from itertools import pairwise
from math import sqrt

import pytest
from pyspark.sql.functions import lit, raise_error

from curbhouse.catalog import get_reference_sql
from curbhouse.defaults import AS_OF
from curbhouse.errors import StageFailedError
from curbhouse.operators import queries as questions
from curbhouse.plans import (
    drops,
    end_to_end,
    extract,
    layout,
    quarantine,
    refresh,
    reports,
    views,
)
from curbhouse.plans import queries as jobs
from curbhouse.quality.checks import ANY_SIZE_SUITE, get_failed_checks, run_checks
from curbhouse.schema import EMPLOYEES, GATED_FOREIGN_KEYS, LINES, LOTS, TABLES
from curbhouse.sources import queries as reads
from curbhouse.sources.folders import read_table, read_warehouse
from tests.awkward import (
    generate_edge_case_tables,
    build_drop_records,
    build_valid_tables,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_final_plan,
    create_dataframe,
    recording_writes,
    write_source_tables,
    stopping_before_publication,
    create_warehouse,
)


@pytest.fixture
def sound(spark):
    return create_warehouse(spark, **build_valid_tables())


def build_tables_with_extra_rows(**extra_rows):
    return {
        name: rows + extra_rows.get(name, [])
        for name, rows in build_valid_tables().items()
    }


def test_run_publishes_only_when_quality_gate_passes(spark, store, sound):
    assert end_to_end.run(sound, store, AS_OF).published
    initial_revenue = spark.table(views.REVENUE).collect()

    invalid_warehouse = create_warehouse(
        spark, **build_tables_with_extra_rows(order_lines=[(999, 1, 1), (1, 9, 1)])
    )
    result = end_to_end.run(invalid_warehouse, store, AS_OF)
    assert not result.published
    assert_rows_equal(
        get_failed_checks(result.summary), [("check", "order_lines", 1, "fail", False)]
    )
    report_df = (store / "audit").current().read(end_to_end.CHECKS)
    assert_rows_equal(
        get_failed_checks(report_df).select("column_name", "violations"),
        [("order_id", 1)],
    )
    assert_rows_equal((store / "warehouse").current().warehouse().lines, sound.lines)
    assert_rows_equal(spark.table(views.REVENUE), initial_revenue)


def test_run_stops_at_first_failed_stage(store, sound):
    failing_df = sound.lots.withColumn(
        "item_name", raise_error("disk gone").cast("string")
    )
    with pytest.raises(StageFailedError, match="export"):
        end_to_end.run(sound.replacing({LOTS: failing_df}), store, AS_OF)
    assert not any(
        (store / name).latest().number for name in ("export", "warehouse", "audit")
    )


def test_run_does_not_rescan_tables_for_row_or_null_counts(spark, store, sound):
    with recording_writes() as writes:
        result = end_to_end.run(sound, store, AS_OF)
    (report_df,) = (df for df in writes[spark] if "check_name" in df.columns)
    assert report_df._jdf.queryExecution().sparkPlan().toString().count(
        "FileScan"
    ) == len(TABLES)
    assert not [path for path in result.summary.inputFiles() if "/warehouse/" in path]


def test_write_metrics_match_stored_table_counts(spark, tmp_path, store):
    source = write_source_tables(
        tmp_path,
        trucks=[(1, "", None, None), (2, "North", "Pies", None)],
        truck_customers=[
            (7, None, "Ray", None, 1),
            (7, "", "Ray", None, 1),
            (7, "Bo", "", "", 1),
        ],
        order_lines=[(None, None, None)] * 3 + [(1, 1, None), (1, 1, 2), (1, 1, 2)],
    )
    result = end_to_end.run(read_warehouse(spark, source), store, AS_OF)
    stored = read_warehouse(spark, (store / "export").root).distinct()
    report_df = (store / "audit").current().read(end_to_end.CHECKS)
    assert_rows_equal(report_df, run_checks(stored, ANY_SIZE_SUITE))
    assert get_failed_checks(report_df).filter("check_name = 'not_null'").count() == 7
    load_counts_df = result.summary.filter("stage = 'load'").select(
        "object_name", "amount"
    )
    assert_rows_equal(
        load_counts_df, [(table.name, stored[table].count()) for table in TABLES]
    )


def test_full_refresh_is_atomic(spark, store, sound, awkward):
    snapshot = read_warehouse(spark, awkward)
    refresh.full_refresh(sound, store)
    with stopping_before_publication():
        refresh.full_refresh(snapshot, store)
    assert_rows_equal(store.current().warehouse().orders, sound.orders)
    refresh.full_refresh(snapshot, store)
    for table in TABLES:
        assert_rows_equal(
            read_warehouse(spark, store.root)[table], set(snapshot[table].collect())
        )


def test_load_with_key_violations_is_rejected(spark, store, sound):
    assert refresh.refresh_with_key_enforcement(sound, store).isEmpty()
    invalid_warehouse = create_warehouse(
        spark, **build_tables_with_extra_rows(trucks=[(5, "New", "Pies", 999)])
    )
    violations_df = refresh.refresh_with_key_enforcement(invalid_warehouse, store)
    assert_rows_equal(
        violations_df, [("unknown_parent", "trucks", "owner_id", "999", 1)]
    )
    assert_rows_equal(store.current().warehouse().trucks, sound.trucks)


def test_views_reflect_later_load_and_match_operator_reference_sql(
    spark, store, awkward
):
    refresh.register_empty_tables(store)
    views.define_views(spark)
    views.define_views(spark, AS_OF)
    refresh.full_refresh(read_warehouse(spark, awkward), store)
    for view, query in [
        (views.POPULARITY, questions.menu_popularity),
        (views.EXPIRING, questions.inventory_expiring_30d),
        (views.REVENUE, questions.revenue_by_truck),
        (views.PAY_ANOMALIES, questions.paid_more_than_boss),
    ]:
        assert_matches_sql(spark.table(view), awkward, get_reference_sql(query))


def test_tables_are_queryable_by_alias(spark, sound):
    views.register_tables_and_views(sound)
    join_count_df = spark.sql(
        "SELECT count(*) FROM `Order` JOIN order_has_menu_item USING (order_id)"
    )
    assert_rows_equal(join_count_df, [(90,)])


def test_catalog_views_reflect_registered_release_in_another_session(
    spark, store, sound
):
    other_session = spark.newSession()
    sql_prefix = (
        "SELECT sum(order_count), (SELECT count(*) FROM fleet.`order`) FROM fleet."
    )
    views.register_in_catalog(
        refresh.full_refresh(create_warehouse(spark), store), "fleet"
    )
    assert_rows_equal(other_session.sql(sql_prefix + views.REVENUE), [(None, 0)])
    views.register_in_catalog(refresh.full_refresh(sound, store), "fleet")
    assert_rows_equal(other_session.sql(sql_prefix + views.REVENUE), [(90, 90)])


def test_reports_log_when_there_are_no_pay_anomalies(store, sound, caplog):
    equal_pay_warehouse = sound.replacing(
        {EMPLOYEES: sound.employees.withColumn("emp_salary", lit(1))}
    )
    with caplog.at_level(logging.INFO, "curbhouse"):
        release = reports.write_reports(equal_pay_warehouse, store, AS_OF)
    assert release.notes == {"failed_checks": 0, "has_pay_anomalies": False}
    assert (
        "All quality checks passed" in caplog.text and "No pay anomalies" in caplog.text
    )


def test_reports_accept_any_row_count_unless_ranges_are_given(spark, tmp_path, store):
    source = write_source_tables(
        tmp_path, **build_tables_with_extra_rows(trucks=[(5, "Fifth", "Pies", None)])
    )
    jobs.analysis_reports(spark, source, store.root)
    assert store.current().notes["failed_checks"] == 0
    jobs.analysis_reports(spark, source, store.root, row_ranges={"trucks": (4, 4)})
    assert store.current().notes["failed_checks"] == 1


def test_every_input_record_is_either_stored_or_rejected(spark, store, awkward):
    records_df = read_table(spark, awkward, "csv_records")
    release = drops.conform_records(records_df, store)
    rejected_rows = release.read(drops.REJECTED_RECORDS).drop("faults").collect()
    input_rows = records_df.filter("line_no != 1 AND csv_text != ''").collect()
    assert set(rejected_rows) < set(input_rows)
    valid_counts = Counter(
        record.table_name for record in set(input_rows) - set(rejected_rows)
    )
    assert {
        table.name: release.read(table.name).count() for table in TABLES
    } == valid_counts


def test_rejected_order_files_are_reported_with_missing_columns(spark, tmp_path, store):
    records = [(1, "truck_orders", 1, "order_id,order_date,order_time,order_type")]
    source = write_source_tables(
        tmp_path, csv_records=records + build_drop_records(2, build_valid_tables())
    )
    assert reads.csv_typed_load(spark, source, store.root).count() == 90
    (rejected_file,) = store.current().read(reads.REJECTED_FILES).collect()
    assert tuple(rejected_file) == (1, "truck_orders", ["points", "customer_id"])


def test_load_records_rejection_reasons_per_drop(spark, store):
    tables_without_lots = {
        name: rows for name, rows in build_valid_tables().items() if name != LOTS.name
    }
    orphan_employee = (91, "Ana", "Lee", None, None, None, None, None, 999)
    records = [
        *build_drop_records(
            1, build_tables_with_extra_rows(trucks=[(5, None, "x" * 50, 999)])
        ),
        *build_drop_records(2, tables_without_lots),
        *build_drop_records(
            3,
            build_tables_with_extra_rows(
                order_lines=[(1, 2, 7), (None, 2, 1), (2, 9, "two")]
            ),
        ),
        *build_drop_records(
            4, build_tables_with_extra_rows(employees=[orphan_employee])
        ),
    ]
    release = drops.load(create_dataframe(spark, "csv_records", records), store)
    assert_rows_equal(
        release.read(drops.LOAD_ERRORS),
        [
            (2, "inventory_lots", "*", "missing_file", 1),
            (3, "order_lines", "order_id,menu_item_id", "duplicate_key", 1),
            (3, "order_lines", "order_id", "missing", 1),
            (3, "order_lines", "quantity", "bad_integer", 1),
            (4, "employees", "boss_id", "unknown_parent", 1),
        ],
    )
    expected_counts = {
        name: len(rows) for name, rows in build_valid_tables().items()
    } | {"trucks": 5}
    assert_rows_equal(release.read(drops.LOADED_ROWS), expected_counts.items())


def test_publish_resumes_without_duplicates_and_accepts_corrected_drops(spark, store):
    valid_tables = build_valid_tables()
    invalid_tables = build_tables_with_extra_rows(order_lines=[(999, 1, 1)])
    row_count = sum(map(len, valid_tables.values()))

    def publish(*drop_specs):
        records = [
            record
            for drop_spec in drop_specs
            for record in build_drop_records(*drop_spec)
        ]
        return drops.publish_passing_drops(
            create_dataframe(spark, "csv_records", records), store
        )

    publish((1, valid_tables), (2, invalid_tables), (3, invalid_tables))
    with stopping_before_publication():
        publish((1, valid_tables), (2, valid_tables))
    assert store.current().read("trucks").count() == 4

    release = publish((1, valid_tables), (2, valid_tables))
    assert_rows_equal(
        drops.build_publication_report(release),
        [
            (1, "published", 0, row_count, 0),
            (2, "published", 0, row_count, 0),
            (3, "checks_failed", 1, 0, 1),
        ],
    )
    failed_checks_df = release.read(drops.FAILED_CHECKS).select(
        "drop_id", "check_name", "column_name"
    )
    assert_rows_equal(failed_checks_df, [(3, "foreign_key", "order_id")])
    assert_rows_equal(
        spark.table(views.REVENUE).groupBy("drop_id").count(), [(1, 4), (2, 4)]
    )


@pytest.mark.usefixtures("without_broadcast")
def test_layout_prunes_partitions_and_joins_without_shuffle(spark, store, awkward):
    source = read_warehouse(spark, awkward)
    date_range = (date(2025, 3, 10), date(2025, 4, 20))
    release = layout.write_partitioned_tables(source, store, buckets=3)
    stored = layout.with_partitioned_tables(source, release)
    assert spark.sql("SHOW TABLES LIKE 'curbhouse_*'").isEmpty()
    for table in layout.LAYOUTS:
        assert_rows_equal(stored[table], source[table].distinct())

    plan = get_final_plan(stored.orders.join(stored.lines, "order_id"))
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    plan = get_final_plan(
        layout.summarize_daily_activity(release, *date_range)
    ).partition("Initial Plan")[0]
    partition_filters = [
        scan.partition("]")[0] for scan in plan.split("PartitionFilters")[1:]
    ]
    assert len(partition_filters) == 3 and all(
        ">= 2025-03-01" in predicate for predicate in partition_filters
    )


def remove_by_brute_force(tables):
    """Return the valid rows of each table and the number of rows removed for each reason."""
    valid_rows, removed_counts = {}, {}
    for table, rows in tables.items():
        required_columns = table.required_columns
        complete_rows = [
            row
            for row in set(rows)
            if all(row[name] is not None for name in required_columns)
        ]
        key_counts = Counter(row[: len(table.key)] for row in complete_rows)
        valid_rows[table] = [
            row for row in complete_rows if key_counts[row[: len(table.key)]] == 1
        ]
        row_counts = [
            len(rows),
            len(set(rows)),
            len(complete_rows),
            len(valid_rows[table]),
        ]
        removed_counts[table] = [
            before - after for before, after in pairwise(row_counts)
        ] + [0]
    while True:
        previous_total = sum(map(len, valid_rows.values()))
        for fk in GATED_FOREIGN_KEYS:
            allowed_keys = {None, *(row[0] for row in valid_rows[fk.parent])}
            remaining_rows = [
                row for row in valid_rows[fk.child] if row[fk.column] in allowed_keys
            ]
            removed_counts[fk.child][-1] += len(valid_rows[fk.child]) - len(
                remaining_rows
            )
            valid_rows[fk.child] = remaining_rows
        if sum(map(len, valid_rows.values())) == previous_total:
            return valid_rows, removed_counts


def test_cascading_quarantine_matches_brute_force(spark, store, tmp_path):
    tables = generate_edge_case_tables(seed=2)
    orphan_chain = [
        (n, "A", "B", None, None, 1, "Cook", 2, n + 1) for n in range(200, 240)
    ]
    valid_cycle = [
        (n, "A", "B", None, None, 1, "Cook", None, 601 - n) for n in (300, 301)
    ]
    tables["employees"] += orphan_chain + valid_cycle
    source = read_warehouse(spark, write_source_tables(tmp_path, **tables))
    source_rows = {table: source[table].collect() for table in TABLES}
    valid_rows, removed_counts = remove_by_brute_force(source_rows)
    assert all(valid_rows.values()) and all(removed_counts[LINES])

    release = quarantine.quarantine(source, store)
    assert_rows_equal(
        quarantine.build_quarantine_report(source, release),
        [
            (
                table.name,
                len(source_rows[table]),
                *removed_counts[table],
                len(valid_rows[table]),
            )
            for table in TABLES
        ],
    )
    for table in TABLES:
        assert_rows_equal(release.read(table.name), valid_rows[table])
        quarantined_rows = release.read(
            quarantine.quarantine_table_name(table)
        ).collect()
        removed_rows = [row[:-2] for row in quarantined_rows for _ in range(row.copies)]
        assert_rows_equal(removed_rows + valid_rows[table], source_rows[table])
    assert_rows_equal(
        get_failed_checks(run_checks(release.warehouse(), ANY_SIZE_SUITE)), []
    )


def test_extract_samples_customers_with_all_their_orders_and_lines(
    spark, store, data_root
):
    source = read_warehouse(spark, str(data_root / "sf0.01"))
    sample = extract.write_extract(source, store, fraction=0.1).warehouse()
    all_ids = {row.customer_id for row in source.customers.collect()}
    sampled_ids = {row.customer_id for row in sample.customers.collect()}
    assert abs(len(sampled_ids) - len(all_ids) / 10) <= 1.5 * sqrt(len(all_ids)) + 1

    orders = {row for row in source.orders.collect() if row.customer_id in sampled_ids}
    customer_by_order = {row.order_id: row.customer_id for row in orders}
    lines = {row for row in source.lines.collect() if row.order_id in customer_by_order}
    assert_rows_equal(sample.orders, orders)
    assert_rows_equal(sample.lines, lines)
    assert_rows_equal(sample.lots, source.lots.distinct())
    order_counts = Counter(customer_by_order.values())
    line_counts = Counter(customer_by_order[row[0]] for row in lines)
    assert_rows_equal(
        extract.compute_customer_volumes(sample).drop("truck_id"),
        [
            (customer_id, order_counts[customer_id], line_counts[customer_id])
            for customer_id in sampled_ids
        ],
    )
    repartitioned = source.map(lambda df: df.repartition(3))
    assert_rows_equal(
        extract.sample_customers(repartitioned, 0.1, seed=0).customers, sample.customers
    )
