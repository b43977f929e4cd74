"""Tests for SCD Type 2 history and restatement across snapshots, on small hand-checkable tables."""

from __future__ import annotations

from datetime import date

import pytest

from curbhouse.errors import JobError
from curbhouse.operators.restatement import revenue_restatement
from curbhouse.plans import history
from curbhouse.schema import TRUCKS
from curbhouse.sources.folders import read_next_snapshot, read_warehouse
from tests.support import (
    assert_rows_equal,
    stopping_before_publication,
    create_warehouse,
)

MAY, JUNE, JULY = (date(2025, month, 1) for month in (5, 6, 7))


def test_apply_snapshot_opens_and_closes_scd2_versions(spark, store):
    snapshots = {
        MAY: [
            (1, None, None, None),
            (2, "Van", "Pies", None),
            (3, "Gone", "Pies", None),
        ],
        JUNE: [
            (1, None, None, None),
            (2, "Van", "pies", None),
            (2, "Van", "pies", None),
        ],
        JULY: [
            (1, "", None, None),
            (2, "Van", "pies", None),
            (3, "Gone", "Pies", None),
        ],
    }
    _, june_release, july_release = (
        history.apply_snapshot(
            create_warehouse(spark, trucks=snapshots[day]), day, store
        )
        for day in snapshots
    )
    versions_df = history.read_all_versions(july_release)
    assert_rows_equal(
        versions_df.select(
            "entity_id", "label", "valid_from", "valid_to", "end_reason"
        ),
        [
            (1, None, MAY, JULY, "changed"),
            (1, "", JULY, None, None),
            (2, "Van", MAY, JUNE, "changed"),
            (2, "Van", JUNE, None, None),
            (3, "Gone", MAY, JUNE, "removed"),
            (3, "Gone", JULY, None, None),
        ],
    )
    for day, rows in [
        (date(2025, 4, 30), []),
        (date(2025, 6, 30), snapshots[JUNE]),
        *snapshots.items(),
    ]:
        assert_rows_equal(history.read_as_of(july_release, TRUCKS, day), set(rows))

    (june_partition_path,) = june_release.paths(
        history.history_table_name(TRUCKS), [JUNE.isoformat()]
    )
    assert june_partition_path in july_release.paths(history.history_table_name(TRUCKS))


def test_apply_snapshot_is_idempotent_after_interruption_or_replay(
    spark, store, awkward
):
    snapshots = {
        MAY: read_warehouse(spark, awkward),
        JULY: read_next_snapshot(spark, awkward),
    }
    history.apply_snapshot(snapshots[MAY], MAY, store)
    with stopping_before_publication():
        history.apply_snapshot(snapshots[JULY], JULY, store)
    release = history.apply_snapshot(snapshots[JULY], JULY, store)
    for day, snapshot in snapshots.items():
        assert history.apply_snapshot(snapshot, day, store) == release
        for table in history.TRACKED_TABLES:
            assert_rows_equal(
                history.read_as_of(release, table, day), snapshot[table].distinct()
            )
    with pytest.raises(JobError, match="2025-06-01"):
        history.apply_snapshot(snapshots[MAY], JUNE, store)


def test_restatement_attributes_revenue_delta_to_each_change_type(spark):
    orders = [(1, None, None, None, None, 7)] * 2
    earlier = create_warehouse(
        spark,
        trucks=[(1, "Closes", "Pies", None), (3, "Idle", "Pies", None)],
        truck_customers=[(7, "Bo", "Ray", None, 1)] * 2,
        menu_items=[(1, "Pie", "2.00", None, 1), (2, "Withdrawn", "1.00", None, 1)],
        truck_orders=orders,
        order_lines=[(1, 1, 3), (1, 1, 3), (1, 2, 1), (1, 3, 1), (1, 1, None)],
    )
    later = create_warehouse(
        spark,
        trucks=[(2, "Opens", "Pies", None), (3, "Idle", "Pies", None)],
        truck_customers=[(7, "Bo", "Ray", None, 2)],
        menu_items=[(1, "Pie", "2.50", None, 1), (3, "Listed", "0.25", None, 1)],
        truck_orders=orders,
        order_lines=[(1, 1, 3), (1, 1, -1), (1, 2, 1), (1, 3, 1)],
    )
    assert_rows_equal(
        revenue_restatement(earlier, later),
        [(1, 7, -2, 0.25, -5.25, 0), (2, 0, 0, 0, 5.25, 5.25), (3, 0, 0, 0, 0, 0)],
    )
    assert_rows_equal(
        revenue_restatement(earlier, earlier), [(1, 7, 0, 0, 0, 7), (3, 0, 0, 0, 0, 0)]
    )
