"""Tests for CLI commands and their exit codes."""

from __future__ import annotations

import csv
import re
from datetime import date
from pathlib import Path

import pytest

from curbhouse.catalog import get_all_queries
from curbhouse.cli import FAILURE_FILTERS, main
from curbhouse.plans import history, refresh
from curbhouse.schema import TABLES, TRUCKS
from tests.awkward import build_drop_records, build_valid_tables
from tests.support import add_files, assert_rows_equal, write_source_tables

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def sound(tmp_path):
    return write_source_tables(tmp_path / "sound", **build_valid_tables())


def write_csv_files(output_dir):
    output_dir.mkdir(parents=True, exist_ok=True)
    for table in TABLES:
        with (output_dir / f"{table.alias}.csv").open("w", newline="") as file:
            csv.writer(file).writerows(
                [table.columns, *build_valid_tables()[table.name]]
            )


def test_run_without_source_generates_and_publishes_queryable_data(store, capsys):
    assert (
        main(["run", "--target", store.root, "--trucks", "6", "--orders", "1234"]) == 0
    )
    capsys.readouterr()
    sql = "SELECT sum(order_count) FROM vw_revenue_by_truck"
    assert main(["sql", "--source", f"{store.root}/warehouse", sql]) == 0
    assert "7404" in capsys.readouterr().out


def test_run_exits_with_1_when_quality_gate_fails(store, sound):
    assert (
        main(["run", "--source", sound, "--target", store.root, "--rows", "trucks=5:"])
        == 1
    )
    assert main(["status", "--target", f"{store.root}/warehouse"]) == 1


def test_check_exit_codes_for_valid_invalid_and_missing_warehouse(
    sound, tmp_path, capsys
):
    assert main(["check", "--source", sound]) == 0
    failing_range_args = ["--rows", "trucks=1:3", "--rows", "employees=1:2"]
    assert main(["check", "--source", sound, *failing_range_args]) == 1
    stdout = capsys.readouterr().out
    assert "2 of 37 checks failed" in stdout and "4 rows, expected 1 to 3" in stdout
    assert main(["check", "--source", str(tmp_path / "nowhere")]) == 1
    assert main(["check", "--source", add_files(tmp_path / "partial", trucks=[])]) == 1


def test_load_reads_csv_files_named_by_table_alias(store, tmp_path):
    write_csv_files(tmp_path)
    assert main(["load", "--source", str(tmp_path), "--target", store.root]) == 0
    assert_rows_equal(
        store.current().warehouse().trucks, build_valid_tables()["trucks"]
    )

    with (tmp_path / "truck.csv").open("a") as file:
        file.write("1,Again,Pies,\r\n")
    assert main(["load", "--source", str(tmp_path), "--target", store.root]) == 1
    assert store.current().number == 1


def test_generate_lists_generated_tables(store, sound, capsys):
    assert main(["generate", "--source", sound, "--target", store.root]) == 0
    table_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert table_names == sorted(table.name for table in TABLES)


def test_publish_drops_exits_with_1_when_a_drop_is_rejected(store, tmp_path, capsys):
    records = build_drop_records(1, build_valid_tables()) + build_drop_records(
        2, {"trucks": []}
    )
    source = write_source_tables(tmp_path, csv_records=records)
    assert main(["publish-drops", "--source", source, "--target", store.root]) == 1
    assert "load_failed" in capsys.readouterr().out
    assert store.current().read("trucks").count() == 4


def test_publish_drops_publishes_landing_files_to_database(spark, store, tmp_path):
    command = [
        "publish-drops",
        "--source",
        str(tmp_path / "landing"),
        "--target",
        store.root,
    ]
    for drop_id in (1, 2):
        write_csv_files(tmp_path / "landing" / str(drop_id))
        assert main([*command, "--database", "franchise"]) == 0
    revenue_df = spark.table("franchise.vw_revenue_by_truck")
    assert_rows_equal(
        revenue_df.groupBy("drop_id").sum("order_count"), [(1, 90), (2, 90)]
    )


def test_diff_exits_with_1_only_when_rows_differ(sound, tmp_path, capsys):
    write_csv_files(tmp_path)
    assert main(["diff", "--source", sound, str(tmp_path)]) == 0
    with (tmp_path / "truck.csv").open("a") as file:
        file.write("5,New,Pies,\r\n")
    assert main(["diff", "--source", sound, str(tmp_path)]) == 1
    assert "added" in capsys.readouterr().out


def test_query_accepts_typed_parameters(spark, sound, tmp_path):
    command = ["query", "inventory_expiring_30d", "--source", sound]
    for as_of, expected in [("2025-11-20", [(85,)]), ("2025-11-19", [])]:
        output = str(tmp_path / as_of)
        assert main([*command, "--set", f"as_of={as_of}", "--output", output]) == 0
        assert_rows_equal(
            spark.read.parquet(output).select("expiring_item_count"), expected
        )
    assert main([*command, "--set", "as_of=soon"]) == 1
    assert main([*command, "--set", "colour=red"]) == 1


def test_query_as_of_date_defaults_to_today(spark, tmp_path):
    lots = [
        (1, "Flour", None, date.today(), 1, 1),
        (2, "Salt", None, "2020-01-20", 2, 1),
    ]
    source = write_source_tables(
        tmp_path, **build_valid_tables() | {"inventory_lots": lots}
    )
    as_of_args = ["--as-of", "2020-01-01"]
    for options, expected in [
        ([], [(1,)]),
        (as_of_args, [(2,)]),
        ([*as_of_args, "--set", "days=5"], []),
    ]:
        output = str(tmp_path / f"output{len(options)}")
        command = [
            "query",
            "inventory_expiring_30d",
            "--source",
            source,
            "--output",
            output,
        ]
        assert main(command + options) == 0
        assert_rows_equal(spark.read.parquet(output).select("truck_id"), expected)


def test_quality_query_exits_with_1_when_checks_fail(sound):
    assert FAILURE_FILTERS.keys() <= get_all_queries().keys()
    assert main(["query", "dq_report", "--source", sound]) == 0
    assert main(["query", "dq_report", "--source", sound, "--rows", "trucks=5:"]) == 1
    assert main(["query", "load_key_violations", "--source", sound]) == 0


def test_synthetic_dataset_query_accepts_volumes(sound, capsys):
    command = ["query", "synthetic_dataset_build", "--source", sound, "--set"]
    assert main([*command, "volumes=orders:1234,lots:1"]) == 0
    assert "4936" in capsys.readouterr().out
    assert main([*command, "volumes=colours:3"]) == 1


def test_rejected_load_and_failed_check_write_complete_reports(spark, store, tmp_path):
    orphan_lines = [(1000 + n, 1, 1) for n in range(120)]
    source = write_source_tables(
        tmp_path, **build_valid_tables() | {"order_lines": orphan_lines}
    )
    assert main(["load", "--source", source, "--target", store.root]) == 1
    assert (store / refresh.AUDIT).current().read(refresh.KEY_VIOLATIONS).count() == 120
    assert (
        main(["check", "--source", source, "--output", str(tmp_path / "report")]) == 1
    )
    assert spark.read.parquet(str(tmp_path / "report")).count() == 37


def test_record_history_stores_source_snapshot(store, sound):
    assert main(["record-history", "--source", sound, "--target", store.root]) == 0
    assert_rows_equal(
        history.read_as_of(store.current(), TRUCKS, date.max),
        build_valid_tables()["trucks"],
    )
