"""Tests for stores, keyed tables, the checkpoint directory and CSV I/O."""

from __future__ import annotations

import csv
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from curbhouse.errors import NotPublishedError, PublishConflictError, InvalidSourceError
from curbhouse.plans.export import export_csv, get_export_row_counts
from curbhouse.schema import CUSTOMERS, LINES, MENU_ITEMS, TABLES
from curbhouse.scratch import materialize, get_checkpoint_dir
from curbhouse.session import overridden_settings
from curbhouse.sources.csv_files import read_csv
from curbhouse.sources.folders import read_warehouse
from curbhouse.sources.keyed import KeyedTable
from tests.support import assert_rows_equal, create_dataframe, create_warehouse


def publish(store, **tables):
    draft = store.draft()
    draft.replace_all(tables)
    return draft.publish()


def write_csv_file(directory: Path, text: str, filename: str = "table.csv") -> str:
    (directory / filename).write_bytes(text.encode())
    return str(directory / filename)


def test_draft_is_not_visible_until_published(spark, store):
    with pytest.raises(NotPublishedError):
        store.current()
    first_release = publish(store, a=spark.range(1), b=spark.range(2))
    draft = store.draft()
    draft.replace("a", spark.range(5))
    assert (draft.read("a").count(), store.current().read("a").count()) == (5, 1)
    draft.publish()
    assert [store.current().read(name).count() for name in "ab"] == [5, 2]
    assert first_release.read("a").count() == 1


def test_concurrent_publish_raises_conflict(spark, store):
    stale_draft = store.draft()
    stale_draft.replace("a", spark.range(5))
    publish(store, a=spark.range(1))
    with pytest.raises(PublishConflictError):
        stale_draft.publish()
    assert store.current().read("a").count() == 1
    assert store.unused_folders() == [f"{store.root}/{stale_draft.own_folder}"]


def test_partition_overwrite_preserves_other_partitions(spark, store):
    partition_expr = col("id") % 3
    draft = store.draft()
    draft.replace_parts("a", spark.range(6), partition_expr)
    before = draft.publish()
    draft = store.draft()
    draft.replace_parts("a", spark.range(30, 31), partition_expr, outdated=["0", "1"])
    after = draft.publish()
    assert_rows_equal(after.read("a"), [(2,), (5,), (30,)])
    assert after.paths("a", ["2"]) == before.paths("a", ["2"])


def test_keyed_table_preserves_upserts_across_compactions(spark, store):
    table = KeyedTable("t", key=("key",), columns="key string, value int", max_parts=2)
    expected = {}
    for changes in [
        {"a": 1, None: 1},
        {"a": 2, "b": 2},
        {"b": 0},
        {None: 4},
        {"a": 0},
        {"b": 6},
    ]:
        draft = store.draft()
        changes_df = create_dataframe(spark, table.columns, list(changes.items()))
        table.upsert(draft, changes_df, removed=col("value") == 0)
        release = draft.publish()
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert_rows_equal(table.read(release), expected.items())
        assert len(release.paths("t")) <= 2


def test_compaction_skips_large_base_part_and_retains_tombstones(spark, store):
    table = KeyedTable("t", key=("id",), columns="id long, value long", max_parts=3)
    draft = store.draft()
    table.upsert(draft, spark.range(20_000).withColumn("value", xxhash64("id")))
    (base_path,) = draft.publish().paths("t")
    for key in range(4):
        draft = store.draft()
        table.upsert(
            draft,
            create_dataframe(spark, table.columns, [(key, 7)]),
            removed=key % 2 == 0,
        )
        release = draft.publish()
    assert base_path in release.paths("t") and len(release.paths("t")) <= 3
    assert_rows_equal(
        table.read(release, lambda df: df.filter("id < 4")), [(1, 7), (3, 7)]
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert get_checkpoint_dir(spark).removeprefix("file://") in file


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"


def test_csv_export_round_trips_in_spark_and_python(spark, store, awkward):
    source = read_warehouse(spark, awkward)
    export_csv(source.map(lambda df: df.unionAll(df)), store)
    release = export_csv(source, store)
    exported = read_warehouse(spark, store.root)
    for table in TABLES:
        rows = source[table].collect()
        assert_rows_equal(
            exported[table], [[None if c == "" else c for c in row] for row in rows]
        )
        records = []
        for path in Path(*release.paths(table.name)).glob("*.csv"):
            with path.open(newline="", encoding="utf-8") as file:
                header, *data_rows = csv.reader(file, strict=True)
            assert header == table.columns
            records += data_rows
        assert_rows_equal(
            records, [["" if c is None else str(c) for c in row] for row in rows]
        )


@pytest.mark.parametrize("line_breaks", ["", "\r\n"])
def test_special_characters_round_trip_via_store_and_raw_csv_files(
    spark, store, line_breaks
):
    alphabet = 'a ,"\\#\t\x00\x1a\x85\u2028\ufeff' + line_breaks
    strings = [
        "".join(chars) for size in (1, 2, 3) for chars in product(alphabet, repeat=size)
    ]
    rows = [(None, text, text, text, None) for text in strings]
    release = export_csv(create_warehouse(spark, truck_customers=rows), store)
    assert_rows_equal(read_warehouse(spark, store.root).customers, rows)
    assert_rows_equal(read_csv(spark, CUSTOMERS, *release.paths(CUSTOMERS.name)), rows)
    assert_rows_equal(
        get_export_row_counts(release).filter("row_count > 0"),
        [(CUSTOMERS.name, len(rows))],
    )


def test_csv_headers_resolve_per_file_using_last_duplicate_column(spark, tmp_path):
    write_csv_file(tmp_path, "order_id,menu_item_id,quantity\n1,2,3\n", "first.csv")
    write_csv_file(
        tmp_path, "quantity,order_id,menu_item_id,quantity\n0,4,5,6\n", "second.csv"
    )
    assert_rows_equal(read_csv(spark, LINES, str(tmp_path)), [(1, 2, 3), (4, 5, 6)])


def test_csv_columns_resolve_by_name(spark, tmp_path):
    text = (
        "truck_id,note,loyalty_number,customer_ln,customer_fn,customer_id\r\n"
        '7,x,"", ,"say ""hi"", \\",1\r\n'
    )
    df = read_csv(spark, CUSTOMERS, write_csv_file(tmp_path, text))
    assert_rows_equal(df, [(1, 'say "hi", \\', " ", None, 7)])


def test_csv_file_is_split_across_partitions(spark, tmp_path):
    text = "order_id,menu_item_id,quantity,note\n" + '1,2,3,"a, b"\n' * 2000
    with overridden_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        single_line_df = read_csv(
            spark, LINES, write_csv_file(tmp_path, text, "plain.csv")
        )
        multiline_df = read_csv(
            spark, LINES, write_csv_file(tmp_path, f'{text}1,2,3,"a\nb"\n', "long.csv")
        )
        assert single_line_df.select(spark_partition_id()).distinct().count() > 4
        assert_rows_equal(single_line_df, [(1, 2, 3)] * 2000)
        assert_rows_equal(multiline_df, [(1, 2, 3)] * 2001)


def test_default_applies_to_missing_column_but_not_empty_field(spark, tmp_path):
    missing_column_path = write_csv_file(
        tmp_path, "order_id,menu_item_id\n1,2\n", "absent.csv"
    )
    empty_field_path = write_csv_file(
        tmp_path, "order_id,menu_item_id,quantity\n1,2,\n", "empty.csv"
    )
    assert_rows_equal(read_csv(spark, LINES, missing_column_path), [(1, 2, 1)])
    assert_rows_equal(read_csv(spark, LINES, empty_field_path), [(1, 2, None)])


def test_missing_csv_columns_are_named_in_error(spark, tmp_path):
    with pytest.raises(InvalidSourceError, match="price, calories"):
        read_csv(
            spark,
            MENU_ITEMS,
            write_csv_file(tmp_path, "menu_item_id,menu_item_name,truck_id\n"),
        )


def test_read_csv_fails_on_unparseable_value(spark, tmp_path):
    df = read_csv(
        spark,
        LINES,
        write_csv_file(tmp_path, "order_id,menu_item_id,quantity\n1,2,2.5\n"),
    )
    with pytest.raises(Exception, match=r"order_lines\.quantity: 2\.5"):
        df.collect()


@pytest.mark.parametrize("name", ['"Bo"b"', 'Bo "B" Jr', '"Bo'])
def test_read_csv_fails_on_malformed_quoting(spark, tmp_path, name):
    # The last record is intentionally malformed.
    text = ",".join(CUSTOMERS.columns) + f'\n1,"two\nlines",Ray,,1\n2,{name},Ray,,1\n'
    with pytest.raises(Exception, match="Malformed CSV in .*, record 3"):
        read_csv(spark, CUSTOMERS, write_csv_file(tmp_path, text)).collect()
