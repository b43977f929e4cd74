"""Parse and validate delivered CSV files from a table with one row per record.

Franchise operators deliver drops of seven files, and column order can differ between files. All
files are parsed in a single pass: each header is mapped to the positions of the declared columns
and joined to its records. No file is ever collected into a single task, regardless of its size.

To parse all seven tables in one pass, their columns map to shared *slots* by field kind: ``id_0``
holds the first id column of the record's table, ``date_1`` its second date column, and so on. Each
slot is parsed by one simple expression, which keeps the pass within whole-stage codegen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    bool_or,
    coalesce,
    col,
    explode,
    get,
    isnotnull,
    length,
    lit,
    map_from_arrays,
    reverse,
    size,
    when,
)

from curbhouse.functions.csv_text import (
    field_value,
    is_unparseable,
    is_well_formed,
    split_record,
    parse_value,
)
from curbhouse.functions.records import look_up, named, make_struct
from curbhouse.schema import LINES, TABLES, Field, FieldKind, Table

DROP_SCOPE = ("drop_id",)
FILE_KEY = ["drop_id", "table_name"]
HEADER_LINE = 1

# Placeholder column name for reporting record-level and file-level errors.
WHOLE_RECORD = "*"

PARSE_ERROR_BY_KIND = {
    FieldKind.ID: "bad_integer",
    FieldKind.INTEGER: "bad_integer",
    FieldKind.PRICE: "bad_price",
    FieldKind.DATE: "bad_date",
    FieldKind.TIME: "bad_time",
}


def get_column_slots(table: Table) -> dict[str, str]:
    """Map each of the table's column names to its slot."""
    kind_counts: Counter[FieldKind] = Counter()
    slots = {}
    for field in table.fields:
        slots[field.name] = f"{field.kind}_{kind_counts[field.kind]}"
        kind_counts[field.kind] += 1
    return slots


def declared_columns() -> Column:
    """Return the ordered array of column names declared for the row's ``table_name``."""
    return look_up(
        "table_name", {table.name: table.columns for table in TABLES}, "array<string>"
    )


def get_data_records(records: DataFrame, tables: Sequence[Table] = TABLES) -> DataFrame:
    """Return the records for the given tables, excluding headers and empty lines."""
    return _filter_by_tables(records, tables).filter(
        (col("line_no") != HEADER_LINE) & (col("csv_text") != "")
    )


def get_header_records(records: DataFrame) -> DataFrame:
    """Return each file's header record, or an empty one if the file has no header.

    Once materialized, this small result can replace the full records for file and header checks.
    """
    header = when(col("line_no") == HEADER_LINE, col("csv_text")).otherwise("")
    return (
        records.select(*FILE_KEY, *named(line_no=HEADER_LINE, csv_text=header))
        .distinct()
        .groupBy(*FILE_KEY, "line_no")
        .agg(F.max("csv_text").alias("csv_text"))
    )


def list_expected_files(records: DataFrame) -> DataFrame:
    """List the seven files expected in each drop, with a ``delivered`` flag."""
    table_names = [table.name for table in TABLES]
    name_col = col("table_name")
    return (
        records.select(FILE_KEY)
        .distinct()
        .groupBy("drop_id")
        .agg(
            array(*(bool_or(name_col == expected) for expected in table_names)).alias(
                "found"
            )
        )
        .select("drop_id", explode(map_from_arrays(lit(table_names), "found")))
        .toDF(*FILE_KEY, "delivered")
    )


def parse_headers(records: DataFrame, tables: Sequence[Table] = TABLES) -> DataFrame:
    """Parse each file's ``header`` into an array of names, empty if it is blank or malformed."""
    text = col("csv_text")
    column_names = coalesce(when(text != "", split_record(text)), array())
    return (
        _filter_by_tables(records, tables)
        .filter(col("line_no") == HEADER_LINE)
        .select(*FILE_KEY, column_names.alias("header"))
    )


def list_files_with_headers(records: DataFrame) -> DataFrame:
    """Extend :func:`list_expected_files` with each ``header`` and its ``absent`` declared columns."""
    return (
        list_expected_files(records)
        .join(parse_headers(records), FILE_KEY, "left")
        .withColumn("header", coalesce("header", array()))
        .withColumn("absent", array_except(declared_columns(), "header"))
    )


def refused_files(records: DataFrame) -> DataFrame:
    """Return the files that cannot be loaded, with their ``missing_columns`` as an array."""
    return (
        list_files_with_headers(records)
        .select(*FILE_KEY, "delivered", _missing_columns().alias("missing_columns"))
        .filter(size("missing_columns") > 0)
    )


def parse_records(
    records: DataFrame,
    tables: Sequence[Table] = TABLES,
    stored_headers: DataFrame | None = None,
) -> DataFrame:
    """Split the data records into string slots and add a ``well_formed`` flag.

    A slot is null if its field is empty or missing; a column missing from the header uses its
    default instead, if it has one. ``positions`` holds the header index of each slot's column, and
    ``loadable`` is true if the header has all required columns. Pass the materialized result of
    :func:`get_header_records` as ``stored_headers`` to avoid a second scan of the records.
    """
    fields_by_slot = _get_fields_by_slot(tables)
    header = col("header")

    def get_last_position(slot: str) -> Column:
        reverse_position = array_position(
            reverse(header), _column_name(fields_by_slot[slot])
        )
        return when(reverse_position > 0, size(header) - reverse_position).cast("int")

    def extract_text(slot: str) -> Column:
        position = col("positions")[slot]
        raw_value = field_value(get("fields", position))
        defaults = {
            t.name: f.default
            for t, f in fields_by_slot[slot].items()
            if f.default is not None
        }
        if not defaults:
            return raw_value
        default = look_up("table_name", defaults, "string")
        return when(position.isNull(), default).otherwise(raw_value)

    positions = make_struct(
        **{slot: get_last_position(slot) for slot in fields_by_slot}
    )
    layouts = parse_headers(
        records if stored_headers is None else stored_headers, tables
    ).select(
        *FILE_KEY, *named(positions=positions, loadable=size(_missing_columns()) == 0)
    )
    return (
        get_data_records(records, tables)
        .join(layouts, FILE_KEY, "left")
        .withColumn("fields", split_record(col("csv_text")))
        .withColumns(
            {"well_formed": isnotnull("fields")}
            | {s: extract_text(s) for s in fields_by_slot}
        )
        .drop("fields")
    )


def parse_well_formed_records(
    records: DataFrame, tables: Sequence[Table] = TABLES
) -> DataFrame:
    """Apply :func:`parse_records` and filter out malformed records."""
    # Filtering on the flag would push the split expression down with the predicate and run it twice.
    return parse_records(records, tables).filter(is_well_formed(col("csv_text")))


def parse_text_rows(records: DataFrame, table: Table) -> DataFrame:
    """Parse well-formed records from a table's loadable files as strings. Empty fields are null."""
    return _get_loadable_rows(records, table).drop("positions")


def parse_typed_rows(records: DataFrame, table: Table) -> DataFrame:
    """Cast the result of :func:`parse_text_rows` to the declared types.

    An unparseable number or date becomes null and is counted in ``unreadable_fields``.
    """
    non_null_count = sum(isnotnull(column).cast("int") for column in table.columns)
    return (
        parse_text_rows(records, table)
        .select(
            "drop_id",
            "line_no",
            *_typed_columns(table),
            non_null_count.alias("written"),
        )
        .withColumn("unreadable_fields", col("written") - non_null_count)
        .drop("written")
    )


def parse_lines_with_quantity_source(records: DataFrame) -> DataFrame:
    """Parse typed order lines and record the origin of each quantity in ``quantity_source``.

    The value is ``default`` if the file omits the column, otherwise ``given``, ``missing`` or
    ``unreadable``. The default is never applied to an empty field.
    """
    quantity = col("quantity")
    quantity_source = (
        when(col("positions")[get_column_slots(LINES)["quantity"]].isNull(), "default")
        .when(quantity.isNull(), "missing")
        .when(is_unparseable(quantity, FieldKind.INTEGER), "unreadable")
        .otherwise("given")
    )
    return _get_loadable_rows(records, LINES).select(
        "drop_id",
        "line_no",
        *_typed_columns(LINES),
        quantity_source.alias("quantity_source"),
    )


def validate_records(
    records: DataFrame, stored_headers: DataFrame | None = None
) -> DataFrame:
    """Parse the data records into typed slots and list errors in ``faults`` (null if valid).

    Each error has a ``column_name``, a ``reason`` and an ``in_key`` flag, true for key columns.
    """
    fields_by_slot = _get_fields_by_slot(TABLES)
    kinds = {
        slot: field.kind
        for slot, fields in fields_by_slot.items()
        for field in fields.values()
    }
    values = {
        f"{slot}_value": parse_value(col(slot), kind) for slot, kind in kinds.items()
    }
    reasons = {
        f"{slot}_reason": _reason(
            col(slot), col(f"{slot}_value"), kind, fields_by_slot[slot]
        )
        for slot, kind in kinds.items()
    }

    def build_error(slot: str) -> Column:
        key_tables = [
            table.name
            for table, field in fields_by_slot[slot].items()
            if field.name in table.key
        ]
        return make_struct(
            column_name=_column_name(fields_by_slot[slot]),
            reason=col(f"{slot}_reason"),
            in_key=col("table_name").isin(key_tables),
        )

    malformed_error = make_struct(
        column_name=WHOLE_RECORD, reason="malformed", in_key=False
    )
    field_errors = F.filter(
        array(*map(build_error, kinds)), lambda error: error["reason"].isNotNull()
    )
    errors = when(~col("well_formed"), array(malformed_error)).when(
        coalesce(*reasons).isNotNull(), field_errors
    )
    typed_slots = {slot: col(f"{slot}_value") for slot in kinds}
    return (
        parse_records(records, TABLES, stored_headers)
        .withColumns(values)
        .withColumns(reasons)
        .select(*records.columns, *named(**typed_slots, faults=errors))
    )


def table_columns(table: Table) -> list[Column]:
    """Return the table's slots aliased to its column names."""
    return [col(slot).alias(name) for name, slot in get_column_slots(table).items()]


def _get_fields_by_slot(tables: Sequence[Table]) -> dict[str, dict[Table, Field]]:
    """Map each slot to the field it holds for each table."""
    fields_by_slot: dict[str, dict[Table, Field]] = {}
    for table in tables:
        for field, slot in zip(
            table.fields, get_column_slots(table).values(), strict=True
        ):
            fields_by_slot.setdefault(slot, {})[table] = field
    return fields_by_slot


def _column_name(fields: dict[Table, Field]) -> Column:
    return look_up(
        "table_name", {table.name: f.name for table, f in fields.items()}, "string"
    )


def _reason(
    text: Column, parsed_value: Column, kind: FieldKind, fields: dict[Table, Field]
) -> Column:
    """Return the reason a slot's text fails validation, or null if it is valid."""
    required_by = [
        table.name for table, f in fields.items() if f.required or f.name in table.key
    ]
    null_check = when(
        text.isNull(), when(col("table_name").isin(required_by), "missing")
    )
    if kind is FieldKind.TEXT:
        max_length = look_up(
            "table_name", {t.name: f.max_length for t, f in fields.items()}, "int"
        )
        return null_check.when(length(text) > max_length, "too_long")
    is_invalid = (
        is_unparseable(text, kind) if kind is FieldKind.TIME else parsed_value.isNull()
    )
    return null_check.when(is_invalid, PARSE_ERROR_BY_KIND[kind])


def _missing_columns() -> Column:
    """Return the columns missing from the row's ``header``, excluding those with a default."""
    required_columns = {
        table.name: [f.name for f in table.fields if f.default is None]
        for table in TABLES
    }
    return array_except(
        look_up("table_name", required_columns, "array<string>"), "header"
    )


def _filter_by_tables(records: DataFrame, tables: Sequence[Table]) -> DataFrame:
    return records.filter(col("table_name").isin([table.name for table in tables]))


def _get_loadable_rows(records: DataFrame, table: Table) -> DataFrame:
    return (
        parse_well_formed_records(records, [table])
        .filter("loadable")
        .select("drop_id", "line_no", "positions", *table_columns(table))
    )


def _typed_columns(table: Table) -> list[Column]:
    return [
        parse_value(col(field.name), field.kind).alias(field.name)
        for field in table.fields
    ]
