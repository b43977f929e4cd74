"""The single source of truth for the data model.

Spark schemas, CSV headers, record rules and quality checks are all derived from the tables here.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import StrEnum, auto

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class FieldKind(StrEnum):
    """A column's logical type, which determines its Spark type and how it is parsed from text."""

    ID = auto()
    INTEGER = auto()
    PRICE = auto()
    DATE = auto()
    TIME = auto()
    TEXT = auto()

    @property
    def data_type(self) -> DataType:
        return _DATA_TYPES[self]


# Times of day are stored as strings so that invalid values can be preserved and reported verbatim.
_DATA_TYPES = {
    FieldKind.ID: LongType(),
    FieldKind.INTEGER: IntegerType(),
    FieldKind.PRICE: DecimalType(6, 2),
    FieldKind.DATE: DateType(),
    FieldKind.TIME: StringType(),
    FieldKind.TEXT: StringType(),
}


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    ``default`` fills the column when a file omits it altogether; it never replaces a null.
    ``parent`` is the name of the referenced table if the column is a foreign key.
    """

    name: str
    kind: FieldKind
    required: bool = False
    max_length: int | None = None
    default: int | None = None
    parent: str | None = None


@dataclass(frozen=True)
class Table:
    """A table definition. ``alias`` is its short name, accepted in SQL and as a CSV file name."""

    name: str
    alias: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def key_label(self) -> str:
        """The comma-separated primary key columns, as shown in reports."""
        return ",".join(self.key)

    @property
    def schema(self) -> StructType:
        """The Spark schema. All columns are nullable so that invalid rows can still be read."""
        return StructType([StructField(f.name, f.kind.data_type) for f in self.fields])


@dataclass(frozen=True)
class ForeignKey:
    """A column of ``child`` whose non-null values should match a primary key in ``parent``."""

    child: Table
    column: str
    parent: Table


TRUCKS = Table(
    name="trucks",
    alias="truck",
    key=("truck_id",),
    fields=(
        Field("truck_id", FieldKind.ID),
        Field("restaurant_name", FieldKind.TEXT, required=True, max_length=40),
        Field("food_type", FieldKind.TEXT, required=True, max_length=40),
        Field("owner_id", FieldKind.ID, parent="employees"),
    ),
)

EMPLOYEES = Table(
    name="employees",
    alias="employee",
    key=("employee_id",),
    fields=(
        Field("employee_id", FieldKind.ID),
        Field("emp_fn", FieldKind.TEXT, required=True, max_length=40),
        Field("emp_ln", FieldKind.TEXT, required=True, max_length=40),
        Field("emp_dob", FieldKind.DATE),
        Field("emp_start_date", FieldKind.DATE),
        Field("emp_salary", FieldKind.INTEGER),
        Field("role", FieldKind.TEXT, max_length=40),
        Field("truck_id", FieldKind.ID, parent="trucks"),
        Field("boss_id", FieldKind.ID, parent="employees"),
    ),
)

CUSTOMERS = Table(
    name="truck_customers",
    alias="customer",
    key=("customer_id",),
    fields=(
        Field("customer_id", FieldKind.ID),
        Field("customer_fn", FieldKind.TEXT, required=True, max_length=40),
        Field("customer_ln", FieldKind.TEXT, required=True, max_length=40),
        Field("loyalty_number", FieldKind.TEXT, max_length=20),
        Field("truck_id", FieldKind.ID, parent="trucks"),
    ),
)

MENU_ITEMS = Table(
    name="menu_items",
    alias="menu_item",
    key=("menu_item_id",),
    fields=(
        Field("menu_item_id", FieldKind.ID),
        Field("menu_item_name", FieldKind.TEXT, required=True, max_length=60),
        Field("price", FieldKind.PRICE, required=True),
        Field("calories", FieldKind.INTEGER),
        Field("truck_id", FieldKind.ID, parent="trucks"),
    ),
)

ORDERS = Table(
    name="truck_orders",
    alias="order",
    key=("order_id",),
    fields=(
        Field("order_id", FieldKind.ID),
        Field("order_date", FieldKind.DATE, required=True),
        Field("order_time", FieldKind.TIME, required=True),
        Field("order_type", FieldKind.TEXT, max_length=40),
        Field("points", FieldKind.INTEGER),
        Field("customer_id", FieldKind.ID, parent="truck_customers"),
    ),
)

LINES = Table(
    name="order_lines",
    alias="order_has_menu_item",
    key=("order_id", "menu_item_id"),
    fields=(
        Field("order_id", FieldKind.ID, required=True, parent="truck_orders"),
        Field("menu_item_id", FieldKind.ID, required=True, parent="menu_items"),
        Field("quantity", FieldKind.INTEGER, required=True, default=1),
    ),
)

LOTS = Table(
    name="inventory_lots",
    alias="inventory",
    key=("item_id",),
    fields=(
        Field("item_id", FieldKind.ID),
        Field("item_name", FieldKind.TEXT, required=True, max_length=60),
        Field("date_purchased", FieldKind.DATE),
        Field("expiration_date", FieldKind.DATE),
        Field("truck_id", FieldKind.ID, parent="trucks"),
        Field("menu_item_id", FieldKind.ID, parent="menu_items"),
    ),
)

TABLES = (TRUCKS, EMPLOYEES, CUSTOMERS, MENU_ITEMS, ORDERS, LINES, LOTS)
TABLES_BY_NAME = {table.name: table for table in TABLES}

FOREIGN_KEYS = tuple(
    ForeignKey(table, field.name, TABLES_BY_NAME[field.parent])
    for table in TABLES
    for field in table.fields
    if field.parent
)
BOSS_KEY = ForeignKey(EMPLOYEES, "boss_id", EMPLOYEES)
OWNER_KEY = ForeignKey(TRUCKS, "owner_id", EMPLOYEES)

# A truck's owner_id is denormalized from the employees table, so the quality gate excludes it.
GATED_FOREIGN_KEYS = tuple(key for key in FOREIGN_KEYS if key != OWNER_KEY)

# A point-of-sale message carries the full new state of one order; its lines arrive in a second table.
FEED_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        StructField("sent_at", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
        StructField("voided", BooleanType()),
        *ORDERS.schema.fields,
    ]
)
FEED_LINES_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        StructField("menu_item_id", LongType()),
        StructField("quantity", IntegerType()),
    ]
)

# One record of a delivered CSV file. A drop is one operator's export of all seven tables.
CSV_RECORDS_SCHEMA = StructType(
    [
        StructField("drop_id", LongType()),
        StructField("table_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("csv_text", StringType()),
    ]
)

# Source table names for the next snapshot. Order headers are the same in both snapshots.
NEXT_SNAPSHOT_NAMES = {
    table: f"next_{table.name}" for table in TABLES if table != ORDERS
}

SOURCE_SCHEMAS = {
    **{table.name: table.schema for table in TABLES},
    **{name: table.schema for table, name in NEXT_SNAPSHOT_NAMES.items()},
    "order_feed": FEED_SCHEMA,
    "order_feed_lines": FEED_LINES_SCHEMA,
    "csv_records": CSV_RECORDS_SCHEMA,
}
