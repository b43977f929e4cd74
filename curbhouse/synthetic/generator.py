"""Generate synthetic employees, customers, orders and inventory for input trucks and menus.

Every value is a function of the seed and the row id, so the output is deterministic on any cluster
and an order can derive its customer's home truck without a join. The input trucks and items are
indexed once, so sampling one only takes a random index and a lookup.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_append,
    array_contains,
    coalesce,
    col,
    date_add,
    explode,
    isnotnull,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from curbhouse.frames.running import with_preceding_aggregates
from curbhouse.functions.dates import SECONDS_PER_DAY, time_of_day_text
from curbhouse.functions.draws import RandomDraws
from curbhouse.functions.money import loyalty_points, to_cents
from curbhouse.functions.numbers import total, integer_divide
from curbhouse.functions.records import named
from curbhouse.functions.text import empty_as_null, loyalty_number
from curbhouse.operators.staff import OWNER_ROLE
from curbhouse.schema import (
    CUSTOMERS,
    EMPLOYEES,
    LINES,
    LOTS,
    MENU_ITEMS,
    ORDERS,
    TRUCKS,
)
from curbhouse.scratch import materialize
from curbhouse.synthetic import vocabulary
from curbhouse.synthetic.fleet import generate_starter_menus
from curbhouse.warehouse import Warehouse


@dataclass(frozen=True)
class StaffTier:
    """Roles and value ranges for one staff level. All ranges here and below are inclusive."""

    roles: Sequence[str]
    age: tuple[int, int]
    start_years: tuple[int, int]
    salary: tuple[int, int]


# Distribution parameters for the synthetic data.
OWNERS = StaffTier([OWNER_ROLE], (30, 65), (2018, 2021), (65_000, 95_000))
MANAGERS = StaffTier(vocabulary.MANAGER_ROLES, (25, 55), (2019, 2023), (45_000, 60_000))
CREW = StaffTier(vocabulary.CREW_ROLES, (18, 45), (2020, 2025), (28_000, 42_000))
MANAGERS_PER_TRUCK = 2
ENROLLED_SHARE = 0.75
ORDER_YEARS = (2023, 2025)
ITEMS_PER_ORDER = (1, 4)
QUANTITY = (1, 3)
PURCHASE_YEARS = (2025, 2026)
SHELF_LIFE_DAYS = (3, 60)
DEFAULT_SEED = 42

_IDS_PER_PARTITION = 2_000_000

# Ids above this are ignored when allocating new ones, since they may be close to overflowing.
_HIGHEST_ORDINARY_ID = 2**62


@dataclass(frozen=True)
class Volumes:
    """Rows to generate per truck. With the defaults, four trucks resemble one operator's drop."""

    employees: float = 25
    customers: float = 15
    orders: float = 25
    lots: float = 23.75

    @classmethod
    def parse(cls, text: str) -> Volumes:
        """Parse a string such as ``orders:5000,lots:200``. Omitted tables keep their default."""
        entries = dict(entry.split(":") for entry in text.split(","))
        if unknown := entries.keys() - {field.name for field in fields(cls)}:
            raise ValueError(f"no volume is called {', '.join(sorted(unknown))}")
        return cls(**{name: float(row_count) for name, row_count in entries.items()})


DEFAULT_VOLUMES = Volumes()


class Generator:
    """Generator for the seven tables of a synthetic warehouse.

    Input items without a price or a matching truck are dropped, and missing names are filled with
    a placeholder, so that the result passes the quality gate. A truck with no remaining items gets
    a starter menu.
    """

    def __init__(
        self,
        trucks: DataFrame,
        menu_items: DataFrame,
        as_of: date,
        volumes: Volumes = DEFAULT_VOLUMES,
        seed: int = DEFAULT_SEED,
    ):
        self._given_trucks = _with_placeholders(trucks, "restaurant_name", "food_type")
        self._given_items = _with_placeholders(menu_items, "menu_item_name")
        self._as_of = as_of
        self._volumes = volumes
        self._seed = seed

    def warehouse(self) -> Warehouse:
        """Return all seven tables as a Warehouse."""
        return Warehouse.of(
            {
                TRUCKS: self.trucks,
                EMPLOYEES: self.employees,
                CUSTOMERS: self.customers,
                MENU_ITEMS: self.menu_items,
                ORDERS: self.orders,
                LINES: self.lines,
                LOTS: self.lots,
            }
        )

    @cached_property
    def trucks(self) -> DataFrame:
        """The input trucks, with ``owner_id`` referencing each truck's generated owner."""
        owner_id = col("truck_no") * self._team_size + 1
        owners = self._numbered_trucks.select("truck_id", owner_id.alias("owner_id"))
        return self._given_trucks.drop("owner_id").join(owners, "truck_id")

    @cached_property
    def menu_items(self) -> DataFrame:
        """Sellable input items, plus starter menu items with ids offset past the existing ones."""
        priced_items = self._given_items.filter(isnotnull("price"))
        item_id = col("menu_item_id")
        sellable_items = priced_items.join(self._given_trucks, "truck_id", "left_semi")
        items_in_id_range = self._given_items.filter(
            item_id.between(1, _HIGHEST_ORDINARY_ID)
        )
        max_id = items_in_id_range.agg(zeroifnull(F.max(item_id))).first()[0]
        starter_items = generate_starter_menus(
            self._given_trucks.join(priced_items, "truck_id", "left_anti")
        )
        items = sellable_items.unionByName(
            starter_items.withColumn("menu_item_id", item_id + max_id)
        )
        return materialize(items.select(MENU_ITEMS.columns))

    @cached_property
    def employees(self) -> DataFrame:
        """An equal-sized team per truck: an owner, two managers, and crew reporting to a manager.

        Remaining employees are assigned to a random truck as crew with a null ``boss_id``.
        """
        truck_count = self._counts.trucks
        team_size = self._team_size
        headcount = max(self._volume(self._volumes.employees), team_size * truck_count)
        draws = self._draws("employee_id")
        employee_id = col("employee_id")
        is_remainder = employee_id > team_size * truck_count
        team_position = when(~is_remainder, (employee_id - 1) % team_size)

        def select_by_tier(expr_fn: Callable[[StaffTier], Column]) -> Column:
            owner_case = when(team_position == 0, expr_fn(OWNERS))
            return owner_case.when(
                team_position <= MANAGERS_PER_TRUCK, expr_fn(MANAGERS)
            ).otherwise(expr_fn(CREW))

        def sample_birth_date(tier: StaffTier) -> Column:
            youngest, oldest = (
                add_months(lit(self._as_of), -12 * age) for age in tier.age
            )
            return draws.day("birth", date_add(add_months(oldest, -12), 1), youngest)

        owner_id = employee_id - team_position
        manager_id = owner_id + draws.integer("boss", 1, MANAGERS_PER_TRUCK)
        columns = named(
            emp_fn=draws.choice("first name", vocabulary.FIRST_NAMES),
            emp_ln=draws.choice("last name", vocabulary.LAST_NAMES),
            emp_dob=select_by_tier(sample_birth_date),
            emp_start_date=select_by_tier(
                lambda tier: _random_date_in_years(draws, tier.start_years)
            ),
            emp_salary=select_by_tier(
                lambda tier: draws.integer("salary", *tier.salary)
            ).cast("int"),
            role=select_by_tier(lambda tier: draws.choice("role", tier.roles)),
            boss_id=when(team_position > MANAGERS_PER_TRUCK, manager_id).when(
                team_position > 0, owner_id
            ),
            truck_no=when(
                is_remainder, _random_parent_index(draws, truck_count)
            ).otherwise(integer_divide(employee_id - 1, team_size)),
        )
        employees = self._ids("employee_id", headcount).select(employee_id, *columns)
        return employees.join(self._numbered_trucks, "truck_no").select(
            EMPLOYEES.columns
        )

    @cached_property
    def customers(self) -> DataFrame:
        """Customers distributed uniformly across trucks; most are loyalty members."""
        draws = self._draws("customer_id")
        is_member = draws.chance("member", ENROLLED_SHARE)
        columns = named(
            customer_fn=draws.choice("first name", vocabulary.FIRST_NAMES),
            customer_ln=draws.choice("last name", vocabulary.LAST_NAMES),
            loyalty_number=when(is_member, loyalty_number(col("customer_id"))),
        )
        customer_ids = self._ids("customer_id", self._customer_count)
        return self._with_home_truck(customer_ids).select(
            "customer_id", *columns, "truck_id"
        )

    @cached_property
    def orders(self) -> DataFrame:
        """Orders with random dates and times, and loyalty points computed from their lines."""
        draws = self._draws("order_id")
        columns = named(
            order_date=_random_date_in_years(draws, ORDER_YEARS),
            order_time=time_of_day_text(draws.integer("time", 0, SECONDS_PER_DAY - 1)),
            order_type=draws.choice("type", vocabulary.ORDER_TYPES),
            points=loyalty_points(col("cents")).cast("int"),
        )
        return (
            self._priced_lines.groupBy("order_id", "customer_id")
            .agg(F.sum(to_cents(col("price")) * col("quantity")).alias("cents"))
            .select("order_id", *columns, "customer_id")
        )

    @cached_property
    def lines(self) -> DataFrame:
        """Order lines: a few distinct items per order, all from the customer's home truck."""
        return self._priced_lines.select(LINES.columns)

    @cached_property
    def lots(self) -> DataFrame:
        """Ingredient lots for random menu items, each assigned to the truck that lists the item."""
        item_count = self._counts.items
        draws = self._draws("item_id")
        purchase_date = _random_date_in_years(draws, PURCHASE_YEARS)
        columns = named(
            item_name=draws.choice("ingredient", vocabulary.INGREDIENTS),
            date_purchased=purchase_date,
            expiration_date=date_add(
                purchase_date, draws.integer("life", *SHELF_LIFE_DAYS).cast("int")
            ),
            item_no=_random_parent_index(draws, item_count),
        )
        lots = self._ids("item_id", self._volume(self._volumes.lots))
        return (
            lots.select("*", *columns)
            .join(self._numbered_items, "item_no")
            .select(LOTS.columns)
        )

    @cached_property
    def _priced_lines(self) -> DataFrame:
        draws = self._draws("order_id")
        menu_size = col("menu_size")
        order_count = self._volume(self._volumes.orders) if self._customer_count else 0
        orders = self._ids("order_id", order_count).withColumn(
            "customer_id", _random_parent_index(draws, self._customer_count) + 1
        )

        # Floyd's algorithm samples positions without replacement and never enumerates the menu.
        def sample_next_position(sampled: Column, upper_bound: Column) -> Column:
            candidate = RandomDraws(
                self._seed, "basket", "order_id", upper_bound
            ).integer("item", 0, upper_bound)
            is_duplicate = array_contains(sampled, candidate)
            return array_append(
                sampled, when(is_duplicate, upper_bound).otherwise(candidate)
            )

        sample_size = least(draws.integer("size", *ITEMS_PER_ORDER), menu_size)
        empty_array = array().cast("array<long>")
        positions = aggregate(
            sequence(menu_size - sample_size, menu_size - 1),
            empty_array,
            sample_next_position,
        )
        quantity = RandomDraws(self._seed, "line", "order_id", "position").integer(
            "quantity", *QUANTITY
        )
        return materialize(
            self._with_home_truck(orders)
            .select(
                "order_id",
                "customer_id",
                "first_item",
                explode(positions).alias("position"),
            )
            .withColumn("item_no", col("first_item") + col("position"))
            .withColumn("quantity", quantity.cast("int"))
            .join(self._numbered_items, "item_no")
            .select(*LINES.columns, "customer_id", "price")
        )

    @cached_property
    def _numbered_items(self) -> DataFrame:
        """Menu items with a zero-based index that is contiguous within each truck's menu."""
        items = self.menu_items.select("truck_id", "menu_item_id", "price")
        return with_preceding_aggregates(
            items, [], ["truck_id", "menu_item_id"], sums={"item_no": lit(1)}
        )

    @cached_property
    def _numbered_trucks(self) -> DataFrame:
        """Trucks with a zero-based index and the offset of their first menu item."""
        trucks = self.menu_items.groupBy("truck_id").agg(
            F.count("*").alias("menu_size")
        )
        sums = {"truck_no": lit(1), "first_item": col("menu_size")}
        return materialize(
            with_preceding_aggregates(trucks, [], ["truck_id"], sums=sums)
        )

    @cached_property
    def _counts(self) -> Row:
        counts = named(trucks=F.count("*"), items=total("menu_size"))
        return self._numbered_trucks.agg(*counts).first()

    @property
    def _customer_count(self) -> int:
        return self._volume(self._volumes.customers)

    @property
    def _team_size(self) -> int:
        return max(int(self._volumes.employees), 1 + MANAGERS_PER_TRUCK)

    def _with_home_truck(self, df: DataFrame) -> DataFrame:
        truck_index = _random_parent_index(
            self._draws("customer_id"), self._counts.trucks
        )
        return df.withColumn("truck_no", truck_index).join(
            self._numbered_trucks, "truck_no"
        )

    def _volume(self, rows_per_truck: float) -> int:
        return round(rows_per_truck * self._counts.trucks)

    def _ids(self, id_column: str, count: int) -> DataFrame:
        spark = self._given_trucks.sparkSession
        num_partitions = max(
            spark.sparkContext.defaultParallelism, count // _IDS_PER_PARTITION
        )
        return spark.range(1, count + 1, numPartitions=num_partitions).toDF(id_column)

    def _draws(self, id_column: str) -> RandomDraws:
        return RandomDraws(self._seed, id_column, id_column)


def _random_parent_index(draws: RandomDraws, count: int) -> Column:
    """Return a random zero-based index into ``count`` parent rows."""
    return draws.integer("parent", 0, max(count, 1) - 1)


def _random_date_in_years(draws: RandomDraws, years: tuple[int, int]) -> Column:
    start_year, end_year = years
    return draws.day("day", lit(date(start_year, 1, 1)), lit(date(end_year, 12, 31)))


def _with_placeholders(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns(
        {name: coalesce(empty_as_null(col(name)), lit("Unnamed")) for name in columns}
    )
