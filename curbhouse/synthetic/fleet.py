"""Synthetic trucks and menus for seeding a dataset when no real ones are available."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    lower,
    posexplode,
    size,
    trim,
)

from curbhouse.frames.running import with_preceding_aggregates
from curbhouse.functions.draws import RandomDraws
from curbhouse.functions.records import typed_literal, look_up, named
from curbhouse.schema import MENU_ITEMS
from curbhouse.synthetic.vocabulary import (
    DEFAULT_MENU,
    MENUS,
    PLACES,
    TRUCK_NAME_SUFFIXES,
)

_MENU_TYPE = "array<struct<menu_item_name: string, price: decimal(6,2), calories: int>>"


def generate_starter_trucks(spark: SparkSession, count: int, seed: int) -> DataFrame:
    """Generate trucks with sequential IDs from 1, round-robin food types and null owner IDs."""
    draws = RandomDraws(seed, "truck", "truck_id")
    food_type = get(lit(list(MENUS)), ((col("truck_id") - 1) % len(MENUS)).cast("int"))
    place = draws.choice("place", PLACES)
    suffix = draws.choice("kind", TRUCK_NAME_SUFFIXES)
    name = concat_ws(" ", place, food_type, suffix)
    null_owner_id = lit(None).cast("long")
    return (
        spark.range(1, count + 1)
        .toDF("truck_id")
        .select(
            "truck_id",
            *named(restaurant_name=name, food_type=food_type, owner_id=null_owner_id),
        )
    )


def generate_starter_menus(trucks: DataFrame) -> DataFrame:
    """Generate a starter menu for each truck based on its food type.

    Item IDs are sequential from 1, ordered by truck.
    """

    def to_records(menu: list[tuple]) -> list[dict]:
        return [
            dict(zip(("menu_item_name", "price", "calories"), item, strict=True))
            for item in menu
        ]

    menus = {food_type.lower(): to_records(menu) for food_type, menu in MENUS.items()}
    default_menu = typed_literal(to_records(DEFAULT_MENU), _MENU_TYPE)
    menu = coalesce(look_up(lower(trim("food_type")), menus, _MENU_TYPE), default_menu)
    truck_food_types = trucks.select("truck_id", "food_type")
    return (
        with_preceding_aggregates(
            truck_food_types, [], ["truck_id"], sums={"earlier": size(menu)}
        )
        .select("*", posexplode(menu).alias("position", "dish"))
        .select(
            "*", "dish.*", (col("earlier") + col("position") + 1).alias("menu_item_id")
        )
        .select(MENU_ITEMS.columns)
    )
