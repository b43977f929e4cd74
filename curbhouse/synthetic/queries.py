"""Synthetic test data based on a source folder's trucks and menus, scaling with their size.

Given the same ``seed`` and ``volumes``, the seven single-table queries form one consistent dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbhouse.defaults import AS_OF
from curbhouse.plans import end_to_end
from curbhouse.plans.export import export_csv, read_export_text
from curbhouse.quality.profile import count_rows
from curbhouse.sources.folders import read_warehouse
from curbhouse.sources.store import Store
from curbhouse.synthetic.generator import (
    DEFAULT_SEED,
    DEFAULT_VOLUMES,
    Generator,
    Volumes,
)


def synthetic_dataset_build(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    seed: int = DEFAULT_SEED,
    volumes: Volumes = DEFAULT_VOLUMES,
) -> DataFrame:
    """Write a full synthetic dataset as seven CSV folders and return the row count of each."""
    warehouse = _create_generator(spark, source, seed, volumes).warehouse()
    return count_rows(read_export_text(export_csv(warehouse, Store.at(spark, target))))


def generated_data_run(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    seed: int = DEFAULT_SEED,
    volumes: Volumes = DEFAULT_VOLUMES,
) -> DataFrame:
    """Run the nightly pipeline on synthetic data; it should pass the quality gate and publish."""
    warehouse = _create_generator(spark, source, seed, volumes).warehouse()
    return end_to_end.run(warehouse, Store.at(spark, target), AS_OF).summary


def gen_trucks(
    spark: SparkSession,
    source: str,
    seed: int = DEFAULT_SEED,
    volumes: Volumes = DEFAULT_VOLUMES,
) -> DataFrame:
    """Return the source trucks with missing names filled in and a generated owner."""
    return _create_generator(spark, source, seed, volumes).trucks


def gen_menu_items(
    spark: SparkSession,
    source: str,
    seed: int = DEFAULT_SEED,
    volumes: Volumes = DEFAULT_VOLUMES,
) -> DataFrame:
    """Return the sellable source items, plus a starter menu for each truck that has none."""
    return _create_generator(spark, source, seed, volumes).menu_items


def gen_employees(
    spark: SparkSession,
    source: str,
    seed: int = DEFAULT_SEED,
    volumes: Volumes = DEFAULT_VOLUMES,
) -> DataFrame:
    """Generate a three-level employee hierarchy for each truck."""
    return _create_generator(spark, source, seed, volumes).employees


def gen_customers(
    spark: SparkSession,
    source: str,
    seed: int = DEFAULT_SEED,
    volumes: Volumes = DEFAULT_VOLUMES,
) -> DataFrame:
    """Generate customers distributed across the trucks."""
    return _create_generator(spark, source, seed, volumes).customers


def gen_orders(
    spark: SparkSession,
    source: str,
    seed: int = DEFAULT_SEED,
    volumes: Volumes = DEFAULT_VOLUMES,
) -> DataFrame:
    """Generate orders for the synthetic customers, with points computed from the order lines."""
    return _create_generator(spark, source, seed, volumes).orders


def gen_order_lines(
    spark: SparkSession,
    source: str,
    seed: int = DEFAULT_SEED,
    volumes: Volumes = DEFAULT_VOLUMES,
) -> DataFrame:
    """Generate order lines by sampling from the menu of each customer's home truck."""
    return _create_generator(spark, source, seed, volumes).lines


def gen_inventory(
    spark: SparkSession,
    source: str,
    seed: int = DEFAULT_SEED,
    volumes: Volumes = DEFAULT_VOLUMES,
) -> DataFrame:
    """Generate ingredient lots for the menu items."""
    return _create_generator(spark, source, seed, volumes).lots


def _create_generator(
    spark: SparkSession, source: str, seed: int, volumes: Volumes
) -> Generator:
    warehouse = read_warehouse(spark, source)
    return Generator(warehouse.trucks, warehouse.menu_items, AS_OF, volumes, seed)
