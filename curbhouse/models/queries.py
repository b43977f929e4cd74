"""Entry points that fit and apply each model on a source folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from curbhouse.defaults import (
    AS_OF,
    FORECAST_CUTOFF,
    RECOMMENDATION_CUTOFF,
    RETURN_CUTOFF,
)
from curbhouse.models import demand, recommendations, returns, salaries, segments
from curbhouse.sources.folders import read_warehouse
from curbhouse.sources.sizing import read_sized_warehouse


def demand_forecast(
    spark: SparkSession, source: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast each truck's daily orders over four weeks, for purchase planning."""
    return demand.demand_forecast(read_warehouse(spark, source), cutoff)


def customer_segments(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Cluster customers into five segments, from one-time visitors to regulars."""
    return segments.customer_segments(read_sized_warehouse(spark, source), as_of)


def customer_return_model(
    spark: SparkSession, source: str, cutoff: date = RETURN_CUTOFF
) -> DataFrame:
    """Predict each customer's probability of ordering again, for targeting offers."""
    return returns.customer_return_chances(read_warehouse(spark, source), cutoff)


def item_recommendations(
    spark: SparkSession, source: str, cutoff: date = RECOMMENDATION_CUTOFF
) -> DataFrame:
    """Recommend five menu items that each customer has not yet purchased."""
    return recommendations.item_recommendations(read_warehouse(spark, source), cutoff)


def expected_salary_model(spark: SparkSession, source: str) -> DataFrame:
    """Flag anomalous salaries given role, tenure and age, using an outlier-robust model."""
    return salaries.expected_salaries(read_warehouse(spark, source))
