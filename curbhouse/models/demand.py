"""Top-down forecast of daily orders per truck.

A single truck has too few orders to estimate seasonality, so the fleet total is forecast first,
from its recent level and the change over the same weeks in prior years. The total is allocated to
trucks by their recent share, then to weekdays by each truck's profile, shrunk toward the fleet's.
Outlier days, such as a festival or a bulk upload under one date, are scaled down to a typical day.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    datediff,
    explode,
    floor,
    get,
    lit,
    sequence,
    when,
    zeroifnull,
)

from curbhouse.functions.numbers import total
from curbhouse.functions.records import look_up, named
from curbhouse.operators import facts
from curbhouse.scratch import materialize
from curbhouse.warehouse import Warehouse

HORIZON_DAYS = 28
# 52 weeks, so that a one-year lag falls on the same weekday.
YEAR_DAYS = 364
SHARE_HALF_LIFE_DAYS = 60

# An outlier exceeds this multiple of the median open day in its four-week period, plus the margin.
# Below MIN_OPEN_DAYS the outlier would dominate the median, so a baseline of one order is used.
OUTLIER_FACTOR = 3
OUTLIER_MARGIN_ORDERS = 20
MIN_OPEN_DAYS = 3

# Fixed-point scale: integer thousandths of an order sum exactly, regardless of row order.
_PARTS = 1000

# Prior strength: the number of observed orders at which the data and the prior have equal weight.
WEEKDAY_PRIOR_ORDERS = 500
SEASON_PRIOR_ORDERS = 500


def demand_forecast(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Forecast the four weeks after ``cutoff`` from the orders up to that date.

    For evaluation, each row also includes the actual orders and a naive baseline: the daily mean
    of the last four weeks.
    """
    orders = facts.deduplicate_by_key(
        warehouse.orders.filter(col("order_date") <= cutoff + timedelta(HORIZON_DAYS)),
        "order_id",
        "customer_id",
        "order_date",
    )
    daily = materialize(
        facts.aggregate_by_home_truck(
            orders, warehouse, ["order_date"], orders=F.count("*")
        )
    )
    history = daily.filter(col("order_date") <= cutoff).withColumn(
        "age", datediff(lit(cutoff), "order_date")
    )
    actuals = daily.filter(col("order_date") > cutoff).withColumnRenamed(
        "order_date", "forecast_day"
    )
    return (
        _forecast(history, cutoff)
        .join(actuals, ["truck_id", "forecast_day"], "left")
        .select(
            "truck_id",
            "forecast_day",
            zeroifnull("orders").alias("actual_orders"),
            "baseline_orders",
            "forecast_orders",
        )
    )


def _forecast(history: DataFrame, cutoff: date) -> DataFrame:
    fleet_daily, outlier_scales = _fleet_orders_by_age(history)
    fleet_weekly = float(
        7 * fleet_daily[:HORIZON_DAYS].mean() * _seasonal_factor(fleet_daily)
    )

    orders, age = col("orders"), col("age")
    scale = coalesce(look_up(age.cast("string"), outlier_scales, "double"), lit(1.0))
    scaled_orders = ceil(_PARTS * orders * scale)
    # Exponential decay with a floor, so even the oldest orders have a nonzero weight.
    weight = 1 + floor(_PARTS * F.pow(0.5, age / SHARE_HALF_LIFE_DAYS))
    weekday_sums = [
        total(when(F.weekday("order_date") == day, scaled_orders)) for day in range(7)
    ]
    aggregations = named(
        orders=total(scaled_orders) / _PARTS,
        recent=total(when(age < HORIZON_DAYS, orders)),
        weighted=total(scaled_orders * weight),
        by_weekday=array(*(count / _PARTS for count in weekday_sums)),
    )
    fleet = history.agg(*aggregations).first()
    fleet_profile = lit([count / max(fleet.orders, 1) for count in fleet.by_weekday])

    weekday = F.weekday("forecast_day")
    truck_share = col("weighted") / max(fleet.weighted, 1)
    weekday_share = (
        get("by_weekday", weekday) + WEEKDAY_PRIOR_ORDERS * get(fleet_profile, weekday)
    ) / (orders + WEEKDAY_PRIOR_ORDERS)
    days = sequence(lit(cutoff + timedelta(1)), lit(cutoff + timedelta(HORIZON_DAYS)))
    return (
        history.groupBy("truck_id")
        .agg(*aggregations)
        .withColumn("forecast_day", explode(days))
        .select(
            "truck_id",
            "forecast_day",
            *named(
                baseline_orders=col("recent") / HORIZON_DAYS,
                forecast_orders=fleet_weekly * truck_share * weekday_share,
            ),
        )
    )


def _fleet_orders_by_age(history: DataFrame) -> tuple[np.ndarray, dict[str, float]]:
    """Return daily fleet orders by age with outliers scaled down, and the outliers' scale factors.

    The series covers whole years back to the oldest order, so its size is bounded by the date span.
    """
    by_age = dict(history.groupBy("age").agg(F.sum("orders")).collect())
    orders = np.zeros((max(by_age, default=0) // YEAR_DAYS + 1) * YEAR_DAYS)
    orders[list(by_age)] = list(by_age.values())
    open_days = np.ma.masked_equal(orders.reshape(-1, HORIZON_DAYS), 0)
    medians = np.ma.median(open_days, axis=1).filled(0)
    baseline = np.where(open_days.count(axis=1) < MIN_OPEN_DAYS, 1, medians).repeat(
        HORIZON_DAYS
    )
    is_outlier = orders > OUTLIER_FACTOR * baseline + OUTLIER_MARGIN_ORDERS
    scales = {
        str(age): baseline[age] / orders[age] for age in np.flatnonzero(is_outlier)
    }
    return np.where(is_outlier, baseline, orders), scales


def _seasonal_factor(fleet_daily: np.ndarray) -> float:
    """Estimate the ratio of forecast-period to preceding-period orders from prior years."""
    periods = fleet_daily.reshape(-1, YEAR_DAYS // HORIZON_DAYS, HORIZON_DAYS).sum(
        axis=2
    )
    after, before = periods[:-1, -1], periods[1:, 0]
    was_open = (after > 0) & (before > 0)
    return (after @ was_open + SEASON_PRIOR_ORDERS) / (
        before @ was_open + SEASON_PRIOR_ORDERS
    )
