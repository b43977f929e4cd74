"""Repeat-purchase model that predicts which customers will order again soon.

To avoid leakage, the model trains on earlier snapshots whose labels are known by the cutoff: the
latest such date, and the date one year before the cutoff, which captures the same seasonality.
"""

from __future__ import annotations

from datetime import date, timedelta
from math import ceil, log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    log1p,
    when,
)

from curbhouse.functions.records import explode_structs, make_struct
from curbhouse.models import PARAMETER_DECIMALS
from curbhouse.operators import facts
from curbhouse.scratch import materialize
from curbhouse.warehouse import Warehouse

RETURN_DAYS = 90
YEAR_DAYS = 365

FEATURES = (
    "days_since_order",
    "days_known",
    "past_orders",
    "year_orders",
    "quarter_orders",
)

# Derive the partition count from data size, not cluster size, so every cluster fits the same model.
_EXAMPLES_PER_PARTITION = 250_000
_MIN_PARTITIONS = 4


def customer_return_chances(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Predict the 90-day repeat-purchase probability of each customer with an order by ``cutoff``.

    ``came_back`` is the ground-truth label, included for evaluation.
    """
    training_dates = [cutoff - timedelta(RETURN_DAYS), cutoff - timedelta(YEAR_DAYS)]
    snapshots = materialize(_build_snapshots(warehouse, [cutoff, *training_dates]))
    log_odds = _fit(snapshots.filter(col("day") < cutoff))
    return snapshots.filter(col("day") == cutoff).select(
        "customer_id",
        "past_orders",
        "days_since_order",
        "came_back",
        (1 / (1 + exp(-log_odds))).alias("return_chance"),
    )


def _build_snapshots(warehouse: Warehouse, snapshot_dates: list[date]) -> DataFrame:
    """Compute point-in-time features and labels per customer and date in a single aggregation."""

    def build_snapshot(as_of: date) -> Column:
        age = datediff(lit(as_of), "order_date")
        past_age = when(age >= 0, age)
        return make_struct(
            day=as_of,
            days_since_order=F.min(past_age),
            days_known=F.max(past_age),
            past_orders=count(past_age),
            year_orders=count_if(past_age < YEAR_DAYS),
            quarter_orders=count_if(past_age < RETURN_DAYS),
            came_back=bool_or(age.between(-RETURN_DAYS, -1)),
        )

    return (
        facts.deduplicate_by_key(
            facts.get_dated_orders(warehouse), "order_id", "customer_id", "order_date"
        )
        .groupBy("customer_id")
        .agg(explode_structs(map(build_snapshot, snapshot_dates)))
        .filter(col("past_orders") > 0)
        .join(warehouse.customers, "customer_id", "left_semi")
    )


def _fit(examples: DataFrame) -> Column:
    """Return log-odds from a logistic regression, or from the base rate if a class is missing."""
    label = col("came_back")
    positives, negatives = examples.agg(count_if(label), count_if(~label)).first()
    if not positives or not negatives:
        return lit(log((positives + 1) / (negatives + 1)))

    features = [log1p(name) for name in FEATURES]
    num_partitions = max(
        ceil((positives + negatives) / _EXAMPLES_PER_PARTITION), _MIN_PARTITIONS
    )
    training = (
        examples.repartition(num_partitions, "customer_id")
        .sortWithinPartitions("customer_id", "day")
        .select(array_to_vector(array(*features)), label.cast("double"))
        .toDF("features", "label")
    )
    model = LogisticRegression(regParam=0.001, tol=1e-5).fit(training)
    terms = zip(model.coefficients.toArray().tolist(), features, strict=True)
    weighted_sum = sum(
        round(weight, PARAMETER_DECIMALS) * feature for weight, feature in terms
    )
    return weighted_sum + round(model.intercept, PARAMETER_DECIMALS)
