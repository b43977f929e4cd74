"""Customer segmentation using k-means on recency, frequency and monetary (RFM) features."""

from __future__ import annotations

from datetime import date
from math import ceil

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
    zeroifnull,
)

from curbhouse.functions.money import from_cents
from curbhouse.functions.records import named
from curbhouse.models import PARAMETER_DECIMALS
from curbhouse.operators.customers import summarize_customer_activity
from curbhouse.scratch import materialize
from curbhouse.warehouse import Warehouse

_POINTS_PER_PARTITION = 500_000


def customer_segments(
    warehouse: Warehouse, as_of: date, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each customer with an order by ``as_of`` to a segment, numbered by ascending spend."""
    customers = materialize(
        summarize_customer_activity(warehouse, as_of).filter(col("order_count") > 0)
    )
    features = _standardize_features(customers)
    centers = _fit_centers(customers, features, segments, seed)
    customer_features = customers.withColumn("point", array(*features))
    distances = array(*(_squared_distance(col("point"), center) for center in centers))
    return customer_features.select(
        "customer_id",
        "order_count",
        "days_since_order",
        *named(
            spend=from_cents(col("cents")),
            segment=(array_position(distances, array_min(distances)) - 1).cast("int"),
        ),
    )


def _standardize_features(customers: DataFrame) -> list[Column]:
    """Log-transform and z-score the features so that no single feature or outlier dominates."""
    spend = from_cents(greatest("cents", lit(0)))
    log_features = [log1p(spend), log1p("order_count"), log1p("days_since_order")]
    moments = [
        array(
            *(
                F.round(zeroifnull(moment(x)), 2 * PARAMETER_DECIMALS)
                for x in log_features
            )
        )
        for moment in (avg, stddev_pop)
    ]
    means, stddevs = customers.agg(*moments).first()
    return [
        (x - mean) / stddev if stddev else lit(0.0)
        for x, mean, stddev in zip(log_features, means, stddevs, strict=True)
    ]


def _fit_centers(
    customers: DataFrame, features: list[Column], segments: int, seed: int
) -> list[list[float]]:
    """Fit k-means centers on the distinct points, weighted by customer count.

    Points are partitioned and sorted by value, since the seeded initialization depends on layout.
    """
    points = materialize(customers.groupBy(array(*features).alias("point")).count())
    if (num_points := points.count()) <= segments:
        return sorted(row.point for row in points.take(segments)) or [
            [0.0] * len(features)
        ]
    training = (
        points.repartition(ceil(num_points / _POINTS_PER_PARTITION), "point")
        .sortWithinPartitions("point")
        .withColumn("features", array_to_vector(col("point")))
    )
    model = KMeans(k=segments, seed=seed, weightCol="count", maxIter=100, tol=0.01).fit(
        training
    )
    return sorted(
        center.round(PARAMETER_DECIMALS).tolist() for center in model.clusterCenters()
    )


def _squared_distance(point: Column, center: list[float]) -> Column:
    return sum((point[axis] - value) ** 2 for axis, value in enumerate(center))
