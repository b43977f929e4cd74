"""Tests for the models, evaluated on holdout data."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date
from itertools import islice

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from curbhouse.defaults import (
    AS_OF,
    FORECAST_CUTOFF,
    RECOMMENDATION_CUTOFF,
    RETURN_CUTOFF,
)
from curbhouse.models import queries
from curbhouse.models.demand import demand_forecast
from curbhouse.models.recommendations import item_recommendations
from curbhouse.models.returns import customer_return_chances
from curbhouse.models.salaries import expected_salaries
from curbhouse.models.segments import customer_segments
from curbhouse.operators.queries import customer_value
from curbhouse.schema import ORDERS
from curbhouse.sources.folders import read_warehouse
from tests.support import assert_rows_equal, connect_duckdb, create_warehouse


@pytest.fixture
def sample(data_root):
    return str(data_root / "sf0.01")


def compute_roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def split_customer_items_at_cutoff(source):
    """Return the items each known customer first ordered up to the cutoff, and after it."""
    before, after = defaultdict(set), defaultdict(set)
    first_purchases = connect_duckdb(source).sql("""
        SELECT customer_id, menu_item_id, min(order_date)
        FROM truck_orders JOIN order_lines USING (order_id) JOIN menu_items USING (menu_item_id)
        SEMI JOIN truck_customers USING (customer_id)
        WHERE order_date IS NOT NULL
        GROUP BY ALL
    """)
    for customer, item, day in first_purchases.fetchall():
        (before if day <= RECOMMENDATION_CUTOFF else after)[customer].add(item)
    return before, after


def test_forecast_outperforms_trailing_mean_baseline(spark, data_root):
    forecast = queries.demand_forecast(spark, str(data_root / "sf0.1")).toPandas()
    assert forecast.actual_orders.sum() >= 2000
    assert (
        np.isfinite(forecast.forecast_orders).all()
        and (forecast.forecast_orders >= 0).all()
    )
    squared_error = ((forecast.forecast_orders - forecast.actual_orders) ** 2).sum()
    assert (
        squared_error
        < 0.95 * ((forecast.baseline_orders - forecast.actual_orders) ** 2).sum()
    )


def test_forecast_is_low_for_truck_with_only_old_orders(spark):
    order_dates = {1: FORECAST_CUTOFF, 2: date(1801, 1, 1)}
    warehouse = create_warehouse(
        spark,
        trucks=[(n, "Van", "Pies", None) for n in order_dates],
        truck_customers=[(n, "Bo", "Ray", None, n) for n in order_dates],
        truck_orders=[
            (n, day, "12:00:00", None, 0, n) for n, day in order_dates.items()
        ],
    )
    forecast_df = demand_forecast(warehouse, FORECAST_CUTOFF)
    totals = dict(forecast_df.groupBy("truck_id").sum("forecast_orders").collect())
    assert 0 < totals[2] < totals[1] / 100


@pytest.mark.parametrize(
    "day", [date(2001, 1, 1), date(2024, 12, 16), date(2025, 11, 24)]
)
def test_forecast_is_robust_to_bulk_load_on_single_date(spark, sample, day):
    warehouse = read_warehouse(spark, sample)
    bulk_df = warehouse.orders.withColumns(
        {"order_id": -col("order_id"), "order_date": lit(day)}
    )
    bulk_loaded = warehouse.replacing({ORDERS: warehouse.orders.unionByName(bulk_df)})
    expected, actual = (
        demand_forecast(data, FORECAST_CUTOFF)
        .toPandas()
        .groupby("forecast_day")
        .forecast_orders
        for data in (warehouse, bulk_loaded)
    )
    assert np.allclose(actual.sum(), expected.sum(), rtol=0.05)


def test_forecast_actuals_and_baselines_match_reference_sql(spark, awkward):
    expected = connect_duckdb(awkward).sql("""
        SELECT truck_id, day::DATE, count(DISTINCT order_id) FILTER (order_date = day),
               count(DISTINCT order_id)
                   FILTER (order_date BETWEEN '2025-11-06' AND '2025-12-03') / 28
        FROM truck_orders JOIN truck_customers USING (customer_id) JOIN trucks USING (truck_id),
             generate_series(DATE '2025-12-04', DATE '2025-12-31', INTERVAL 1 DAY) days(day)
        GROUP BY truck_id, day
        HAVING min(order_date) <= '2025-12-03'
    """)
    actual_df = queries.demand_forecast(spark, awkward)
    assert_rows_equal(actual_df.drop("forecast_orders"), expected.fetchall())


def test_return_probabilities_are_calibrated_and_outperform_recency(spark, sample):
    predictions = queries.customer_return_model(spark, sample).toPandas()
    assert predictions.came_back.value_counts().min() >= 500
    assert predictions.return_chance.between(0, 1).all()
    assert abs(predictions.return_chance.mean() - predictions.came_back.mean()) < 0.1
    recency_auc = compute_roc_auc(-predictions.days_since_order, predictions.came_back)
    assert (
        compute_roc_auc(predictions.return_chance, predictions.came_back) > recency_auc
    )


def test_return_model_features_and_labels_match_reference_sql(spark, awkward):
    expected = connect_duckdb(awkward).sql("""
        SELECT customer_id, count(DISTINCT order_id) FILTER (order_date <= '2025-10-02') AS past,
               DATE '2025-10-02' - max(order_date) FILTER (order_date <= '2025-10-02'),
               bool_or(order_date BETWEEN '2025-10-03' AND '2025-12-31')
        FROM truck_orders JOIN truck_customers USING (customer_id)
        GROUP BY customer_id
        HAVING past > 0
    """)
    actual_df = queries.customer_return_model(spark, awkward)
    assert_rows_equal(actual_df.drop("return_chance"), expected.fetchall())


def test_recommendation_hit_rate_exceeds_popularity_baseline(spark, sample):
    before, after = split_customer_items_at_cutoff(sample)
    buyer_counts = Counter(item for items in before.values() for item in items)
    best_sellers = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    baseline_hits = sum(
        not after[customer].isdisjoint(
            islice((i for i in best_sellers if i not in items), 5)
        )
        for customer, items in before.items()
    )
    recommendations = queries.item_recommendations(spark, sample).collect()
    hits = {
        customer for customer, _, item in recommendations if item in after[customer]
    }
    assert len(hits) >= 1.5 * baseline_hits > 0


@pytest.mark.parametrize("data", ["awkward", "sample"])
def test_recommends_up_to_five_unpurchased_items_per_customer(spark, request, data):
    source = request.getfixturevalue(data)
    before, _ = split_customer_items_at_cutoff(source)
    menu = {
        item
        for (item,) in connect_duckdb(source)
        .sql("SELECT menu_item_id FROM menu_items")
        .fetchall()
    }
    recommendations = defaultdict(dict)
    for customer, rank, item in queries.item_recommendations(spark, source).collect():
        recommendations[customer][item] = rank
    assert recommendations.keys() <= before.keys()
    for customer, purchased in before.items():
        assert recommendations[customer].keys() <= menu - purchased
        assert (
            sorted(recommendations[customer].values())
            == [1, 2, 3, 4, 5][: len(menu - purchased)]
        )


@pytest.mark.parametrize(
    ("model", "cutoff", "hindsight"),
    [
        (demand_forecast, FORECAST_CUTOFF, ["actual_orders"]),
        (customer_return_chances, RETURN_CUTOFF, ["came_back"]),
        (item_recommendations, RECOMMENDATION_CUTOFF, []),
        (customer_segments, AS_OF, []),
    ],
)
def test_models_are_independent_of_post_cutoff_orders_and_row_order(
    spark, sample, model, cutoff, hindsight
):
    warehouse = read_warehouse(spark, sample)
    history = warehouse.replacing(
        {ORDERS: warehouse.orders.where(col("order_date") <= cutoff)}
    )
    repartitioned = history.map(lambda df: df.repartition(5))
    actual_df, expected_df = (
        model(data, cutoff).drop(*hindsight) for data in (repartitioned, warehouse)
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_segments_have_low_within_cluster_variance(spark, sample):
    segments_df = queries.customer_segments(spark, sample)
    active_df = customer_value(spark, sample).where("order_count > 0")
    assert_rows_equal(
        segments_df.drop("segment"), active_df.select(segments_df.columns[:-1])
    )

    customers = segments_df.toPandas()
    features = np.log1p(
        customers[["spend", "order_count", "days_since_order"]].clip(lower=0).values
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(customers.segment) == set(range(5))
    centroids = np.array(
        [features[customers.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    assert ((features - centroids[customers.segment]) ** 2).sum() <= 0.4 * (
        features**2
    ).sum()


def test_identical_customers_share_a_segment(spark):
    warehouse = create_warehouse(
        spark,
        truck_customers=[(n, "Bo", "Ray", None, 1) for n in range(3)],
        truck_orders=[(n, "2025-01-01", None, None, None, n) for n in range(3)],
    )
    assert_rows_equal(customer_segments(warehouse, AS_OF).select("segment"), [(0,)] * 3)


def test_expected_salaries_outperform_role_mean_baseline(spark, sample):
    employees_df = read_warehouse(spark, sample).employees.drop("emp_salary")
    salaries = (
        queries.expected_salary_model(spark, sample)
        .join(employees_df, "employee_id")
        .toPandas()
    )
    role_mean = salaries.groupby("role", dropna=False).emp_salary.transform("mean")
    abs_error = (salaries.emp_salary - salaries.expected_salary).abs()
    assert abs_error.mean() <= 0.95 * (salaries.emp_salary - role_mean).abs().mean()
    assert salaries.is_anomaly.any()
    assert (
        salaries.is_anomaly == (abs_error > salaries.expected_salary.abs() / 2)
    ).all()


def test_expected_salaries_are_finite_and_depend_only_on_role_and_dates(spark, awkward):
    employees_df = read_warehouse(spark, awkward).employees
    salaries = (
        queries.expected_salary_model(spark, awkward)
        .join(employees_df, "employee_id")
        .toPandas()
    )
    assert (
        len(salaries) == employees_df.count()
        and np.isfinite(salaries.expected_salary).all()
    )
    feature_groups = salaries.groupby(
        ["role", "emp_start_date", "emp_dob"], dropna=False
    )
    assert (feature_groups.expected_salary.nunique() == 1).all()


def test_expected_salary_is_null_when_all_salaries_are_null(spark):
    warehouse = create_warehouse(
        spark, employees=[(1, "A", "B", None, None, None, "Cook", 1, None)]
    )
    assert_rows_equal(expected_salaries(warehouse), [(1, None, None, False)])
