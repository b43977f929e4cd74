"""Expected salary model: the median salary for a role, adjusted for tenure and age."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    covar_pop,
    greatest,
    least,
    lit,
    try_divide,
    unix_date,
    zeroifnull,
)

from curbhouse.frames.basics import median_per_group
from curbhouse.functions.text import normalize_match_key
from curbhouse.models import PARAMETER_DECIMALS
from curbhouse.scratch import materialize
from curbhouse.warehouse import Warehouse

# A salary is an anomaly if it deviates from the expected salary by more than this fraction.
ANOMALY_SHARE = 0.5

DATE_FEATURES = ("emp_start_date", "emp_dob")
DAYS_PER_YEAR = 365.25


def expected_salaries(warehouse: Warehouse) -> DataFrame:
    """Estimate each employee's expected salary and flag actual salaries that are anomalous.

    Roles are matched ignoring case and surrounding whitespace. A role with no salary data falls
    back to the average of the other roles' medians.
    """
    staff = warehouse.employees.withColumn(
        "role", coalesce(normalize_match_key(col("role")), lit(""))
    )
    medians = materialize(
        median_per_group(staff, ["role"], "emp_salary").select("role", "median")
    )
    staff = staff.join(medians, "role")
    role_pay = coalesce("median", medians.agg(F.round(avg("median"), 2)).scalar())

    salary = col("emp_salary")
    expected = col("expected_salary")
    is_anomaly = F.abs(salary - expected) > ANOMALY_SHARE * F.abs(expected)
    return staff.select(
        "employee_id",
        salary,
        F.round(role_pay * _fit_pay_scale(staff), 2).alias("expected_salary"),
    ).withColumn("is_anomaly", coalesce(is_anomaly, lit(False)))


def _fit_pay_scale(staff: DataFrame) -> Column:
    """Fit the ratio of salary to role median by least squares on the two date features.

    All means and covariances are computed in a single aggregation. Outliers are clipped to limit
    their influence on the fit, and missing dates are imputed with the mean.
    """
    ratio = try_divide("emp_salary", "median")
    clipped = least(greatest(ratio, lit(1 - ANOMALY_SHARE)), lit(1 + ANOMALY_SHARE))
    years = [unix_date(name) / DAYS_PER_YEAR for name in DATE_FEATURES]
    variables = [clipped, *years]
    moments = [
        array(coalesce(avg(clipped), lit(1.0)), *(zeroifnull(avg(x)) for x in years)),
        array(*(zeroifnull(covar_pop(x, y)) for x in years for y in variables)),
    ]
    means, covariances = staff.filter(ratio.isNotNull()).agg(*moments).first()
    normal_equations = np.reshape(covariances, (len(years), len(variables)))
    slopes, *_ = np.linalg.lstsq(
        normal_equations[:, 1:], normal_equations[:, 0], rcond=1e-6
    )
    mean_ratio, *mean_years = np.round(means, PARAMETER_DECIMALS).tolist()
    terms = zip(
        slopes.round(PARAMETER_DECIMALS).tolist(), years, mean_years, strict=True
    )
    return (
        sum(slope * zeroifnull(year - mean) for slope, year, mean in terms) + mean_ratio
    )
