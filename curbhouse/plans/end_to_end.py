"""End-to-end nightly pipeline: export, load, build views, run the quality gate, then publish.

The pipeline maintains three stores under its target: ``export`` for CSV files, ``warehouse`` for
tables that passed the gate, and ``audit`` for the latest run's report, whether or not it passed.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from curbhouse.errors import StageFailedError
from curbhouse.frames.basics import union_all
from curbhouse.functions.records import named
from curbhouse.plans import views
from curbhouse.plans.export import export_csv, get_export_row_counts
from curbhouse.quality.checks import (
    ANY_SIZE_SUITE,
    Suite,
    get_failed_checks,
    run_checks,
)
from curbhouse.quality.profile import count_rows
from curbhouse.schema import TABLES, Table
from curbhouse.sources.csv_files import read_csv_warehouse
from curbhouse.sources.store import Draft, Store
from curbhouse.warehouse import TableCounts, Warehouse

logger = logging.getLogger(__name__)

EXPORT = "export"
WAREHOUSE = "warehouse"
AUDIT = "audit"
CHECKS = "checks"
VIEW_COUNTS = "view_counts"

# Name prefix for new tables and views that have not yet passed the quality gate.
CANDIDATE_PREFIX = "candidate_"


@dataclass(frozen=True)
class PipelineResult:
    """A run's publication status, with one ``summary`` row per stage and table or view."""

    published: bool
    summary: DataFrame


def run(
    source: Warehouse, target: Store, as_of: date, suite: Suite = ANY_SIZE_SUITE
) -> PipelineResult:
    """Run all stages. A failed quality gate is reported in the result; other failures raise."""
    spark = target.spark
    export_store = target / EXPORT
    warehouse_draft = (target / WAREHOUSE).draft()
    audit_draft = (target / AUDIT).draft()

    with _timed_stage("export"):
        export = export_csv(source, export_store)

    with _timed_stage("load"):
        loaded = _write_and_count(
            read_csv_warehouse(spark, export_store.root).distinct(), warehouse_draft
        )

    with _timed_stage("transform"):
        views.register_tables_and_views(loaded, as_of, CANDIDATE_PREFIX)
        view_counts = views.describe_views(spark, CANDIDATE_PREFIX).select(
            "view_name", "row_count"
        )
        audit_draft.replace(VIEW_COUNTS, view_counts)

    with _timed_stage("check"):
        audit_draft.replace(CHECKS, run_checks(loaded, suite))
        passed = get_failed_checks(audit_draft.read(CHECKS)).isEmpty()
        audit_draft.publish(as_of=as_of.isoformat(), passed=passed)

    if passed:
        views.register_tables_and_views(warehouse_draft.publish().warehouse(), as_of)
    else:
        logger.warning(
            "The quality gate failed; nothing was published to %s",
            warehouse_draft.store.root,
        )

    is_failure = col("status") == "fail"
    counts_by_stage = {
        "export": get_export_row_counts(export),
        "load": count_rows(loaded),
        "transform": audit_draft.read(VIEW_COUNTS),
        "check": audit_draft.read(CHECKS)
        .groupBy("table_name")
        .agg(count_if(is_failure)),
    }
    return PipelineResult(passed, _build_summary(counts_by_stage, passed))


@contextmanager
def _timed_stage(name: str) -> Iterator[None]:
    start_time = time.monotonic()
    try:
        yield
    except Exception as error:
        raise StageFailedError(f"Stage {name} failed: {error}") from error
    logger.info("Stage %s took %.1f s", name, time.monotonic() - start_time)


def _write_and_count(source: Warehouse, draft: Draft) -> Warehouse:
    """Write the tables, observing row and null counts to avoid rescans for the gate and summary."""
    observations = {table: Observation() for table in TABLES}

    def observe_table(table: Table) -> DataFrame:
        null_counts = {name: count_if(isnull(name)) for name in table.required_columns}
        return source[table].observe(
            observations[table], *named(rows=count("*"), **null_counts)
        )

    def get_counts(table: Table) -> TableCounts:
        metrics = observations[table].get
        return TableCounts(
            metrics["rows"], {name: metrics[name] for name in table.required_columns}
        )

    draft.replace_warehouse(Warehouse(observe_table, source.scope, source.is_distinct))
    stored = draft.warehouse()
    return Warehouse(
        stored.__getitem__,
        stored.scope,
        stored.is_distinct,
        {t: get_counts(t) for t in TABLES},
    )


def _build_summary(counts_by_stage: dict[str, DataFrame], published: bool) -> DataFrame:
    summary = union_all(
        counts.toDF("object_name", "amount").select(lit(stage).alias("stage"), "*")
        for stage, counts in counts_by_stage.items()
    )
    has_failed_checks = (col("stage") == "check") & (col("amount") > 0)
    status = when(has_failed_checks, "fail").otherwise("ok")
    return summary.select("*", *named(status=status, published=published))
