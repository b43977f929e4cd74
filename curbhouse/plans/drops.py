"""Ingestion of the data drops delivered by franchise operators.

There are three policies: keep every valid record (:func:`conform_records`), accept or reject each
drop on database-style constraints (:func:`load`), or also require it to pass the quality gate
(:func:`publish_passing_drops`).

All drops are processed in the same few Spark jobs. Records are parsed once into a staging table,
and ``drop_id`` is part of every key, so drops are isolated from each other.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from curbhouse.frames.basics import empty_frame, union_all
from curbhouse.functions.records import named
from curbhouse.plans import views
from curbhouse.quality.checks import (
    OPERATOR_SUITE,
    Suite,
    run_checks_with_key_summary,
    get_failed_checks,
)
from curbhouse.quality.keys import KeyProfile, is_primary_key
from curbhouse.quality.profile import count_rows
from curbhouse.schema import BOSS_KEY, CSV_RECORDS_SCHEMA, TABLES, Table
from curbhouse.scratch import materialize
from curbhouse.session import CODEGEN_SETTINGS, overridden_settings, run_concurrently
from curbhouse.sources import deliveries
from curbhouse.sources.deliveries import DROP_SCOPE, FILE_KEY, WHOLE_RECORD
from curbhouse.sources.store import Draft, Release, Store
from curbhouse.warehouse import Warehouse

REJECTED_RECORDS = "rejected_records"
LOAD_ERRORS = "refusals"
LOADED_ROWS = "loaded_rows"
FAILED_CHECKS = "failed_checks"
OUTCOMES = "outcomes"

# These errors, like null keys, prevent storing a record. The quality gate handles all others.
PARSE_ERROR_REASONS = ("malformed", "bad_integer", "bad_price", "bad_date")

# Allow one open writer per table so tasks need not sort records by table before writing.
_STAGING_SETTINGS = {
    **CODEGEN_SETTINGS,
    "spark.sql.maxConcurrentOutputFileWriters": str(len(TABLES) + 1),
}


def conform_records(records: DataFrame, store: Store) -> Release:
    """Overwrite the stored tables with valid records and quarantine the rest with their errors."""
    staged = _stage_records(records)
    is_valid = isnull("faults")
    draft = store.draft()
    draft.replace_warehouse(_build_typed_tables(staged.filter(is_valid)))
    rejected = staged.filter(~is_valid).select(
        *FILE_KEY, "line_no", "csv_text", "faults"
    )
    draft.replace(REJECTED_RECORDS, rejected)
    return draft.publish()


def get_rejection_reasons(release: Release) -> DataFrame:
    """Return one row per invalid column of each record rejected by :func:`conform_records`."""
    errors = release.read(REJECTED_RECORDS).select(
        *FILE_KEY, "line_no", inline("faults")
    )
    return errors.drop("in_key")


def load(records: DataFrame, store: Store, as_of: date | None = None) -> Release:
    """Overwrite the stored tables with drops that have no load errors, and register the views."""
    headers = materialize(deliveries.get_header_records(records))
    staged = _stage_records(records, headers)
    key_summary = KeyProfile(
        _build_typed_tables(staged), foreign_keys=[BOSS_KEY]
    ).summary()
    draft = store.draft()
    draft.replace(LOAD_ERRORS, _find_load_errors(headers, staged, key_summary))
    accepted = staged.join(draft.read(LOAD_ERRORS), "drop_id", "left_anti")
    draft.replace_warehouse(_build_typed_tables(accepted))
    draft.replace(LOADED_ROWS, count_rows(draft.warehouse()))
    return _publish_and_register_views(draft, as_of)


def publish_passing_drops(
    records: DataFrame,
    store: Store,
    suite: Suite = OPERATOR_SUITE,
    as_of: date | None = None,
) -> Release:
    """Append drops that load and pass the quality gate to the published tables, and register views.

    Already published drops are skipped. All others are revalidated, so an operator can resubmit a
    corrected drop under its original id.
    """
    draft = store.draft()
    records = records.join(get_published_drops(draft), "drop_id", "left_anti")
    headers = materialize(deliveries.get_header_records(records))
    drop_ids = materialize(headers.select("drop_id").distinct())
    staged = _stage_records(records, headers)

    # Profile the keys once for both the load constraints and the quality gate.
    foreign_keys = list(dict.fromkeys([BOSS_KEY, *suite.foreign_keys]))
    key_summary = materialize(
        KeyProfile(_build_typed_tables(staged), TABLES, foreign_keys).summary(drop_ids)
    )
    load_errors = _replace_drop_rows(
        draft, LOAD_ERRORS, drop_ids, _find_load_errors(headers, staged, key_summary)
    )

    loaded_ids, candidates, candidate_key_summary = (
        df.join(load_errors, "drop_id", "left_anti")
        for df in (drop_ids, staged, key_summary)
    )
    report = run_checks_with_key_summary(
        _build_typed_tables(candidates), suite, candidate_key_summary
    )
    failed_checks = _replace_drop_rows(
        draft, FAILED_CHECKS, drop_ids, get_failed_checks(report)
    )
    _replace_drop_rows(
        draft,
        OUTCOMES,
        drop_ids,
        _compute_drop_outcomes(drop_ids, loaded_ids, failed_checks),
    )

    passing = _build_typed_tables(
        staged.join(get_published_drops(draft), "drop_id", "left_semi")
    )
    run_concurrently(
        store.spark, lambda table: draft.append(table.name, passing[table]), TABLES
    )
    return _publish_and_register_views(draft, as_of)


def get_published_drops(release: Release) -> DataFrame:
    """Return the ``drop_id`` of each published drop, which :func:`publish_passing_drops` skips."""
    if OUTCOMES not in release.folders:
        return empty_frame(release.store.spark, CSV_RECORDS_SCHEMA).select("drop_id")
    return (
        release.read(OUTCOMES).filter(col("outcome") == "published").select("drop_id")
    )


def build_publication_report(release: Release) -> DataFrame:
    """Return each drop's outcome and published row count."""
    published_rows = union_all(
        release.read(table.name).select("drop_id") for table in TABLES
    )
    return (
        release.read(OUTCOMES)
        .join(published_rows.groupBy("drop_id").count(), "drop_id", "left")
        .select(
            "drop_id",
            "outcome",
            "failed_checks",
            *named(
                rows_published=zeroifnull("count"),
                exit_code=(col("outcome") != "published").cast("int"),
            ),
        )
    )


def _stage_records(records: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Parse each data record once, keeping the raw CSV text only for invalid records."""
    text_if_invalid = when(isnotnull("faults"), col("csv_text"))
    parsed = deliveries.validate_records(records, headers)
    with overridden_settings(records.sparkSession, _STAGING_SETTINGS):
        return materialize(
            parsed.withColumn("csv_text", text_if_invalid), partition_by="table_name"
        )


def _build_typed_tables(staged: DataFrame) -> Warehouse:
    def build_table(table: Table) -> DataFrame:
        table_records = staged.filter(col("table_name") == table.name)
        return table_records.select(*DROP_SCOPE, *deliveries.table_columns(table))

    return Warehouse(build_table, DROP_SCOPE)


def _find_load_errors(
    headers: DataFrame, staged: DataFrame, key_summary: DataFrame
) -> DataFrame:
    """Return the errors that block loading, one row per drop, table, column and ``reason``."""
    delivered = col("delivered")
    missing_columns = when(delivered, col("missing_columns")).otherwise(
        lit([WHOLE_RECORD])
    )
    file_errors = deliveries.refused_files(headers).select(
        *FILE_KEY,
        explode(missing_columns).alias("column_name"),
        *named(
            reason=when(delivered, "missing_column").otherwise("missing_file"),
            occurrences=1,
        ),
    )
    record_errors = staged.select(
        *FILE_KEY, inline("faults"), *named(occurrences=1)
    ).filter(col("reason").isin(*PARSE_ERROR_REASONS) | col("in_key"))
    is_pk = is_primary_key()
    key_errors = key_summary.filter(
        is_pk | (col("column_name") == BOSS_KEY.column)
    ).select(
        *FILE_KEY,
        "column_name",
        *named(
            reason=when(is_pk, "duplicate_key").otherwise("unknown_parent"),
            occurrences=when(is_pk, col("repeated_keys")).otherwise(
                col("missing_parents")
            ),
        ),
    )
    return (
        union_all([file_errors, record_errors, key_errors])
        .filter(col("occurrences") > 0)
        .groupBy(*FILE_KEY, "column_name", "reason")
        .agg(F.sum("occurrences").alias("occurrences"))
    )


def _compute_drop_outcomes(
    drop_ids: DataFrame, loaded_ids: DataFrame, failed_checks: DataFrame
) -> DataFrame:
    counts = loaded_ids.join(
        failed_checks.groupBy("drop_id").count(), "drop_id", "left"
    ).select("drop_id", zeroifnull("count").alias("failed_checks"))
    outcome = (
        when(isnull("failed_checks"), "load_failed")
        .when(col("failed_checks") > 0, "checks_failed")
        .otherwise("published")
    )
    return drop_ids.join(counts, "drop_id", "left").withColumn("outcome", outcome)


def _replace_drop_rows(
    draft: Draft, name: str, drop_ids: DataFrame, results: DataFrame
) -> DataFrame:
    """Replace a table's rows for ``drop_ids`` with ``results``, and return the full table."""
    if name in draft.folders:
        results = results.unionByName(
            draft.read(name).join(drop_ids, "drop_id", "left_anti")
        )
    draft.replace(name, results)
    return draft.read(name)


def _publish_and_register_views(draft: Draft, as_of: date | None) -> Release:
    release = draft.publish(scope=DROP_SCOPE, is_distinct=True)
    views.register_tables_and_views(release.warehouse(), as_of)
    return release
