"""The command line.

The exit code is 0 on success, and 1 if a job failed or the data did not pass, so that a scheduler
can act on it.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import fields
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curbhouse.catalog import Query, get_all_queries
from curbhouse.errors import JobError
from curbhouse.plans import drops, end_to_end, export, history, refresh, reports, views
from curbhouse.plans.queries import adhoc_sql
from curbhouse.quality import checks
from curbhouse.quality.checks import OPERATOR_ROW_RANGES, RowRanges, Suite
from curbhouse.quality.differences import diff_snapshots
from curbhouse.schema import TABLES_BY_NAME
from curbhouse.scratch import materialize
from curbhouse.session import build_session
from curbhouse.sources.folders import read_records, read_warehouse
from curbhouse.sources.sizing import read_sized_warehouse, task_sizing_context
from curbhouse.sources.store import Release, Store
from curbhouse.synthetic.fleet import generate_starter_menus, generate_starter_trucks
from curbhouse.synthetic.generator import DEFAULT_SEED, Generator, Volumes
from curbhouse.warehouse import Warehouse

logger = logging.getLogger(__name__)

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], bool]

# The screen shows only the start of a long result. Faults are always listed or stored in full.
MAX_DISPLAY_ROWS = 50

# The queries that judge data, and which of their rows mean that it did not pass.
FAILURE_FILTERS = {
    "dq_report": "status = 'fail'",
    "dq_primary_keys": "status = 'fail'",
    "dq_composite_key": "status = 'fail'",
    "dq_foreign_keys": "status = 'fail'",
    "dq_value_rules": "status = 'fail'",
    "dq_consistency_rules": "status = 'fail'",
    "dq_row_counts": "status = 'fail'",
    "dq_null_rates": "status = 'fail'",
    "dq_key_uniqueness": "status = 'fail'",
    "csv_header_check": "status IN ('no_file', 'missing_columns')",
    "end_to_end_run": "NOT published",
    "generated_data_run": "NOT published",
    "gated_drop_publish": "exit_code != 0",
    "load_key_violations": "true",
    "load_reconciliation": "true",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("curbhouse").setLevel(logging.INFO)
    try:
        return 0 if arguments.command(build_session(), arguments) else 1
    except (JobError, AnalysisException) as error:
        logger.error("%s", error)
        return 1


def _run(spark: SparkSession, arguments: Arguments) -> bool:
    """Export, load, define the views and publish if the gate passes; by default, on new data."""
    source = (
        read_warehouse(spark, arguments.source)
        if arguments.source
        else _generate_warehouse(spark, arguments)
    )
    target = Store(spark, arguments.target)
    with (
        task_sizing_context(spark, arguments.source)
        if arguments.source
        else nullcontext()
    ):
        outcome = end_to_end.run(
            source, target, arguments.as_of, _build_suite(arguments, {})
        )
    _show(outcome.summary)
    if outcome.published:
        _register_in_catalog((target / end_to_end.WAREHOUSE).current(), arguments)
    return outcome.published


def _generate(spark: SparkSession, arguments: Arguments) -> bool:
    """Write test data as CSV, around the source's trucks and menus or around invented ones."""
    store = Store(spark, arguments.target)
    export.export_csv(_generate_warehouse(spark, arguments), store)
    return _status(spark, arguments)


def _load(spark: SparkSession, arguments: Arguments) -> bool:
    """Replace the stored tables with the source's, unless a primary or foreign key is violated."""
    snapshot = read_warehouse(spark, arguments.source)
    store = Store(spark, arguments.target)
    violations = refresh.refresh_with_key_enforcement(snapshot, store)
    if not violations.isEmpty():
        _show(violations)
        return False
    views.define_views(spark, arguments.as_of)
    _register_in_catalog(store.current(), arguments)
    _show(refresh.build_refresh_report(snapshot, store.current()))
    _show(reports.revenue_ranking(spark.table(views.REVENUE)))
    return True


def _record_history(spark: SparkSession, arguments: Arguments) -> bool:
    """Add the source's trucks, staff, customers and menus to their history, as of a day."""
    store = Store(spark, arguments.target)
    history.apply_snapshot(
        read_warehouse(spark, arguments.source), arguments.as_of, store
    )
    return _status(spark, arguments)


def _check(spark: SparkSession, arguments: Arguments) -> bool:
    """Run every quality check and list the failures. Row ranges default to one operator's."""
    suite = _build_suite(arguments, {} if arguments.any_size else OPERATOR_ROW_RANGES)
    warehouse = read_sized_warehouse(spark, arguments.source)
    report = materialize(checks.run_checks(warehouse, suite))
    if arguments.output:
        report.write.parquet(arguments.output)
    subject = [*warehouse.scope, "table_name", "check_name", "column_name"]
    failed = checks.with_failure_messages(checks.get_failed_checks(report), suite)
    for *names, message in (
        failed.select(*subject, "message").orderBy(subject).toLocalIterator()
    ):
        print(*names, "-", message)
    print(f"{failed.count()} of {report.count()} checks failed")
    return failed.isEmpty()


def _diff(spark: SparkSession, arguments: Arguments) -> bool:
    """List the keys whose rows differ between the source and another warehouse, if any do."""
    old, new = (
        read_warehouse(spark, folder) for folder in (arguments.source, arguments.other)
    )
    found = materialize(diff_snapshots(old, new))
    _write_or_show(found, arguments.output)
    return found.isEmpty()


def _publish_drops(spark: SparkSession, arguments: Arguments) -> bool:
    """Publish the delivered drops that load and pass the gate, and list those held back."""
    store = Store(spark, arguments.target)
    records = read_records(
        spark, arguments.source, skip=drops.get_published_drops(store.latest())
    )
    release = drops.publish_passing_drops(
        records, store, _build_suite(arguments, OPERATOR_ROW_RANGES)
    )
    _register_in_catalog(release, arguments)
    held_back = drops.build_publication_report(release).filter(col("exit_code") != 0)
    _show(held_back.orderBy("drop_id"))
    return held_back.isEmpty()


def _sql(spark: SparkSession, arguments: Arguments) -> bool:
    """Answer a SQL query over the seven tables and four views."""
    _write_or_show(
        adhoc_sql(spark, arguments.source, arguments.text, arguments.as_of),
        arguments.output,
    )
    return True


def _query(spark: SparkSession, arguments: Arguments) -> bool:
    """Run one of the ready-made queries and jobs by name."""
    query = get_all_queries()[arguments.name]
    accepted = inspect.signature(query).parameters
    parameters = {}
    if "as_of" in accepted:
        parameters["as_of"] = arguments.as_of
    if arguments.rows:
        if "row_ranges" not in accepted:
            raise JobError(f"{arguments.name} checks no row ranges")
        parameters["row_ranges"] = _build_suite(
            arguments, accepted["row_ranges"].default
        ).row_ranges
    parameters |= dict(_parse_parameter(query, setting) for setting in arguments.set)

    result = query(spark, arguments.source, **parameters)
    if failing := FAILURE_FILTERS.get(arguments.name):
        result = materialize(result)
    _write_or_show(result, arguments.output)
    return not failing or result.filter(failing).isEmpty()


def _status(spark: SparkSession, arguments: Arguments) -> bool:
    """List the folders of a store's published tables, and the folders that are no longer used."""
    store = Store(spark, arguments.target)
    release = store.current()
    for name in sorted(release.folders):
        print(name, *release.paths(name))
    for folder in store.unused_folders():
        print("(unused)", folder)
    return True


def _generate_warehouse(spark: SparkSession, arguments: Arguments) -> Warehouse:
    if arguments.source:
        given = read_warehouse(spark, arguments.source)
        trucks = given.trucks
        menu_items = given.menu_items
    else:
        trucks = generate_starter_trucks(spark, arguments.trucks, arguments.seed)
        menu_items = generate_starter_menus(trucks)
    volumes = Volumes(
        **{field.name: getattr(arguments, field.name) for field in fields(Volumes)}
    )
    return Generator(
        trucks, menu_items, arguments.as_of, volumes, arguments.seed
    ).warehouse()


def _register_in_catalog(release: Release, arguments: Arguments) -> None:
    if arguments.database:
        views.register_in_catalog(release, arguments.database)


def _build_suite(arguments: Arguments, default_ranges: RowRanges) -> Suite:
    return Suite({**default_ranges, **dict(arguments.rows)})


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=60)


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        _show(rows)


def _row_range(text: str) -> tuple[str, tuple[int, int | None]]:
    table, _, bounds = text.partition("=")
    if table not in TABLES_BY_NAME:
        raise argparse.ArgumentTypeError(
            f"{table} is not one of {', '.join(TABLES_BY_NAME)}"
        )
    fewest, most = bounds.split(":")
    return table, (int(fewest), int(most) if most else None)


def _parse_parameter(query: Query, setting: str) -> tuple[str, object]:
    """Read ``name=value`` in the type of that parameter's default."""
    name, _, text = setting.partition("=")
    _, _, *optional = inspect.signature(query).parameters.values()
    defaults = {parameter.name: parameter.default for parameter in optional}
    if name not in defaults:
        raise JobError(
            f"{query.__name__} has no parameter {name}; it takes {list(defaults)}"
        )
    readers = {date: date.fromisoformat, int: int, float: float, Volumes: Volumes.parse}
    try:
        return name, readers.get(type(defaults[name]), str)(text)
    except ValueError as error:
        raise JobError(f"Cannot read {setting}: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="curbhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command, *, needs_source: bool | None, needs_target: bool = False
    ) -> argparse.ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        options = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        if needs_source is not None:
            options.add_argument(
                "--source",
                required=needs_source,
                help="a folder of Parquet or CSV, or a store",
            )
        if needs_target:
            options.add_argument(
                "--target", required=True, help="the folder to publish in"
            )
        return options

    run = add(_run, needs_source=False, needs_target=True)
    generate = add(_generate, needs_source=False, needs_target=True)
    load = add(_load, needs_source=True, needs_target=True)
    record_history = add(_record_history, needs_source=True, needs_target=True)
    check = add(_check, needs_source=True)
    diff = add(_diff, needs_source=True)
    publish_drops = add(_publish_drops, needs_source=True, needs_target=True)
    sql = add(_sql, needs_source=True)
    query = add(_query, needs_source=True)
    add(_status, needs_source=None, needs_target=True)

    for options in (run, generate, load, record_history, sql, query):
        options.add_argument(
            "--as-of",
            type=date.fromisoformat,
            default=date.today(),
            help="default: today",
        )
    for options in (run, check, publish_drops, query):
        options.add_argument(
            "--rows",
            type=_row_range,
            action="append",
            default=[],
            metavar="TABLE=MIN:[MAX]",
        )
    for options in (run, generate):
        _add_generator_options(options)
    for options in (run, load, publish_drops):
        options.add_argument(
            "--database", help="also enter the tables and views in this database"
        )
    for options in (check, diff, sql, query):
        options.add_argument(
            "--output", help="write all rows to this new Parquet folder"
        )

    check.add_argument(
        "--any-size", action="store_true", help="only require a row in each table"
    )
    diff.add_argument(
        "other", help="the warehouse to compare with, given like the source"
    )
    sql.add_argument("text", help="the query; write the table `order` in backticks")
    _add_query_options(query)
    return parser


def _add_generator_options(options: argparse.ArgumentParser) -> None:
    group = options.add_argument_group("generated data")
    group.add_argument(
        "--trucks", type=int, default=4, help="trucks to invent without a source"
    )
    group.add_argument("--seed", type=int, default=DEFAULT_SEED)
    for field in fields(Volumes):
        group.add_argument(
            f"--{field.name}", type=float, default=field.default, help="per truck"
        )


def _add_query_options(options: argparse.ArgumentParser) -> None:
    queries = get_all_queries()
    options.formatter_class = argparse.RawDescriptionHelpFormatter
    options.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in queries.items()
    )
    options.add_argument(
        "name", choices=queries, metavar="NAME", help="one of those below"
    )
    options.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="PARAMETER=VALUE",
        help="such as as_of=2026-01-31, or target=FOLDER to keep what a job writes",
    )
