"""Read CSV files of any size into one row per record, the input format for parsing deliveries.

Spark's CSV reader either mishandles line breaks inside quotes or reads a whole file in one task.
This module reads files as plain lines so they can be split across tasks. Each line is classified
independently, both as the start of a record and as the continuation of a quoted field. Only the
resulting flags are compared across splits to find record boundaries.

A multiline record can be of any size, but must be well-formed as a whole. A line with an
unterminated quote becomes a single malformed record and does not consume the following lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from curbhouse.errors import InvalidSourceError
from curbhouse.frames.basics import empty_frame, union_all
from curbhouse.frames.running import with_preceding_aggregates, with_row_number
from curbhouse.functions.csv_text import (
    ends_open_record,
    leaves_field_open,
    opens_field,
)
from curbhouse.functions.records import typed_literal, look_up, named
from curbhouse.paths import SharedPath
from curbhouse.schema import CSV_RECORDS_SCHEMA, TABLES, Table
from curbhouse.scratch import materialize
from curbhouse.sources.deliveries import FILE_KEY

_SPLIT_KEY = [*FILE_KEY, "file_name", "split_start"]

# Lines that belong to multiline records are tracked in 64-bit masks, one per page of 2^6 lines.
_PAGE_KEY = [*FILE_KEY, "page"]
_PAGE_BITS = 6


def read_drop_files(
    spark: SparkSession, folder: str, skip: DataFrame | None = None
) -> DataFrame:
    """Read records from all ``<folder>/<drop_id>/<table>.csv`` files, by table name or alias.

    Folders of drops whose ``drop_id`` is in ``skip`` are not scanned.
    """
    drops = [name for name in SharedPath(spark, folder).names() if name.isdecimal()]
    if not drops:
        raise InvalidSourceError(f"{folder} holds no drops")
    if skip is not None:
        all_drops = spark.range(1).select(
            explode(typed_literal(drops, "array<string>")).alias("name")
        )
        pending_drops = all_drops.join(
            skip, col("name").try_cast("long") == skip["drop_id"], "left_anti"
        )
        drops = [row.name for row in pending_drops.collect()]
    if not drops:
        return empty_frame(spark, CSV_RECORDS_SCHEMA)

    folders = [f"{folder}/{name}" for name in drops]
    raw_lines = spark.read.text(folders, lineSep="\n", pathGlobFilter="*.csv")
    table_by_file = {
        f"{name}.csv": table.name
        for table in TABLES
        for name in (table.name, table.alias)
    }
    drop_id = regexp_extract("_metadata.file_path", "/([0-9]+)/[^/]+$", 1).try_cast(
        "long"
    )
    records = _assemble_records(
        raw_lines, drop_id, look_up("_metadata.file_name", table_by_file, "string")
    )
    return records.withColumn("line_no", col("line_no").cast("int"))


def read_table_files(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Read one table's records from a file or folder, treating each file as a separate drop."""
    raw_lines = spark.read.text(path, lineSep="\n")
    return _assemble_records(
        raw_lines, xxhash64("_metadata.file_path"), lit(table.name)
    )


def _assemble_records(
    raw_lines: DataFrame, drop_id: Column, table_name: Column
) -> DataFrame:
    """Assemble lines into records, numbered within each file in ``line_no``.

    Files with a null ``drop_id`` or ``table_name`` are skipped.
    """
    records = lines = _classify_lines(raw_lines, drop_id, table_name)
    if not lines.filter("opens").isEmpty():
        candidate_files = materialize(lines.filter("opens").select(FILE_KEY).distinct())
        candidate_lines = lines.join(candidate_files, FILE_KEY, "left_semi")
        merged = materialize(
            _merge_multiline_records(
                candidate_lines, _find_multiline_spans(candidate_lines)
            )
        )
        records = union_all(
            [lines.join(candidate_files, FILE_KEY, "left_anti"), merged]
        )
    without_trailing_cr = regexp_replace("csv_text", r"\r\z", "")
    return records.select(*FILE_KEY, "line_no", without_trailing_cr.alias("csv_text"))


def _classify_lines(
    raw_lines: DataFrame, drop_id: Column, table_name: Column
) -> DataFrame:
    """Number the lines and flag whether each ``opens``, ``stops`` or ``closes`` a quoted field.

    The lines are materialized because a second scan of the files might produce different splits.
    """
    line = col("value")
    columns = named(
        drop_id=drop_id,
        table_name=table_name,
        file_name=col("_metadata.file_name"),
        split_start=col("_metadata.file_block_start"),
        row=monotonically_increasing_id(),
        csv_text=line,
        opens=opens_field(line),
        stops=~leaves_field_open(line),
        closes=ends_open_record(line),
    )
    lines = materialize(raw_lines.select(*columns).dropna(subset=FILE_KEY))

    running_window = Window.partitionBy(*FILE_KEY).orderBy("file_name", "split_start")
    offset = F.sum(count("*")).over(running_window) - F.max("row")
    offsets = materialize(lines.groupBy(_SPLIT_KEY).agg(offset.alias("offset")))
    return lines.join(offsets, _SPLIT_KEY).withColumn(
        "line_no", col("row") + col("offset")
    )


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Find the ``first`` and ``last`` line numbers of each multiline record.

    Every ``opens`` line is also a ``stops`` line, so a multiline record runs between consecutive
    ``stops`` lines. If a line could both close one record and open the next, closing takes
    precedence, so every other span in a chain of overlapping candidates is a record.
    """
    stop_lines = lines.filter("stops").select(*FILE_KEY, "line_no", "opens", "closes")
    previous_stop = {"before": struct("line_no", "opens")}
    candidates = materialize(
        with_preceding_aggregates(
            stop_lines, FILE_KEY, ["line_no"], maxima=previous_stop
        )
        .filter(col("before.opens") & col("closes"))
        .select(*FILE_KEY, *named(first=col("before.line_no"), last=col("line_no")))
    )
    span_ends = candidates.select(*FILE_KEY, *named(first=col("last"), overlaps=True))
    flagged_spans = candidates.join(span_ends, [*FILE_KEY, "first"], "left")
    if flagged_spans.filter(col("overlaps")).isEmpty():
        return candidates

    chain_start = when(isnull("overlaps"), col("first"))
    chains = with_preceding_aggregates(
        flagged_spans, FILE_KEY, ["first"], maxima={"head": chain_start}
    )
    chains = chains.withColumn("head", coalesce(chain_start, "head"))
    return with_row_number(chains, [*FILE_KEY, "head"], ["first"], "link").filter(
        "link % 2 = 1"
    )


def _merge_multiline_records(lines: DataFrame, spans: DataFrame) -> DataFrame:
    """Concatenate the lines of each span and renumber the records, skipping continuation lines."""
    line_no = col("line_no")
    page = shiftright(line_no, _PAGE_BITS).alias("page")
    bit_index = (line_no % (1 << _PAGE_BITS)).cast("int")
    bit = call_function("shiftleft", lit(1).cast("long"), bit_index)

    span_bits = spans.withColumn("line_no", explode(sequence("first", "last"))).select(
        *FILE_KEY, page, *named(tied=bit, continuing=when(line_no > col("first"), bit))
    )
    masks = (
        union_all([lines.select(*FILE_KEY, page), span_bits])
        .groupBy(_PAGE_KEY)
        .agg(*(zeroifnull(bit_or(name)).alias(name) for name in ("tied", "continuing")))
    )
    sums = {"on_earlier_pages": bit_count("continuing")}
    pages = materialize(with_preceding_aggregates(masks, FILE_KEY, ["page"], sums=sums))

    shift = (1 << _PAGE_BITS) - 1 - bit_index
    continuation_count = bit_count(call_function("shiftleft", "continuing", shift))
    renumbered = (
        lines.select("*", page)
        .join(pages, _PAGE_KEY)
        .select(
            *FILE_KEY,
            (line_no - col("on_earlier_pages") - continuation_count).alias("line_no"),
            *named(
                line=struct("line_no", "csv_text"),
                is_tied=bit_get("tied", bit_index) == 1,
            ),
        )
    )
    text = array_join(sort_array(collect_list("line"))["csv_text"], "\n")
    multiline = (
        renumbered.filter("is_tied")
        .groupBy(*FILE_KEY, "line_no")
        .agg(text.alias("csv_text"))
    )
    single_line = renumbered.filter(~col("is_tied")).select(
        *FILE_KEY, "line_no", "line.csv_text"
    )
    return single_line.unionByName(multiline)
