"""Strict parsing of CSV records and field values.

Spark's ``from_csv`` and casts are permissive: they repair malformed quoting, trim numbers and
accept ``2025`` as a date. Loads must detect such input, so syntax is validated before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract_all, replace, split, when

from curbhouse.functions.dates import is_time_of_day
from curbhouse.schema import FieldKind

# Possessive quantifiers never backtrack, so matching takes linear time and constant stack depth.
_INSIDE_QUOTES = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?>"{_INSIDE_QUOTES}"|[^",\r\n]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_CONTENT = rf'"?+((?<="){_INSIDE_QUOTES}|[^,]*+)"?+,'

# Patterns for the first, middle and last lines of a well-formed multiline record.
_UNCLOSED_RECORD = rf'(?:{_FIELD},)*+"{_INSIDE_QUOTES}'
_FIRST_LINE = rf"\A{_UNCLOSED_RECORD}\z"
_MIDDLE_LINE = rf'\A{_INSIDE_QUOTES}(?:",{_UNCLOSED_RECORD})?\z'
_LAST_LINE = rf'\A{_INSIDE_QUOTES}"(?:,{_FIELD})*+\r?\z'

# Formats a value must match before casting: ASCII digits, with no leading or trailing characters.
_INTEGER = r"\A-?[0-9]++\z"
_PATTERNS_BY_KIND = {
    FieldKind.ID: _INTEGER,
    FieldKind.INTEGER: _INTEGER,
    FieldKind.PRICE: r"\A-?[0-9]{1,4}(?:\.[0-9]{1,2})?\z",
    FieldKind.DATE: r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def is_well_formed(record: Column) -> Column:
    """Check that every field in a record follows the CSV quoting rules.

    A field must either contain no commas, quotes or line breaks, or be fully quoted with embedded
    quotes escaped by doubling.
    """
    return _is_plain(record) | record.rlike(_RECORD)


def has_line_break(text: Column) -> Column:
    return text.contains("\n") | text.contains("\r")


def opens_field(line: Column) -> Column:
    """Check whether a line is a valid start of a record and ends inside a quoted field."""
    return line.contains('"') & line.rlike(_FIRST_LINE)


def leaves_field_open(line: Column) -> Column:
    """Check whether a line that starts inside a quoted field is well-formed and ends inside one."""
    return ~line.contains('"') | line.rlike(_MIDDLE_LINE)


def ends_open_record(line: Column) -> Column:
    """Check whether a line that starts inside a quoted field completes a well-formed record."""
    return line.contains('"') & line.rlike(_LAST_LINE)


def split_record(record: Column) -> Column:
    """Split a record into fields and strip enclosing quotes. Return null if it is malformed."""
    fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_CONTENT))
    return when(_is_plain(record), split(record, ",")).when(
        record.rlike(_RECORD), fields
    )


def field_value(field: Column) -> Column:
    """Unescape doubled quotes in a field from :func:`split_record`. Return null if it is empty."""
    return when(field != "", replace(field, lit('""'), lit('"')))


def parse_value(text: Column, kind: FieldKind) -> Column:
    """Cast ``text`` to the type of ``kind``, or null if invalid. Text and times are unchanged."""
    if kind not in _PATTERNS_BY_KIND:
        return text
    return when(text.rlike(_PATTERNS_BY_KIND[kind]), text.try_cast(kind.data_type))


def is_unparseable(text: Column, kind: FieldKind) -> Column:
    """Check whether ``text`` is non-null and cannot be parsed as ``kind``."""
    is_valid = (
        is_time_of_day(text)
        if kind is FieldKind.TIME
        else parse_value(text, kind).isNotNull()
    )
    return text.isNotNull() & ~is_valid


def _is_plain(record: Column) -> Column:
    """Check that a record has no quotes or line breaks, so most records can skip the regex."""
    return ~(record.contains('"') | has_line_break(record))
