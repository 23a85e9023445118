"""Strict parsers for raw text, as column expressions.

Spark's built-in CSV and JSON readers are too permissive for a load that must account for every line: they
accept unclosed quotes, parse ``1d`` as a number and ignore trailing content after a JSON object.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from tillroll.functions.dates import from_epoch_millis
from tillroll.functions.text import anchor_pattern
from tillroll.schemas import DATE, DOUBLE, LONG, TEXT

# Possessive quantifiers match a field of any length without backtracking or recursion.
_CSV_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_INTEGER = r"[+-]?[0-9]++"
_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
# Randomised so that input data cannot collide with or spoof this JSON key.
_SENTINEL_KEY = f"_{secrets.token_hex(8)}"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def split_lines(body: Column | str) -> Column:
    """Split text into lines on LF or CRLF."""
    return split(replace(body, lit("\r\n"), lit("\n")), "\n")


def first_line(body: Column | str) -> Column:
    """Return the first line, as defined by ``split_lines``, without any byte order mark."""
    return regexp_replace(
        substring_index(substring_index(body, "\r\n", 1), "\n", 1), r"\A\uFEFF", ""
    )


def split_csv_fields(line: Column) -> Column:
    """Split a CSV line into fields, keeping their quotes. Return null if a quote is unclosed or misplaced."""
    has_valid_quoting = line.rlike(
        anchor_pattern(f"(?:{_CSV_FIELD})(?:,(?:{_CSV_FIELD}))*+")
    )
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({_CSV_FIELD}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        has_valid_quoting, quoted_fields
    )


def unquote_csv_field(field: Column) -> Column:
    """Unquote and unescape a CSV field. Empty fields, quoted or not, become null."""
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(
        ~field.isin("", '""'), when(field.startswith('"'), unquoted).otherwise(field)
    )


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse JSON text with ``schema`` into a struct for ``get_json_fields`` and ``is_json_object``.

    The text is wrapped in an array with a sentinel as the second element. If the text has trailing content
    or closes the array itself, the sentinel will be missing from that position.
    """
    array_type = ArrayType(StructType(list(schema)).add(_SENTINEL_KEY, LONG))
    wrapped = concat(
        lit(f'{{"{_SENTINEL_KEY}":['), text, lit(f',{{"{_SENTINEL_KEY}":1}}]}}')
    )
    return from_json(
        wrapped,
        StructType().add(_SENTINEL_KEY, array_type).add("error", TEXT),
        _STRICT_JSON,
    )


def get_json_fields(parsed: Column) -> Column:
    return get(parsed[_SENTINEL_KEY], 0)


def is_json_object(parsed: Column) -> Column:
    """Return whether the text was exactly one JSON object with no field type mismatches. Never null."""
    is_well_formed = (
        parsed["error"].isNull()
        & get(parsed[_SENTINEL_KEY], 1)[_SENTINEL_KEY].isNotNull()
    )
    return coalesce(is_well_formed & get_json_fields(parsed).isNotNull(), lit(False))


def to_integer(text: Column) -> Column:
    """Parse optionally signed digits as a 64-bit integer. Return null if invalid or out of range."""
    return when(text.rlike(anchor_pattern(_INTEGER)), text.try_cast("long"))


def to_number(text: Column) -> Column:
    """Parse a finite number with optional sign, decimal point and exponent. Return null if invalid."""
    number = text.try_cast("double")
    return when(
        text.rlike(anchor_pattern(_NUMBER)) & (F.abs(number) < float("inf")), number
    )


def to_date(text: Column) -> Column:
    """Parse YYYY-MM-DD or epoch milliseconds (UTC) as a date. Return null if invalid."""
    iso_date = when(text.rlike(anchor_pattern(_ISO_DATE)), text.try_cast("date"))
    return coalesce(from_epoch_millis(to_integer(text)), iso_date)


def try_cast_text(text: Column, data_type: DataType) -> Column:
    """Parse text as ``data_type``. Return null if invalid."""
    parsers = {TEXT: lambda x: x, LONG: to_integer, DOUBLE: to_number, DATE: to_date}
    return parsers[data_type](text)
