"""Parse the contents of delivered files into typed records.

Each reader takes a DataFrame with a ``body`` column and returns its other columns, the record's columns, a
``reason`` that is null for valid records, and the ``raw_line`` of rejected ones. A malformed line never
fails the rest of its file. Files are parsed by the task that reads them. Only very large files have their
lines or cells shuffled, to distribute the work across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    coalesce,
    col,
    concat,
    create_map,
    explode_outer,
    format_string,
    get,
    inline,
    lit,
    map_zip_with,
    min_by,
    octet_length,
    posexplode,
    posexplode_outer,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import MapType, StructField, StructType

from tillroll.functions import parsing
from tillroll.functions.dates import (
    FULL_DATE_RANGE_MS,
    from_epoch_millis,
    to_epoch_millis,
)
from tillroll.operators.frames import union_by_name
from tillroll.operators.sizes import is_estimated_small
from tillroll.schemas import DATE, LONG, TEXT

LONG_FILE_BYTES = 8 * 2**20


class LineFormat(NamedTuple):
    """A line-based file format. ``parse`` adds a named struct column with the parsed record and reject ``reason``."""

    parse: Callable[[DataFrame, Column, StructType, str], DataFrame]
    header_lines: int


def _parse_csv(
    lines: DataFrame, line: Column, record: StructType, name: str
) -> DataFrame:
    fields = col("_fields")
    fields_df = lines.withColumn("_fields", parsing.split_csv_fields(line)).withColumns(
        {
            f"_{field}": parsing.unquote_csv_field(get(fields, index))
            for index, field in enumerate(record.names)
        }
    )
    parse_error = when(fields.isNull(), "a quote is open or misplaced").when(
        size(fields) != len(record),
        format_string(f"%d fields instead of {len(record)}", size(fields)),
    )
    return _with_reject_reason(
        fields_df,
        {f.name: parsing.try_cast_text(col(f"_{f.name}"), f.dataType) for f in record},
        parse_error,
        name,
    )


def _parse_json(
    lines: DataFrame, line: Column, record: StructType, name: str
) -> DataFrame:
    # Dates arrive in two formats, so read them as strings first.
    json_schema = StructType(
        [
            StructField(f.name, TEXT if f.dataType == DATE else f.dataType)
            for f in record
        ]
    )
    parsed = col("_parsed")
    fields_df = lines.withColumn(
        "_parsed", parsing.parse_json_object(line, json_schema)
    ).withColumns(
        {
            f"_{field_name}": parsing.get_json_fields(parsed)[field_name]
            for field_name in json_schema.names
        }
    )
    values = {field_name: col(f"_{field_name}") for field_name in json_schema.names}
    values |= {
        field.name: parsing.to_date(values[field.name])
        for field in record
        if field.dataType == DATE
    }
    parse_error = when(
        ~parsing.is_json_object(parsed),
        "not one JSON object with members of the declared types",
    )
    return _with_reject_reason(fields_df, values, parse_error, name)


CSV_LINES = LineFormat(_parse_csv, header_lines=1)
JSON_LINES = LineFormat(_parse_json, header_lines=0)


def read_csv(
    files: DataFrame, record: StructType, header_lines: int = CSV_LINES.header_lines
) -> DataFrame:
    """Parse CSV lines, mapping fields to the schema by position. Header lines are skipped without validation."""
    return read_lines(
        files, lit("csv"), {"csv": (LineFormat(_parse_csv, header_lines), record)}
    )


def read_json_lines(files: DataFrame, record: StructType) -> DataFrame:
    """Parse one JSON object per line. Missing fields are null, and unknown fields are ignored."""
    return read_lines(files, lit("json"), {"json": (JSON_LINES, record)})


def read_lines(
    files: DataFrame, kind: Column, layouts: Mapping[str, tuple[LineFormat, StructType]]
) -> DataFrame:
    """Parse several kinds of files in one pass, using ``kind`` to select each file's format and schema.

    The result has the columns of all schemas. Columns that don't apply to a row's kind are null.
    """
    header_count = coalesce(
        *(when(kind == name, fmt.header_lines) for name, (fmt, _) in layouts.items())
    )
    parsed_df = explode_lines(files, header_count)
    exprs_by_field = {}
    for name, (fmt, schema) in layouts.items():
        parsed_df = fmt.parse(
            parsed_df, when(kind == name, col("raw_line")), schema, f"_as_{name}"
        )
        for field in (*schema.names, "reason"):
            exprs_by_field.setdefault(field, []).append(
                when(kind == name, col(f"_as_{name}")[field])
            )
    reason = coalesce(*exprs_by_field.pop("reason")).alias("reason")
    columns = (coalesce(*exprs).alias(field) for field, exprs in exprs_by_field.items())
    records_df = parsed_df.select(
        *_passthrough_columns(files), *columns, reason, "raw_line"
    )
    return records_df.withColumn(
        "raw_line", when(col("reason").isNotNull(), col("raw_line"))
    )


def read_json_columns(files: DataFrame, record: StructType) -> DataFrame:
    """Parse column-oriented JSON: one object per file, mapping each column to integer cells keyed by ``row_label``.

    A malformed document is rejected as a whole. Dates are epoch milliseconds. An out-of-range date becomes null
    in its record and is also emitted as a rejected line.
    """
    json_schema = StructType(
        [StructField(name, MapType(TEXT, LONG)) for name in record.names]
    )
    parsed = col("_parsed")
    is_valid = parsing.is_json_object(parsed)

    def parse_documents(files_df: DataFrame) -> DataFrame:
        return files_df.withColumn(
            "_parsed", parsing.parse_json_object(col("body"), json_schema)
        ).select(
            *_passthrough_columns(files),
            xxhash64("body").alias("_file"),
            when(~is_valid, col("body")).alias("_malformed"),
            when(
                is_valid,
                array(
                    *(parsing.get_json_fields(parsed)[name] for name in record.names)
                ),
            ).alias("_columns"),
        )

    rows_df = _split_by_file_size(
        files,
        lambda small_files_df: _zip_in_place(
            parse_documents(small_files_df), len(record)
        ),
        lambda large_files_df: _zip_by_shuffle(
            parse_documents(large_files_df), len(record)
        ),
    )
    cells = {field.name: col("_cells")[index] for index, field in enumerate(record)}
    dates = {
        f.name: from_epoch_millis(cells[f.name], FULL_DATE_RANGE_MS)
        for f in record
        if f.dataType == DATE
    }

    def build_outcome(
        condition: Column, reason: str | None, raw_line: Column
    ) -> Column:
        return when(
            condition,
            struct(lit(reason), raw_line).cast(
                "struct<reason: string, raw_line: string>"
            ),
        )

    outcomes = array(
        build_outcome(col("row_label").isNotNull(), None, lit(None)),
        build_outcome(
            col("_malformed").isNotNull(),
            "not one JSON object of integer columns",
            col("_malformed"),
        ),
        *(
            build_outcome(
                cells[name].isNotNull() & date_col.isNull(),
                f"{name} lies beyond all dates",
                cells[name],
            )
            for name, date_col in dates.items()
        ),
    )
    values = (value.alias(name) for name, value in (cells | dates).items())
    return rows_df.select(
        *_passthrough_columns(files),
        "row_label",
        *values,
        inline(array_compact(outcomes)),
    )


def json_line(record: StructType) -> Column:
    """Serialize a record as a line for ``read_json_lines``, with explicit nulls and dates as epoch milliseconds."""
    fields = [
        to_epoch_millis(f.name).alias(f.name) if f.dataType == DATE else col(f.name)
        for f in record
    ]
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def explode_lines(files: DataFrame, skip: Column | int) -> DataFrame:
    """Explode each ``body`` into one ``raw_line`` row per line, dropping empty lines and the first ``skip`` lines."""

    def explode_body(files_df: DataFrame) -> DataFrame:
        lines = posexplode(parsing.split_lines("body")).alias("_place", "raw_line")
        lines_df = files_df.select(*_passthrough_columns(files), lines)
        return lines_df.where((col("_place") >= skip) & (col("raw_line") != ""))

    return _split_by_file_size(
        files, explode_body, lambda df: explode_body(df).repartition("_place")
    ).drop("_place")


def _split_by_file_size(
    files: DataFrame,
    process_small: Callable[[DataFrame], DataFrame],
    process_large: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Process small files without a shuffle, and route large ones to ``process_large`` to spread them across tasks."""
    if is_estimated_small(files):
        return process_small(files)
    is_large = octet_length("body") > LONG_FILE_BYTES
    return union_by_name(
        process_small(files.where(~is_large)), process_large(files.where(is_large))
    )


def _with_reject_reason(
    df: DataFrame, values: Mapping[str, Column], parse_error: Column, name: str
) -> DataFrame:
    """Add a struct of typed fields, with a reject ``reason`` for malformed lines and failed casts of ``_<field>``."""
    typed_df = df.withColumns(
        {f"_typed_{field}": value for field, value in values.items()}
    )
    cast_errors = [
        when(
            col(f"_{field}").isNotNull() & col(f"_typed_{field}").isNull(),
            f"{field} is not a valid {typed_df.schema[f'_typed_{field}'].dataType.simpleString()}",
        )
        for field in values
    ]
    fields = (col(f"_typed_{field}").alias(field) for field in values)
    return typed_df.withColumn(
        name, struct(*fields, coalesce(parse_error, *cast_errors).alias("reason"))
    )


def _zip_in_place(documents: DataFrame, width: int) -> DataFrame:
    """Return one row per ``row_label`` with its ``_cells``. A document with no labels yields one row of nulls."""
    cells_by_label = _cells_by_label([col("_columns")[index] for index in range(width)])
    return documents.select(
        "*", explode_outer(cells_by_label).alias("row_label", "_cells")
    ).drop("_columns")


def _zip_by_shuffle(documents: DataFrame, width: int) -> DataFrame:
    """Like ``_zip_in_place``, but group cells with a shuffle. If a column repeats a label, keep the first cell."""
    columns_df = documents.select(
        "*", posexplode_outer("_columns").alias("_column", "_labelled")
    )
    cells_df = columns_df.select(
        "*", posexplode_outer("_labelled").alias("_place", "row_label", "_cell")
    )
    first_cells = (
        min_by("_cell", when(col("_column") == index, col("_place")))
        for index in range(width)
    )
    return cells_df.groupBy(*documents.drop("_columns").columns, "row_label").agg(
        array(*first_cells).alias("_cells")
    )


def _cells_by_label(columns: list[Column]) -> Column:
    """Zip per-column label-to-cell maps into one map of label to cell array. Per-label lookups would be quadratic."""
    empty_map = create_map().cast(MapType(TEXT, LONG))

    def add_column(acc: Column, indexed_column: tuple[int, Column]) -> Column:
        index, column = indexed_column
        padding = array_repeat(lit(None).cast(LONG), index)
        return map_zip_with(
            acc,
            coalesce(column, empty_map),
            lambda _, cells, cell: concat(coalesce(cells, padding), array(cell)),
        )

    return reduce(
        add_column, enumerate(columns), create_map().cast("map<string, array<long>>")
    )


def _passthrough_columns(files: DataFrame) -> list[str]:
    return [name for name in files.columns if name != "body"]
