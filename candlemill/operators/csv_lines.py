"""Parse the numbered lines of per-symbol CSV files using each file's own header.

Spark's CSV reader binds columns by position, but column order varies between these files.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.fields import code_from_path, trim_line
from candlemill.operators.lookups import lookup_join

# Errors that mark a file as corrupt. If a line has several, the first one listed is reported.
PARSE_ERRORS = ("missing_column", "field_count", "unreadable_time", "unreadable_number")


class CsvLayout(NamedTuple):
    """A CSV file format: its file name suffix and the header name of each known column."""

    suffix: str
    titles: Mapping[str, str]


def parse_file_headers(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return each file's code and its header's text, line number, width and column positions.

    A header without `ts` is always invalid, so only lines containing that substring keep their
    text. All other lines are aggregated into one row per file before the shuffle.
    """
    line_no = F.when(F.col("text").isNotNull(), F.col("line_no"))
    header_candidate = F.when(F.col("text").contains("ts"), F.col("text")).alias("text")
    first_lines = (
        _trim_lines(lines)
        .groupBy("file_name", header_candidate)
        .agg(F.min(line_no).alias("line_no"))
        .groupBy("file_name")
        .agg(
            F.min("line_no").alias("header_no"),
            F.min_by("text", "line_no").alias("header"),
        )
    )
    header_names = F.split("header", ",")
    positions = [
        F.nullif(F.array_position(header_names, header_name), F.lit(0))
        .cast("int")
        .alias(f"{name}_at")
        for name, header_name in layout.titles.items()
    ]
    code = code_from_path(F.col("file_name"), layout.suffix).alias("code")
    headers = first_lines.select(
        "*", code, F.array_size(header_names).alias("width"), *positions
    )
    return headers.dropna(subset="code")


def with_fields(
    lines: DataFrame, layout: CsvLayout, leading: DataFrame | None = None
) -> DataFrame:
    """Split lines of files matching `layout` into `fields` and a raw `NAME_text` per column.

    `is_header` and `is_data` are both false on a blank line. `fits` marks data lines that match the
    header's field count. Headers are searched for in `leading`, which defaults to all lines.
    """
    headers = parse_file_headers(lines if leading is None else leading, layout)
    split_lines = lookup_join(_trim_lines(lines), headers, ["file_name"]).withColumns(
        {
            "fields": F.split("text", ","),
            "is_header": F.col("line_no").eqNullSafe(F.col("header_no")),
            "is_data": F.col("text").isNotNull()
            & (F.col("line_no") > F.col("header_no")),
        }
    )
    is_data = F.col("is_data")
    text_cols = {
        f"{name}_text": F.when(is_data, F.try_element_at("fields", F.col(f"{name}_at")))
        for name in layout.titles
    }
    return split_lines.withColumns(
        {**text_cols, "fits": is_data & (F.size("fields") == F.col("width"))}
    )


def parse_error_index(**conditions: Column) -> Column:
    """Return the index in `PARSE_ERRORS` of the first error whose condition is true, or null."""
    return F.coalesce(
        *(F.when(conditions[error], index) for index, error in enumerate(PARSE_ERRORS))
    )


def first_error_aggs() -> list[Column]:
    """Return aggregates for the `fault` and `line_no` of a file's first error, null if none."""
    error_line_no = F.when(F.col("fault_no").isNotNull(), F.col("line_no"))
    first_error = F.get(F.lit(list(PARSE_ERRORS)), F.min_by("fault_no", error_line_no))
    return [first_error.alias("fault"), F.min(error_line_no).alias("line_no")]


def _trim_lines(lines: DataFrame) -> DataFrame:
    """The lines with `text`: trimmed, null if blank, and without a file's byte-order mark."""
    without_bom = F.ltrim("line_text", F.lit("\N{BYTE ORDER MARK}"))
    text = trim_line(
        F.when(F.col("line_no") == 1, without_bom).otherwise(F.col("line_text"))
    )
    return lines.withColumn("text", F.nullif(text, F.lit("")))
