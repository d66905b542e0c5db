"""Convert between the lines of `CODE_min.csv` files and typed bars."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.fields import (
    MINUTE_SUFFIX,
    all_numbers,
    any_zero,
    csv_fields,
    normalize_timestamps,
    path_from_code,
)
from candlemill.functions.times import epoch_nanos, trade_date
from candlemill.functions.validity import any_of, has_zero
from candlemill.operators.cleaning import nan_to_null
from candlemill.operators.csv_lines import (
    CsvLayout,
    parse_error_index,
    first_error_aggs,
    with_fields,
)
from candlemill.operators.fetching import resume_date
from candlemill.operators.lookups import lookup_join
from candlemill.schemas import BAR_VALUES, OHLCV
from candlemill.scratch import checkpoint, materialize

# Header for output files. Amount is optional in input files.
MINUTE_HEADER = "ts,Open,High,Low,Close,Volume,Amount"
MINUTE_LAYOUT = CsvLayout(
    MINUTE_SUFFIX, dict(zip(("ts", *BAR_VALUES), MINUTE_HEADER.split(",")))
)


class MinuteFiles(NamedTuple):
    """Parsed minute files: the raw lines, one state row per file, and the bars from valid files."""

    lines: DataFrame
    states: DataFrame
    bars: DataFrame

    @property
    def damaged(self) -> DataFrame:
        return self.states.filter(F.col("state") == "damaged")


def parse_minute_lines(
    lines: DataFrame, time_format: str | None = None, leading: DataFrame | None = None
) -> DataFrame:
    """Parse minute files into one row per line (see `with_fields`), ignoring other files.

    Data lines include the bar and `has_zero`, which is computed from the raw values, including
    any extra columns. `fault_no` is set on lines with a parse error.
    """
    ts_pos, width = F.col("ts_at"), F.col("width")
    numeric_fields = F.concat(
        F.slice("fields", 1, ts_pos - 1), F.slice("fields", ts_pos + 1, width)
    )
    raw_values = with_fields(lines, MINUTE_LAYOUT, leading).withColumns(
        {
            **{name: F.col(f"{name}_text").try_cast("double") for name in BAR_VALUES},
            "ts": normalize_timestamps(F.col("ts_text"), time_format),
            "numbers": F.array_join(numeric_fields, ","),
        }
    )
    # The slower text search is only needed for extra columns, which are untyped.
    known_col_count = sum(
        F.col(f"{name}_at").isNotNull().cast("int") for name in MINUTE_LAYOUT.titles
    )
    typed = raw_values.withColumns(
        {
            "has_zero": has_zero()
            | ((width > known_col_count) & any_zero(F.col("numbers"))),
            "volume": F.col("volume_text").try_cast("decimal(38,18)").try_cast("long"),
        }
    )
    metadata_cols = (
        "file_name",
        "code",
        "header",
        "line_no",
        "is_header",
        "is_data",
        "fits",
    )
    return typed.select(
        *metadata_cols,
        "ts",
        *BAR_VALUES,
        "has_zero",
        _minute_error_index().alias("fault_no"),
    )


def _minute_error_index() -> Column:
    def is_unparseable(name: str) -> Column:
        return F.col(name).isNull() & (F.col(f"{name}_text") != "")

    is_data = F.col("is_data")
    has_missing_column = any_of(F.col(f"{name}_at").isNull() for name in ("ts", *OHLCV))
    return parse_error_index(
        missing_column=F.col("is_header") & has_missing_column,
        field_count=is_data & ~F.col("fits"),
        unreadable_time=is_unparseable("ts"),
        unreadable_number=is_data
        & (~all_numbers(F.col("numbers")) | is_unparseable("volume")),
    )


def _last_ts_agg() -> Column:
    return F.max_by("ts", F.when(F.col("is_data"), F.col("line_no"))).alias("last_ts")


def get_file_states(parsed: DataFrame) -> DataFrame:
    """Return each file's `state`: `sound`, `empty`, or `damaged` (with `fault` and `line_no`)."""
    line_count = F.count_if(F.col("is_header") | F.col("is_data")).alias("line_count")
    files = parsed.groupBy("code", "file_name").agg(line_count, *first_error_aggs())
    state = (
        F.when(F.col("fault").isNotNull(), "damaged")
        .when(F.col("line_count") > 1, "sound")
        .otherwise("empty")
    )
    return files.select(
        "code", "file_name", state.alias("state"), "line_count", "fault", "line_no"
    )


def check_minute_files(
    lines: DataFrame, time_format: str | None = None, leading: DataFrame | None = None
) -> MinuteFiles:
    """Parse and validate minute files. One malformed line excludes all bars from its file."""
    parsed = materialize(
        parse_minute_lines(lines, time_format, leading).drop("header", "fits")
    )
    states = checkpoint(get_file_states(parsed))
    corrupt_codes = states.filter(F.col("state") == "damaged").select("code")
    bars = lookup_join(parsed.filter("is_data"), corrupt_codes, ["code"], "anti")
    return MinuteFiles(
        lines, states, bars.select("code", "line_no", "ts", *BAR_VALUES, "has_zero")
    )


def quarantine_symbols(files: MinuteFiles) -> DataFrame:
    """Return all raw lines of the corrupt files."""
    return lookup_join(
        files.lines, files.damaged.select("file_name"), ["file_name"], "semi"
    )


def file_resume_points(parsed: DataFrame) -> DataFrame:
    """Return each file's resume point, with `would_refetch` flagging overlap with stored dates.

    The resume point is the last line's timestamp, so a late or truncated last line moves it back.
    """
    latest_ts = F.max(F.when(F.col("fits"), F.col("ts"))).alias("latest_ts")
    file_watermarks = parsed.groupBy("code").agg(_last_ts_agg(), latest_ts)
    overlaps = trade_date("latest_ts") >= F.col("start_date")
    resume_points = file_watermarks.withColumn("start_date", resume_date())
    return resume_points.withColumn("would_refetch", overlaps.eqNullSafe(True))


def get_append_points(parsed: DataFrame) -> DataFrame:
    """Return each file's append metadata: `header, last_line_no, last_ts, set_aside`.

    A file is flagged `set_aside`, and has no resume point, if it is corrupt or its last bar has a
    null timestamp.
    """
    files = parsed.groupBy("code", "header").agg(
        F.max("line_no").alias("last_line_no"),
        _last_ts_agg(),
        F.bool_or("is_data").alias("has_bars"),
        (F.count("fault_no") > 0).alias("is_damaged"),
    )
    needs_quarantine = F.col("is_damaged") | (
        F.col("has_bars") & F.col("last_ts").isNull()
    )
    resume_ts = F.when(~needs_quarantine, F.col("last_ts")).alias("last_ts")
    return files.select(
        "code", "header", "last_line_no", resume_ts, needs_quarantine.alias("set_aside")
    )


def has_unknown_columns(header: Column) -> Column:
    """Return whether the header contains a column that the feed does not provide."""
    return (
        F.size(F.array_except(F.split(header, ","), F.lit(MINUTE_HEADER.split(","))))
        > 0
    )


def format_bar_lines(bars: DataFrame, header: Column | None = None) -> DataFrame:
    """Format bars as CSV lines for `header` (default `MINUTE_HEADER`), with sort keys `ts, seq`."""
    formatted = nan_to_null(bars).withColumn(
        "fields", csv_fields(epoch_nanos(), *BAR_VALUES)
    )
    fields = F.col("fields")
    if header is not None:
        fields_by_name = F.map_from_arrays(F.lit(MINUTE_HEADER.split(",")), fields)
        reordered = F.transform(F.split(header, ","), lambda name: fields_by_name[name])
        fields = F.when(header != MINUTE_HEADER, reordered).otherwise(fields)
    return formatted.select(
        path_from_code(), F.array_join(fields, ",", "").alias("line_text"), "ts", "seq"
    )


def with_header_lines(lines: DataFrame, codes: DataFrame) -> DataFrame:
    """Add a `MINUTE_HEADER` line for each of the distinct `codes`; its null `ts` sorts first."""
    headers = codes.select(path_from_code(), F.lit(MINUTE_HEADER).alias("line_text"))
    return lines.unionByName(headers, allowMissingColumns=True)
