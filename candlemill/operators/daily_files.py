"""Format and parse `CODE_day.csv` files, and reconcile them with recomputed daily bars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.fields import (
    DAILY_SUFFIX,
    all_numbers,
    code_from_path,
    csv_fields,
    path_from_code,
)
from candlemill.operators.csv_lines import (
    CsvLayout,
    parse_error_index,
    first_error_aggs,
    with_fields,
)
from candlemill.schemas import AVERAGES, DAY_KEY, OHLCV

DAILY_HEADER = (
    "ts,Open,High,Low,Close,Volume,SMA5,SMA10,SMA20,SMA60,EMA5,EMA10,EMA20,EMA60"
)
# Tools round half a cent differently, so an average may be off by this much.
AVERAGE_TOLERANCE = 0.01

_VALUES = (*OHLCV, *AVERAGES)
_LAYOUT = CsvLayout(DAILY_SUFFIX, dict(zip(("ts", *_VALUES), DAILY_HEADER.split(","))))


def format_daily_files(daily_bars: DataFrame) -> DataFrame:
    """Return `file_name, text` for each code's daily file, which has at most 366 lines a year."""
    line = F.concat(
        F.array_join(csv_fields("trade_date", *_VALUES), ",", ""), F.lit("\n")
    )
    lines = F.sort_array(F.collect_list(F.struct("trade_date", line.alias("line"))))[
        "line"
    ]
    text = F.concat_ws("", F.lit(f"{DAILY_HEADER}\n"), lines).alias("text")
    return (
        daily_bars.groupBy("code")
        .agg(text)
        .select(path_from_code(DAILY_SUFFIX), "text")
    )


def parse_daily_lines(lines: DataFrame) -> DataFrame:
    """Parse daily file lines into bars, assuming every file uses `DAILY_HEADER`."""
    dtypes = {"trade_date": "date", "volume": "long"}
    split_lines = lines.filter(F.col("line_no") > 1).withColumn(
        "fields", F.split("line_text", ",")
    )
    values = [
        F.nullif(F.get("fields", index), F.lit(""))
        .cast(dtypes.get(name, "double"))
        .alias(name)
        for index, name in enumerate(("trade_date", *_VALUES))
    ]
    return split_lines.select(
        code_from_path(F.col("file_name"), DAILY_SUFFIX).alias("code"), *values
    )


def parse_external_daily_lines(
    lines: DataFrame, leading: DataFrame | None = None
) -> DataFrame:
    """Parse daily file lines with any column layout, setting `fault_no` on malformed lines."""
    parsed_date = F.when(
        F.col("ts_text").rlike(r"^\d{4}-\d\d-\d\d\z"), F.col("ts_text").try_cast("date")
    )
    numeric_text = F.concat_ws(",", *(f"{name}_text" for name in _VALUES))
    is_data = F.col("is_data")
    error_index = parse_error_index(
        missing_column=F.col("is_header") & F.col("ts_at").isNull(),
        field_count=is_data & ~F.col("fits"),
        unreadable_time=is_data & parsed_date.isNull(),
        unreadable_number=~all_numbers(numeric_text),
    )
    values = [F.col(f"{name}_text").try_cast("double").alias(name) for name in _VALUES]
    return with_fields(lines, _LAYOUT, leading).select(
        "file_name",
        "code",
        "line_no",
        parsed_date.alias("trade_date"),
        *values,
        error_index.alias("fault_no"),
    )


def find_unreadable_files(parsed: DataFrame) -> DataFrame:
    """Return `code, file_name, fault, line_no` for each daily file with a parse error."""
    return (
        parsed.dropna(subset="fault_no")
        .groupBy("code", "file_name")
        .agg(*first_error_aggs())
    )


def reconcile_daily_bars(parsed: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Compare the bars parsed from daily files with the `recomputed` bars.

    `status` is the first match among `missing` (recomputed only), `extra` (file only), `repeated`
    (duplicate dates; the last line is used), `different` and `equal`. `differing` lists the
    mismatched columns. A code whose file cannot be parsed gets one row with status `unreadable`.
    """
    file_bars = (
        parsed.dropna(subset="trade_date")
        .groupBy(*DAY_KEY)
        .agg(
            F.count("*").alias("lines"),
            *(F.max_by(n, "line_no").alias(n) for n in _VALUES),
        )
    )
    joined = file_bars.join(
        recomputed.select(*DAY_KEY, F.struct(*_VALUES).alias("fresh")), DAY_KEY, "full"
    )

    def header_name_if_different(name: str) -> Column:
        actual = F.col(name)
        expected = F.col(f"fresh.{name}")
        exceeds_tolerance = F.round(F.abs(actual - expected), 6) > (
            AVERAGE_TOLERANCE if name in AVERAGES else 0
        )
        return F.when(
            (actual.isNull() != expected.isNull()) | exceeds_tolerance,
            _LAYOUT.titles[name],
        )

    is_matched = F.col("lines").isNotNull() & F.col("fresh").isNotNull()
    differing = F.when(
        is_matched, F.concat_ws(",", *map(header_name_if_different, _VALUES))
    )
    status = (
        F.when(F.col("lines").isNull(), "missing")
        .when(F.col("fresh").isNull(), "extra")
        .when(F.col("lines") > 1, "repeated")
        .when(F.col("differing") != "", "different")
        .otherwise("equal")
    )
    comparison = joined.withColumn("differing", differing).select(
        *DAY_KEY,
        status.alias("status"),
        F.nullif("differing", F.lit("")).alias("differing"),
        F.col("close").alias("file_close"),
        F.col("fresh.close").alias("fresh_close"),
    )
    unreadable = find_unreadable_files(parsed).select(
        "code", F.lit("unreadable").alias("status")
    )
    return comparison.join(unreadable, "code", "anti").unionByName(
        unreadable, allowMissingColumns=True
    )
