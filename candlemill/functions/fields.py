"""Parse the file names and text fields of per-symbol CSV files."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlemill.functions.times import from_epoch_micros

# File names consist of the symbol code and one of these suffixes.
MINUTE_SUFFIX = "_min.csv"
DAILY_SUFFIX = "_day.csv"

# Spark's casts also accept `inf`, `1d` and partial dates, so fields are validated before casting.
# Possessive quantifiers keep matching linear-time on long malformed lines.
_EXPONENT = r"(?:[eE][+-]?+\d{1,3}+)?+"
_NUMBER = rf"[+-]?+(?:\d++\.?+\d*+|\.\d++){_EXPONENT}"
_ZERO = rf"[+-]?+(?:0++\.?+0*+|\.0++){_EXPONENT}"
_DATE_TIME = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"

_WHITE_SPACE = " \t\n\v\f\r"


def path_from_code(suffix: str = MINUTE_SUFFIX) -> Column:
    """Build `file_name` from the `code` column, percent-encoding slashes."""
    percent_escaped = F.regexp_replace("code", "%(?=2[F5])", "%25")
    escaped = F.replace(percent_escaped, F.lit("/"), F.lit("%2F"))
    return F.concat(escaped, F.lit(suffix)).alias("file_name")


def code_from_path(file_name: Column, suffix: str = MINUTE_SUFFIX) -> Column:
    """Extract the symbol code from a file name, or return null if the name does not match."""
    escaped = F.regexp_extract(file_name, rf"^([^/]+){re.escape(suffix)}\z", 1)
    code = F.regexp_replace(
        F.replace(escaped, F.lit("%2F"), F.lit("/")), "%25(?=2[F5])", "%"
    )
    return F.nullif(code, F.lit(""))


def trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_WHITE_SPACE))


def normalize_timestamps(text: Column, time_format: str | None = None) -> Column:
    """Parse numbers as epoch nanoseconds and other text as datetimes; return null if invalid.

    Float notation is parsed exactly. Text must match `yyyy-MM-dd HH:mm:ss` unless `time_format`
    specifies another Spark datetime pattern.
    """
    if time_format:
        utc_ts = F.try_to_timestamp(
            F.concat(text, F.lit(" Z")), F.lit(f"{time_format} X")
        )
        parsed_ts = from_epoch_micros(F.unix_micros(utc_ts))
    else:
        parsed_ts = F.when(
            text.rlike(rf"^{_DATE_TIME}\z"), text.try_cast("timestamp_ntz")
        )
    nanos = F.when(text.rlike(r"^\d++\z"), text.try_cast("long")).when(
        text.rlike(rf"^{_NUMBER}\z"),
        F.floor(text.try_cast("decimal(38,9)"), -3).try_cast("long"),
    )
    return F.coalesce(
        from_epoch_micros(F.call_function("div", nanos, F.lit(1000))), parsed_ts
    )


def all_numbers(fields: Column) -> Column:
    """Check whether each of the comma-separated `fields` is empty or a decimal number."""
    return fields.rlike(rf"^(?:{_NUMBER})?+(?:,(?:{_NUMBER})?+)*+\z")


def any_zero(fields: Column) -> Column:
    """Check whether any of the comma-separated `fields` is numerically zero."""
    return fields.rlike(rf"(?:^|,){_ZERO}(?:,|\z)")


def csv_fields(*cols: Column | str) -> Column:
    """Cast columns to an array of strings. The values must not require CSV quoting."""
    return F.array(
        *((F.col(col) if isinstance(col, str) else col).cast("string") for col in cols)
    )
