"""Queries that convert, import, repair and write folders of per-symbol CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.fields import MINUTE_SUFFIX, path_from_code
from candlemill.functions.times import epoch_nanos
from candlemill.operators import minute_files
from candlemill.operators.daily_files import DAILY_HEADER
from candlemill.operators.lookups import lookup_join
from candlemill.operators.minute_files import MINUTE_HEADER
from candlemill.operators.ordering import with_row_number
from candlemill.plans import file_downloads, files, folder_backup
from candlemill.plans.daily import compute_daily_bars
from candlemill.queries import get_run_time
from candlemill.queries import shared_sql as sql
from candlemill.schemas import BAR_VALUES
from candlemill.scratch import materialize, scratch_path
from candlemill.sources import text_files
from candlemill.sources.folders import Folder
from candlemill.sources.inputs import Inputs
from candlemill.sources.warehouse import Warehouse

_NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def _fields_sql(table: str, kind: str) -> str:
    """Build the `lines`, `headers` and `fields` CTEs for the `min` or `day` files in `table`."""
    return rf"""lines AS (
    SELECT file_name[:-9] AS code, line_no, regexp_replace(
        if(line_no = 1, ltrim(line_text, chr(65279)), line_text), '^\s+|\s+$', '', 'g') AS text
    FROM {table} WHERE regexp_full_match(file_name, '[^/]+_{kind}\.csv')),
headers AS (
    SELECT code, min(line_no) AS header_no, string_split(arg_min(text, line_no), ',') AS names
    FROM lines WHERE text <> '' GROUP BY code),
fields AS (
    SELECT code, line_no, names, string_split(text, ',') AS f, len(f) = len(names) AS fits,
        nullif(f[list_position(names, 'ts')], '') AS time_text,
        list_filter(f, lambda x, i: i <> list_position(names, 'ts') AND x <> '') AS numbers
    FROM lines JOIN headers USING (code) WHERE text <> '' AND line_no > header_no)"""


def _parsed_files_sql(table: str) -> str:
    """Build the CTEs that parse the minute files in `table` into `states` and `file_bars`."""
    return f"""{_fields_sql(table, "min")},
timed AS (
    SELECT *,
        CASE WHEN regexp_full_match(time_text, '{_NUMBER}')
             THEN make_timestamp(try_cast(time_text AS BIGINT) // 1000)
             WHEN length(time_text) = 19 THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S') END AS ts
    FROM fields),
faults AS (
    SELECT code, header_no AS line_no, 'missing_column' AS fault FROM headers
    WHERE NOT list_has_all(names, ['ts', 'Open', 'High', 'Low', 'Close', 'Volume'])
    UNION ALL
    SELECT code, line_no,
        CASE WHEN NOT fits THEN 'field_count'
             WHEN time_text IS NOT NULL AND ts IS NULL THEN 'unreadable_time'
             WHEN len(list_filter(numbers, lambda x: NOT regexp_full_match(x, '{_NUMBER}'))) > 0
             THEN 'unreadable_number' END
    FROM timed),
damaged AS (SELECT DISTINCT ON (code) * FROM faults WHERE fault IS NOT NULL ORDER BY line_no),
states AS (
    SELECT code, count(*) FILTER (text <> '') AS line_count,
        CASE WHEN code IN (SELECT code FROM damaged) THEN 'damaged'
             WHEN line_count > 1 THEN 'sound' ELSE 'empty' END AS state
    FROM lines GROUP BY code),
file_bars AS (
    SELECT code, line_no, ts,
        try_cast(f[list_position(names, 'Open')] AS DOUBLE) AS open,
        try_cast(f[list_position(names, 'High')] AS DOUBLE) AS high,
        try_cast(f[list_position(names, 'Low')] AS DOUBLE) AS low,
        try_cast(f[list_position(names, 'Close')] AS DOUBLE) AS close,
        try_cast(trunc(try_cast(f[list_position(names, 'Volume')] AS DOUBLE)) AS BIGINT) AS volume,
        try_cast(f[list_position(names, 'Amount')] AS DOUBLE) AS amount,
        list_contains(list_transform(numbers, lambda x: try_cast(x AS DOUBLE)), 0) AS has_zero
    FROM timed ANTI JOIN damaged USING (code))"""


_PARSED = _parsed_files_sql("minute_csv_lines")


def _daily_conversion_sql(bars: str) -> str:
    """Build a query that aggregates `bars` into daily bars. Requires a `has_zero` column."""
    return f"""WITH days AS (
    SELECT code, ts::DATE AS trade_date, {sql.OHLCV_AGGS} FROM (SELECT *, line_no AS seq FROM {bars})
    WHERE ts IS NOT NULL AND NOT has_zero AND NOT {sql.IS_INCONSISTENT}
    GROUP BY ALL HAVING {sql.HAS_ALL_PRICES})
{sql.moving_averages_sql("days")}"""


def _unpack_to_folder(lines: DataFrame) -> str:
    """Rebuild the original files from archived lines in a scratch folder and return its path."""
    folder = scratch_path(lines.sparkSession, "files")
    text_files.write_text_files(lines, folder, in_parts=False)
    return folder


def _read_data_lines(source: text_files.TextFiles) -> DataFrame:
    parsed = minute_files.parse_minute_lines(
        source.lines(), leading=source.leading_lines()
    )
    return parsed.filter("is_data")


def convert_minute_files(spark: SparkSession, folder: str) -> DataFrame:
    """Convert per-symbol minute files to daily files and return the daily rows."""
    data_dir = _unpack_to_folder(Inputs(spark, folder).file_lines)
    daily_dir = scratch_path(spark, "daily")
    files.convert_minute_files(data_dir, daily_dir, Warehouse.temporary(spark))
    return files.read_daily(spark, daily_dir)


CONVERT_MINUTE_FILES_SQL = (
    f"WITH {_PARSED} SELECT * FROM ({_daily_conversion_sql('file_bars')})"
)


def import_minute_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load minute files with different schemas into one typed table and return it."""
    warehouse = Warehouse.temporary(spark)
    files.import_minute_files(
        _unpack_to_folder(Inputs(spark, folder).file_lines), warehouse
    )
    return warehouse.file_bars.read()


IMPORT_MINUTE_FILES_SQL = f"WITH {_PARSED} SELECT * EXCLUDE (has_zero) FROM file_bars"


def file_resume_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return each minute file's download resume date and whether stored days would be refetched."""
    parsed = minute_files.parse_minute_lines(Inputs(spark, folder).file_lines)
    return minute_files.file_resume_points(parsed)


FILE_RESUME_POINTS_SQL = f"""
WITH {_PARSED}
SELECT code, arg_max_null(ts, line_no) AS last_ts, max(ts) FILTER (fits) AS latest_ts,
    coalesce(last_ts::DATE + 1, DATE '2018-12-07') AS start_date,
    coalesce(latest_ts::DATE >= start_date, false) AS would_refetch
FROM (SELECT DISTINCT code FROM lines) LEFT JOIN timed USING (code) GROUP BY code
"""


def scan_minute_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Validate minute files and return each file's state and first error by line number."""
    data_dir = _unpack_to_folder(Inputs(spark, folder).file_lines)
    return text_files.scan_minute_csv(spark, data_dir).states


SCAN_MINUTE_CSV_SQL = f"""
WITH {_PARSED}
SELECT code, code || '_min.csv' AS file_name, state, line_count, fault, line_no
FROM states LEFT JOIN damaged USING (code)
"""


def quarantine_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw lines of corrupt minute files."""
    lines = Inputs(spark, folder).file_lines
    return minute_files.quarantine_symbols(minute_files.check_minute_files(lines))


QUARANTINE_SYMBOLS_SQL = f"""
WITH {_PARSED}
SELECT * FROM minute_csv_lines WHERE file_name IN (SELECT code || '_min.csv' FROM damaged)
"""


def quarantine_and_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine corrupt minute files and reload their symbols, keeping the valid files."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.temporary(spark)
    checked_files = minute_files.check_minute_files(inputs.file_lines)
    return files.quarantine_and_reload(
        checked_files, inputs.feed, warehouse, get_run_time(spark)
    )


QUARANTINE_AND_RELOAD_SQL = f"""
WITH {_PARSED},
store AS (
    SELECT code, ts FROM file_bars
    UNION ALL
    SELECT code, ts FROM feed_bars JOIN states USING (code)
    WHERE state <> 'sound' AND ts::DATE BETWEEN '2018-12-07' AND '2026-06-30')
SELECT code, state, if(state = 'damaged', line_count, 0) AS lines_quarantined,
    count(store.code) AS rows_stored, max(ts) AS latest_ts
FROM states LEFT JOIN store USING (code) GROUP BY ALL
"""


def first_load_to_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write each universe symbol's full history to its own minute file and return the lines."""
    output_dir = scratch_path(spark, "files")
    warehouse = Warehouse.temporary(spark)
    files.first_load_to_files(
        Inputs(spark, folder), output_dir, warehouse, get_run_time(spark)
    )
    bars = _read_data_lines(text_files.TextFiles(spark, output_dir, MINUTE_SUFFIX))
    return bars.select(
        "file_name", "line_no", epoch_nanos().cast("long").alias("ts_ns"), *BAR_VALUES
    )


FIRST_LOAD_TO_FILES_SQL = f"""
WITH {sql.UNIVERSE_CTE}, {sql.nan_to_null_sql("feed_bars")}
SELECT code || '_min.csv' AS file_name,
    1 + row_number() OVER (PARTITION BY code ORDER BY ts, seq) AS line_no,
    epoch_ns(ts) AS ts_ns, {sql.VALUE_COLUMNS}
FROM bars JOIN universe USING (code) WHERE ts::DATE BETWEEN '2018-12-07' AND '2026-06-30'
"""


def write_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate stored bars by day, export one CSV file per symbol and return the written rows."""
    output_dir = scratch_path(spark, "daily")
    files.write_daily(compute_daily_bars(Inputs(spark, folder).minute_bars), output_dir)
    return files.read_daily(spark, output_dir)


WRITE_DAILY_SQL = sql.daily_bars_sql("minute_bars")


def download_into_minute_files(spark: SparkSession, folder: str) -> DataFrame:
    """Apply a daily download to the minute files and return the rows for universe symbols."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.temporary(spark)
    data_dir = _unpack_to_folder(inputs.file_lines)
    outcomes = file_downloads.download_into_minute_files(
        inputs, data_dir, warehouse, get_run_time(spark), quota=None
    )
    output_files = text_files.TextFiles(
        spark, data_dir, MINUTE_SUFFIX, outcomes.select(path_from_code())
    )
    bars = materialize(lookup_join(_read_data_lines(output_files), outcomes, ["code"]))
    is_new = (F.col("line_no") > F.col("lines_kept")).alias("is_new")
    bars = bars.replace(["current", "no_data"], "unchanged", "status")
    numbered_bars = with_row_number(bars, "bar_no", ["line_no"], ["code"])
    return numbered_bars.select(
        "code", "bar_no", "header", "status", is_new, "ts", *BAR_VALUES
    )


_DOWNLOADED = f"""{_PARSED}, {sql.UNIVERSE_CTE}, {sql.nan_to_null_sql("feed_bars")},
last_times AS (SELECT code, arg_max_null(ts, line_no) AS last_ts FROM file_bars GROUP BY code),
plan AS (
    SELECT code, names, last_ts, coalesce(last_ts::DATE + 1, DATE '2018-12-07') AS start_date
    FROM universe LEFT JOIN last_times USING (code) LEFT JOIN headers USING (code)),
fetched AS (
    SELECT bars.* FROM bars JOIN plan USING (code)
    WHERE ts::DATE BETWEEN start_date AND DATE '2026-06-30'),
outcomes AS (
    SELECT code, last_ts,
        CASE WHEN rows_fetched IS NULL THEN 'unchanged'
             WHEN start_date = '2018-12-07' THEN 'loaded'
             WHEN list_has_all({MINUTE_HEADER.split(",")}, names) THEN 'appended'
             ELSE 'refused' END AS status,
        if(status = 'loaded', '{MINUTE_HEADER}', array_to_string(names, ',')) AS header
    FROM plan
    LEFT JOIN (SELECT code, count(*) AS rows_fetched FROM fetched GROUP BY code) USING (code)),
afterwards AS (
    SELECT file_bars.*, false AS is_new FROM file_bars LEFT JOIN outcomes USING (code)
    WHERE status IS NULL OR (status <> 'loaded' AND last_ts IS NOT NULL)
    UNION ALL
    SELECT code, 10000000000 + row_number() OVER (ORDER BY ts, seq), ts, {sql.VALUE_COLUMNS},
        {sql.HAS_ZERO}, true
    FROM (SELECT * REPLACE (if(header LIKE '%Amount%', amount, NULL) AS amount)
          FROM fetched JOIN outcomes USING (code) WHERE status <> 'refused'))"""

DOWNLOAD_INTO_MINUTE_FILES_SQL = f"""
WITH {_DOWNLOADED}
SELECT code, row_number() OVER (PARTITION BY code ORDER BY line_no) AS bar_no, header, status,
    is_new, ts, {sql.VALUE_COLUMNS}
FROM afterwards JOIN outcomes USING (code)
"""


def daily_run_on_files(spark: SparkSession, folder: str) -> DataFrame:
    """Download into a folder of minute files, convert them all, and return the daily rows."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.temporary(spark)
    data_dir = _unpack_to_folder(inputs.file_lines)
    daily_dir = scratch_path(spark, "daily")
    if file_downloads.daily_run_on_files(
        inputs, data_dir, daily_dir, warehouse, get_run_time(spark), quota=None
    ):
        raise RuntimeError(f"the daily run failed; see {warehouse.run_failures.path}")
    return files.read_daily(spark, daily_dir)


DAILY_RUN_ON_FILES_SQL = (
    f"WITH {_DOWNLOADED} SELECT * FROM ({_daily_conversion_sql('afterwards')})"
)


def verify_daily_files(spark: SparkSession, folder: str) -> DataFrame:
    """Compare legacy daily files with daily bars recomputed from the minute files."""
    warehouse = Warehouse.temporary(spark)
    lines = Inputs(spark, folder).table("legacy_folder_lines")
    files.verify_daily_files(_unpack_to_folder(lines), warehouse)
    return warehouse.daily_file_checks.read()


_COMPARED = DAILY_HEADER.split(",")[1:]

VERIFY_DAILY_FILES_SQL = f"""
WITH fresh AS (
    WITH {_parsed_files_sql("legacy_folder_lines")}
    SELECT code, trade_date, [{", ".join(_COMPARED)}] AS new FROM ({_daily_conversion_sql("file_bars")})),
{_fields_sql("legacy_folder_lines", "day")},
day_lines AS (
    SELECT code, line_no, fits,
        if(length(time_text) = 10, try_cast(time_text AS DATE), NULL) AS day,
        list_transform({_COMPARED}, lambda title: nullif(f[list_position(names, title)], ''))
            AS texts
    FROM fields),
unreadable AS (
    SELECT code FROM headers WHERE NOT list_contains(names, 'ts')
    UNION
    SELECT code FROM day_lines WHERE NOT fits OR day IS NULL
        OR len(list_filter(texts, lambda x: NOT regexp_full_match(x, '{_NUMBER}'))) > 0),
written AS (
    SELECT code, day AS trade_date, count(*) AS copies,
        list_transform(arg_max(texts, line_no), lambda x: try_cast(x AS DOUBLE)) AS old
    FROM day_lines GROUP BY code, day),
compared AS (
    SELECT *, list_filter({_COMPARED}, lambda title, i: old IS NOT NULL AND new IS NOT NULL AND (
        (old[i] IS NULL) <> (new[i] IS NULL) OR round(abs(old[i] - new[i]), 6) > if(i > 5, 0.01, 0)
    )) AS titles
    FROM written FULL JOIN fresh USING (code, trade_date))
SELECT code, trade_date,
    CASE WHEN old IS NULL THEN 'missing' WHEN new IS NULL THEN 'extra'
         WHEN copies > 1 THEN 'repeated'
         WHEN titles <> [] THEN 'different' ELSE 'equal' END AS status,
    nullif(array_to_string(titles, ','), '') AS differing,
    old[4] AS file_close, new[4] AS fresh_close
FROM compared ANTI JOIN unreadable USING (code)
UNION ALL BY NAME
SELECT code, 'unreadable' AS status FROM unreadable
"""

_ARCHIVED_FOLDERS = ("minute_csv_lines", "legacy_folder_lines")


def backup_and_restore_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Back up all archived files as one folder, restore it, and checksum the restored files."""
    inputs = Inputs(spark, folder)
    data_dir, backup_dir, restore_dir = (
        scratch_path(spark, name) for name in ("files", "backups", "restored")
    )

    def read_as_subfolder(table: str) -> DataFrame:
        return inputs.table(table).withColumn(
            "file_name", F.concat(F.lit(f"{table}/"), "file_name")
        )

    category_files = read_as_subfolder("category_files").dropna(subset="body")
    chunks = text_files.lines_to_chunks(
        DataFrame.union(*map(read_as_subfolder, _ARCHIVED_FOLDERS))
    )
    category_chunks = category_files.select(
        "file_name", F.col("body").cast("binary"), F.lit(0)
    )
    Folder(spark, data_dir).create(chunks.union(category_chunks))

    backup_path = folder_backup.backup_folder(
        spark, data_dir, backup_dir, get_run_time(spark).replace(hour=18)
    )
    folder_backup.restore_folder(spark, backup_path, restore_dir)
    backup_name = F.lit(backup_path.removeprefix(f"{backup_dir}/")).alias("backup_name")
    return folder_backup.compute_folder_checksums(spark, restore_dir).select(
        "path", backup_name, "size_bytes", "checksum"
    )
