"""DuckDB common table expressions (CTEs) and SQL fragments shared across queries."""

VALUE_COLUMNS = "open, high, low, close, volume, amount"

HAS_ZERO = f"coalesce(0 IN ({VALUE_COLUMNS}), false)"
IS_INCONSISTENT = """coalesce(high < open OR high < close OR high < low
    OR low > open OR low > close OR volume < 0, false)"""


def nan_to_null_sql(source: str) -> str:
    """Build the `bars` CTE, which replaces NaN with null in `source`."""
    double_columns = ("open", "high", "low", "close", "amount")
    replacements = ", ".join(
        f"if(isnan({name}), NULL, {name}) AS {name}" for name in double_columns
    )
    return f"bars AS (SELECT * REPLACE ({replacements}) FROM {source})"


def valid_bars_sql(source: str) -> str:
    """Build the `bars` CTE and a `valid` CTE of the bars that pass all validation rules."""
    return f"""{nan_to_null_sql(source)},
valid AS (SELECT * FROM bars WHERE ts IS NOT NULL AND NOT {HAS_ZERO} AND NOT {IS_INCONSISTENT})"""


OHLCV_AGGS = """arg_min(open, (ts, seq)) AS open, max(high) AS high, min(low) AS low,
    arg_max(close, (ts, seq)) AS close, coalesce(sum(volume), 0)::BIGINT AS volume"""
HAS_ALL_PRICES = "least(count(open), count(high), count(low), count(close)) > 0"


def days(source: str) -> str:
    """Build the `bars` and `valid` CTEs and a `days` CTE of daily bars with all four prices."""
    return f"""{valid_bars_sql(source)},
days AS (
    SELECT code, ts::DATE AS trade_date, {OHLCV_AGGS}
    FROM valid GROUP BY ALL HAVING {HAS_ALL_PRICES})"""


def deduplicate_sql(source: str, where: str = "ts IS NOT NULL") -> str:
    """Build a subquery that deduplicates on `(code, ts)`, keeping the highest `seq`."""
    return f"""(SELECT * FROM {source} WHERE {where}
    QUALIFY row_number() OVER (PARTITION BY code, ts ORDER BY seq DESC) = 1)"""


def round_sql(expr: str) -> str:
    return f"round_even(round_even(({expr}) * 1e8, 0) / 1e6, 0) / 100"


def sma_sql(length: int) -> str:
    """Build an expression for the rounded SMA of the last `length` closes in window `w`."""
    frame = f"OVER (w ROWS {length - 1} PRECEDING)"
    return f"CASE WHEN count(*) {frame} = {length} THEN {round_sql(f'avg(close) {frame}')} END"


def exponential_mean_sql(values: str, span: int) -> str:
    """Build an EMA expression with explicit weights over a list ordered oldest to newest."""
    weight = f"pow({span - 1} / {span + 1}, len({values}) - i)"
    return f"""(list_sum(list_transform({values}, lambda x, i: x * {weight}))
        / list_sum(list_transform({values}, lambda x, i: {weight})))"""


SMAS = ", ".join(f"{sma_sql(n)} AS sma{n}" for n in (5, 10, 20, 60))
EMAS = ", ".join(
    f"{round_sql(exponential_mean_sql('closes', n))} AS ema{n}" for n in (5, 10, 20, 60)
)
DATE_WINDOW = "WINDOW w AS (PARTITION BY code ORDER BY trade_date)"


def moving_averages_sql(source: str, order: str = "trade_date") -> str:
    """Build a query that adds the eight moving averages to `source`."""
    return f"""SELECT * EXCLUDE (closes), {EMAS}
FROM (
    SELECT *, {SMAS}, list(close) OVER w AS closes
    FROM {source} WINDOW w AS (PARTITION BY code ORDER BY {order}))"""


def daily_bars_sql(source: str) -> str:
    """Build a query that aggregates raw bars in `source` into daily bars with moving averages."""
    return f"WITH {days(source)}\n{moving_averages_sql('days')}"


VALID_BARS_CTE = valid_bars_sql("minute_bars")
DAYS_CTE = days("minute_bars")
MINUTE_CLOSES_CTE = (
    f"{VALID_BARS_CTE},\nkept AS {deduplicate_sql('valid', 'close IS NOT NULL')}"
)

RETURNS_CTE = f"""{DAYS_CTE},
returns AS (
    SELECT code, trade_date, greatest(-0.1, least(0.1, close / lag(close) OVER w - 1)) AS r
    FROM days {DATE_WINDOW} QUALIFY row_number() OVER w > 1)"""

UNIVERSE_CTE = """wanted AS (
    SELECT * FROM contract_catalog AS c
    WHERE (kind = 'index' AND exchange = 'TSE' AND code = '001')
       OR (kind = 'stock' AND exchange IN ('TSE', 'OTC') AND regexp_full_match(code, '[0-9]+')
           AND NOT EXISTS (
               SELECT 1 FROM categories AS k
               WHERE k.exchange = c.exchange AND k.category = c.category AND k.label = '期權'))),
universe AS (SELECT DISTINCT code FROM wanted)"""

LISTINGS_CTE = """listings AS (
    SELECT code, exchange, category FROM contract_catalog
    WHERE kind = 'stock' AND exchange IN ('TSE', 'OTC') AND code <> '001'
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY exchange = 'OTC' DESC, seq DESC) = 1)"""

RESUME_POINTS_CTE = """resume_points AS (
    SELECT code, arg_max(ts, seq) AS last_ts FROM minute_bars WHERE ts IS NOT NULL GROUP BY code)"""

FETCHED_CTE = f"""{UNIVERSE_CTE},
{RESUME_POINTS_CTE},
plan AS (
    SELECT code, last_ts, coalesce(last_ts::DATE + 1, DATE '2018-12-07') AS start_date
    FROM universe LEFT JOIN resume_points USING (code)),
fetched AS (
    SELECT feed_bars.* FROM feed_bars JOIN plan USING (code)
    WHERE ts::DATE BETWEEN start_date AND DATE '2026-06-30')"""


def _latest_versions_sql(source: str, alias: str) -> str:
    return f"""(WITH {nan_to_null_sql(source)}
    SELECT code, ts, struct_pack({VALUE_COLUMNS}) AS {alias} FROM {deduplicate_sql("bars")})"""


STORE_FEED_JOIN_CTE = f"""both_sides AS (
    SELECT * FROM {_latest_versions_sql("minute_bars", "held")}
    FULL JOIN {_latest_versions_sql("feed_bars", "served")} USING (code, ts))"""
