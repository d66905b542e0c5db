"""Signals, rankings and comparisons across symbols."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.analytics import market_wide, portfolio, signals, similarity
from candlemill.operators.rollup import aggregate_daily_bars
from candlemill.operators.universe import universe_codes
from candlemill.queries import get_holdout_start
from candlemill.queries import shared_sql as sql
from candlemill.sources.inputs import Inputs

_AVERAGED = f"""{sql.DAYS_CTE},
averaged AS (SELECT *, {sql.SMAS}, row_number() OVER w AS day_no FROM days {sql.DATE_WINDOW})"""

_CROSSINGS = f"""{_AVERAGED},
pairs AS (
    SELECT *, 5 AS fast_n, 20 AS slow_n, sma5 AS fast_value, sma20 AS slow_value FROM averaged
    UNION ALL
    SELECT *, 20, 60, sma20, sma60 FROM averaged),
crossings AS (
    SELECT *, if(fast_value > slow_value, 'up', 'down') AS direction
    FROM pairs WHERE fast_value <> slow_value
    QUALIFY direction <> lag(direction) OVER (PARTITION BY code, fast_n ORDER BY trade_date))"""

_CORRELATIONS = f"""{sql.RETURNS_CTE},
correlations AS (
    SELECT a.code, b.code AS peer_code, count(*) AS shared_days, corr(a.r, b.r) AS correlation
    FROM returns AS a JOIN returns AS b USING (trade_date)
    WHERE a.code <> b.code AND '001' NOT IN (a.code, b.code)
    GROUP BY ALL HAVING count(*) >= 40 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r))"""


def average_crossovers(spark: SparkSession, folder: str) -> DataFrame:
    """Find the days on which a symbol's fast moving average crosses its slow moving average."""
    return signals.average_crossovers(
        aggregate_daily_bars(Inputs(spark, folder).minute_bars)
    )


AVERAGE_CROSSOVERS_SQL = f"""
WITH {_CROSSINGS}
SELECT code, fast_n, slow_n, trade_date, direction, close, fast_value, slow_value FROM crossings
"""


def crossover_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate forward returns after 5/20-day moving average crossovers across all symbols."""
    return signals.crossover_outcomes(
        aggregate_daily_bars(Inputs(spark, folder).minute_bars)
    )


CROSSOVER_OUTCOMES_SQL = f"""
WITH {_CROSSINGS},
outcomes AS (
    SELECT direction, (a.day_no - c.day_no)::INT AS horizon, a.close / c.close - 1 AS r
    FROM crossings AS c JOIN averaged AS a USING (code)
    WHERE fast_n = 5 AND horizon IN (1, 5, 20))
SELECT direction, horizon, count(*) AS crossings, avg(r) AS mean_return, median(r) AS median_return,
    count(*) FILTER (r > 0) / count(*) AS share_positive
FROM outcomes GROUP BY ALL
"""


def trend_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each universe symbol's trend by the ordering of its latest moving averages."""
    inputs = Inputs(spark, folder)
    codes = universe_codes(inputs.contracts, inputs.categories)
    return signals.trend_screen(aggregate_daily_bars(inputs.minute_bars), codes)


TREND_SCREEN_SQL = f"""
WITH {sql.UNIVERSE_CTE}, {_AVERAGED},
trends AS (
    SELECT *,
        CASE WHEN sma60 IS NULL THEN 'unknown'
             WHEN sma5 > sma10 AND sma10 > sma20 AND sma20 > sma60 THEN 'rising'
             WHEN sma5 < sma10 AND sma10 < sma20 AND sma20 < sma60 THEN 'falling'
             ELSE 'mixed' END AS trend
    FROM averaged JOIN universe USING (code))
SELECT code, trade_date, close, sma5, sma10, sma20, sma60, trend,
    (day_no - (SELECT coalesce(max(o.day_no), 0) FROM trends AS o
               WHERE o.code = t.code AND o.trend <> t.trend))::INT AS streak_days
FROM (SELECT * FROM trends QUALIFY day_no = max(day_no) OVER (PARTITION BY code)) AS t
"""


def best_average_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Select each symbol's best in-sample moving average pair and score it on the holdout set."""
    daily_bars = aggregate_daily_bars(Inputs(spark, folder).minute_bars)
    return signals.best_average_pair(daily_bars, get_holdout_start(spark))


BEST_AVERAGE_PAIR_SQL = f"""
WITH {_AVERAGED},
means AS (
    SELECT code, day_no, close,
        unnest([5, 10, 20, 60]) AS n, unnest([sma5, sma10, sma20, sma60]) AS m
    FROM averaged WHERE day_no >= 60),
scores AS (
    SELECT f.code, f.n AS fast_n, s.n AS slow_n, d.trade_date < '2026-06-01' AS is_training,
        (d.close / f.close - 1) * sign(f.m - s.m) AS score
    FROM means AS f JOIN means AS s ON s.code = f.code AND s.day_no = f.day_no AND f.n < s.n
    JOIN averaged AS d ON d.code = f.code AND d.day_no = f.day_no + 1)
SELECT code, fast_n, slow_n, avg(score) FILTER (is_training) AS train_score,
    avg(score) FILTER (NOT is_training) AS test_score
FROM scores GROUP BY 1, 2, 3 HAVING count(*) FILTER (is_training) >= 10
QUALIFY row_number() OVER (
    PARTITION BY code ORDER BY round(train_score, 10) DESC, fast_n, slow_n) = 1
"""


def portfolio_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest holding all symbols in an uptrend, reporting daily return, turnover and equity."""
    return portfolio.portfolio_backtest(
        aggregate_daily_bars(Inputs(spark, folder).minute_bars)
    )


PORTFOLIO_BACKTEST_SQL = f"""
WITH {_AVERAGED},
traded AS (
    SELECT *, dense_rank() OVER (ORDER BY trade_date) AS n
    FROM averaged WHERE code <> '001' AND close >= 0),
held AS (
    SELECT code, n, close, 1 / count(*) OVER (PARTITION BY n) AS weight
    FROM traded WHERE sma5 > sma20),
positions AS (
    SELECT n, held.weight, old_weight, traded.close / old_close - 1 AS change
    FROM held
    FULL JOIN (SELECT code, n + 1 AS n, weight AS old_weight, close AS old_close FROM held)
        USING (code, n)
    LEFT JOIN traded USING (code, n)),
sessions AS (
    SELECT trade_date, count(weight) AS holdings,
        coalesce(sum(old_weight * greatest(-0.1, least(0.1, coalesce(change, 0)))), 0)
            AS gross_return,
        sum(abs(coalesce(weight, 0) - coalesce(old_weight, 0))) AS turnover,
        gross_return - 0.001 * turnover AS net_return
    FROM (SELECT DISTINCT trade_date, n FROM traded) LEFT JOIN positions USING (n)
    GROUP BY trade_date)
SELECT *, product(1 + net_return) OVER (ORDER BY trade_date) AS equity FROM sessions
"""


def market_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Count advancing and declining stocks per day, with the cumulative advance-decline line."""
    return market_wide.market_breadth(
        aggregate_daily_bars(Inputs(spark, folder).minute_bars)
    )


MARKET_BREADTH_SQL = f"""
WITH {_AVERAGED}
SELECT trade_date, count(*) AS symbols, count(*) FILTER (close > p) AS advancers,
    count(*) FILTER (close < p) AS decliners, count(*) FILTER (close = p) AS unchanged,
    count(*) FILTER (close > sma20) AS above_sma20,
    (sum(advancers - decliners) OVER (ORDER BY trade_date))::BIGINT AS advance_decline_line
FROM (SELECT *, lag(close) OVER w AS p FROM averaged WHERE code <> '001' {sql.DATE_WINDOW})
GROUP BY trade_date
"""


def top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's top ten gainers, losers and most traded stocks."""
    return market_wide.top_movers(
        aggregate_daily_bars(Inputs(spark, folder).minute_bars)
    )


TOP_MOVERS_SQL = f"""
WITH {sql.DAYS_CTE},
moves AS (
    SELECT *, close / lag(close) OVER w - 1 AS day_return
    FROM days WHERE code <> '001' {sql.DATE_WINDOW}),
boards AS (
    SELECT *, 'gainers' AS board, round(day_return, 10) AS merit FROM moves WHERE day_return > 0
    UNION ALL
    SELECT *, 'losers', -round(day_return, 10) FROM moves WHERE day_return < 0
    UNION ALL
    SELECT *, 'most_traded', volume FROM moves WHERE volume > 0)
SELECT trade_date, board,
    row_number() OVER (PARTITION BY trade_date, board ORDER BY merit DESC, code)::INT AS place,
    code, close, day_return, volume
FROM boards QUALIFY place <= 10
"""


def rolling_beta(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each stock's rolling 60-day beta and correlation against the market index."""
    return market_wide.rolling_beta(
        aggregate_daily_bars(Inputs(spark, folder).minute_bars)
    )


ROLLING_BETA_SQL = f"""
WITH {sql.DAYS_CTE},
moves AS (
    SELECT code, trade_date, close / lag(close) OVER w - 1 AS y, mark / lag(mark) OVER w - 1 AS x
    FROM days
    JOIN (SELECT trade_date, close AS mark FROM days WHERE code = '001') USING (trade_date)
    WHERE code <> '001' {sql.DATE_WINDOW})
SELECT code, trade_date,
    if(min(x) OVER v < max(x) OVER v, regr_slope(y, x) OVER v, NULL) AS beta,
    if(beta IS NOT NULL AND min(y) OVER v < max(y) OVER v, corr(y, x) OVER v, NULL) AS correlation
FROM moves WINDOW v AS (PARTITION BY code ORDER BY trade_date ROWS 59 PRECEDING)
QUALIFY count(x) OVER v = 60
"""


def category_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly volume and traded value at the industry, exchange and market levels."""
    inputs = Inputs(spark, folder)
    return market_wide.category_turnover(
        inputs.minute_bars, inputs.contracts, inputs.categories
    )


CATEGORY_TURNOVER_SQL = f"""
WITH {sql.VALID_BARS_CTE}, {sql.LISTINGS_CTE},
totals AS (
    SELECT date_trunc('month', ts)::DATE AS month_start, grain,
        if(grain = 'market', NULL, exchange) AS exchange,
        if(grain = 'category', category, NULL) AS category,
        count(DISTINCT code) AS symbols, sum(coalesce(volume, 0))::BIGINT AS volume,
        sum(coalesce(amount, 0)) AS amount
    FROM (SELECT *, unnest(['category', 'exchange', 'market']) AS grain
          FROM valid JOIN listings USING (code))
    GROUP BY 1, 2, 3, 4)
SELECT month_start, grain, exchange, category, label, symbols, volume, amount,
    amount / nullif(market_amount, 0) AS amount_share
FROM totals LEFT JOIN categories USING (exchange, category)
JOIN (SELECT month_start, amount AS market_amount FROM totals WHERE grain = 'market')
    USING (month_start)
"""


def category_indices(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an equal-weighted daily price index for every industry on each exchange."""
    inputs = Inputs(spark, folder)
    return market_wide.category_indices(
        aggregate_daily_bars(inputs.minute_bars), inputs.contracts
    )


CATEGORY_INDICES_SQL = f"""
WITH {sql.RETURNS_CTE}, {sql.LISTINGS_CTE}
SELECT exchange, category, trade_date, count(*) AS members, avg(r) AS mean_return,
    100 * product(1 + mean_return) OVER (PARTITION BY exchange, category ORDER BY trade_date)
        AS index_level
FROM returns JOIN listings USING (code) WHERE category IS NOT NULL GROUP BY 1, 2, 3
"""


def correlated_peers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stock's top five peers by daily return correlation."""
    return similarity.correlated_peers(
        aggregate_daily_bars(Inputs(spark, folder).minute_bars)
    )


CORRELATED_PEERS_SQL = f"""
WITH {_CORRELATIONS}
SELECT code,
    row_number() OVER (PARTITION BY code ORDER BY round(correlation, 9) DESC, peer_code)::INT
        AS place,
    peer_code, shared_days, correlation
FROM correlations QUALIFY place <= 5
"""


def comovement_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group stocks into connected components of the return correlation graph."""
    return similarity.comovement_groups(
        aggregate_daily_bars(Inputs(spark, folder).minute_bars)
    )


COMOVEMENT_GROUPS_SQL = f"""
WITH RECURSIVE {_CORRELATIONS},
links AS (SELECT code, peer_code FROM correlations WHERE round(correlation, 9) >= 0.6),
reach AS (
    SELECT DISTINCT code, code AS reached FROM days WHERE code <> '001'
    UNION
    SELECT reach.code, peer_code FROM reach JOIN links ON links.code = reached)
SELECT code, min(reached) AS group_code, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.code = reach.code) AS link_count
FROM reach GROUP BY code
"""


def similar_price_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Match each symbol's latest 20-day window to the five most similar in other symbols."""
    return similarity.similar_price_patterns(
        aggregate_daily_bars(Inputs(spark, folder).minute_bars)
    )
