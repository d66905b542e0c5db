"""Test queries with no SQL equivalent against brute-force NumPy references or holdout accuracy."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from numpy.lib.stride_tricks import sliding_window_view
from numpy.testing import assert_allclose

from candlemill.analytics.similarity import NearestPatterns, similar_price_patterns
from candlemill.models import anomalies, clusters, factor, forecasts, splits, volatility
from candlemill.operators.rollup import aggregate_daily_bars
from candlemill.queries import get_holdout_start, fitted, health, screens
from candlemill.queries import shared_sql as sql
from candlemill.schemas import DAY_KEY
from candlemill.sources.inputs import Inputs
from tests.builders import at, make_bar, make_bars_df, collect_sorted
from tests.compare import run_sql


def table(folder, ctes, select_sql):
    return run_sql(f"WITH {ctes} {select_sql}", folder).to_pandas()


def query_daily_bars(folder):
    return table(folder, sql.DAYS_CTE, "SELECT * FROM days ORDER BY code, trade_date")


def query_returns(folder):
    return table(
        folder, sql.RETURNS_CTE, "SELECT * FROM returns ORDER BY code, trade_date"
    )


def to_indexed_pandas(df, *key):
    return df.toPandas().set_index(list(key), verify_integrity=True).sort_index()


def make_daily_bars(code, closes, volumes=None):
    start = datetime(2024, 1, 1, 9, 1)
    volumes = [100] * len(closes) if volumes is None else volumes
    return [
        make_bar(start + timedelta(day), float(close), code, volume=int(volume))
        for day, (close, volume) in enumerate(zip(closes, volumes))
    ]


def test_approx_volume_quantiles_are_within_rank_tolerance(spark, data_folder):
    valid_bars = table(
        data_folder,
        sql.VALID_BARS_CTE,
        "SELECT code, volume FROM valid WHERE volume IS NOT NULL",
    )
    groups = {("symbol", code): group for code, group in valid_bars.groupby("code")}
    groups["all", None] = valid_bars
    estimates = health.approx_volume_quantiles(spark, data_folder).collect()

    assert len(estimates) == len(groups)
    for row in estimates:
        volumes = np.sort(groups[row["grain"], row["code"]]["volume"])
        count = len(volumes)
        tolerance = 0.002 * len(volumes) + 1
        assert row["bar_count"] == count
        assert (row["min_volume"], row["max_volume"]) == (volumes[0], volumes[-1])
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            ranks = np.flatnonzero(volumes == row[column]) + 1
            assert np.abs(ranks - quantile * count).min() <= tolerance


def test_distinct_counts_are_within_five_percent(spark, data_folder):
    exact = run_sql(
        """SELECT period_label, count(*) AS raw_rows, count(DISTINCT code) AS symbols,
            count(DISTINCT (code, ts::DATE)) AS symbol_days, count(DISTINCT (code, ts)) AS bars
        FROM (SELECT *, unnest([strftime(ts, '%Y-%m'), strftime(ts, '%Y'), 'all']) AS period_label
              FROM minute_bars WHERE ts IS NOT NULL)
        GROUP BY 1 ORDER BY 1""",
        data_folder,
    )
    exact = exact.to_pandas().set_index("period_label")
    estimates = to_indexed_pandas(
        health.approx_distinct_bars(spark, data_folder), "period_label"
    )

    assert estimates["raw_rows"].to_dict() == exact["raw_rows"].to_dict()
    assert (
        np.abs(estimates.values - exact.values) <= np.maximum(2, 0.05 * exact.values)
    ).all()


@pytest.mark.parametrize("in_blocks", [False, True])
def test_similar_patterns_match_brute_force_search(spark, data_folder, in_blocks):
    returns = query_returns(data_folder)
    keys, patterns = [], []
    for code, group in returns.groupby("code"):
        if len(group) >= 20:
            keys += [(code, day) for day in group["trade_date"].iloc[19:]]
            patterns += list(sliding_window_view(group["r"], 20))
    patterns = pd.DataFrame(patterns, pd.MultiIndex.from_tuples(keys))
    if in_blocks:
        daily_df = aggregate_daily_bars(Inputs(spark, data_folder).minute_bars)
        result = similar_price_patterns(
            daily_df, block_symbols=returns["code"].nunique() // 3
        )
    else:
        result = screens.similar_price_patterns(spark, data_folder)
    result = to_indexed_pandas(result, "code", "place")

    assert list(result.index.levels[0]) == list(patterns.index.levels[0])
    for code, matches in result.groupby("code"):
        distances = ((patterns.drop(code) - patterns.loc[code].iloc[-1]) ** 2).sum(
            axis=1
        ) ** 0.5
        match_keys = list(zip(matches["match_code"], matches["match_date"]))
        assert len(set(match_keys)) == 5
        assert_allclose(matches["distance"], distances.nsmallest(5), atol=1e-9)
        assert_allclose(matches["distance"], distances[match_keys], atol=1e-12)


def test_pattern_search_prunes_candidates_with_dissimilar_volatility():
    volatilities = np.repeat([0.001, 0.05], 10)[:, None]
    returns = np.random.default_rng(9).normal(size=(20, 1000)) * volatilities
    patterns = sliding_window_view(returns, 20, axis=1).reshape(-1, 20)
    search = NearestPatterns(returns[:, -20:], matches=5)
    search.offer(patterns, np.arange(len(patterns)), owners=np.full(len(patterns), -1))

    distances = np.linalg.norm(returns[:, None, -20:] - patterns, axis=2)
    assert np.array_equal(np.sort(search.best), np.sort(distances.argsort()[:, :5]))
    assert search.comparisons < 0.65 * distances.size


def test_outlier_clipping_matches_reference_implementation(spark, data_folder):
    minute_returns = table(
        data_folder,
        sql.MINUTE_CLOSES_CTE,
        "SELECT code, close / lag(close) OVER (PARTITION BY code, ts::DATE ORDER BY ts) - 1 AS r "
        "FROM kept",
    )
    expected = {}
    for code, returns in minute_returns.dropna().groupby("code")["r"]:
        inliers, passes = returns.to_numpy(), 0
        while (
            passes < 10
            and (
                is_outlier := abs(inliers - inliers.mean()) > 4 * inliers.std() + 1e-12
            ).any()
        ):
            inliers, passes = inliers[~is_outlier], passes + 1
        expected[code] = (
            len(returns),
            len(inliers),
            passes,
            inliers.mean(),
            inliers.std(),
        )

    stats = to_indexed_pandas(fitted.clipped_return_stats(spark, data_folder), "code")
    assert list(stats.index) == list(expected)
    assert_allclose(stats.values, list(expected.values()), rtol=1e-9, atol=1e-12)


def test_outlier_clipping_stops_at_max_passes(spark):
    closes = np.cumprod([1.0] * 60 + [1.001, 1.1, 11.0])
    rows = [
        make_bar(at("2024-01-02") + timedelta(minutes=n), close)
        for n, close in enumerate(closes)
    ]
    stats_df = volatility.clipped_return_stats(make_bars_df(spark, rows), passes=2)
    assert collect_sorted(stats_df, "return_count", "kept_count", "rounds") == [
        (62, 60, 2)
    ]


def assert_leading_factor(loadings, returns):
    """Assert that `loadings` match the first principal component of `returns` (dates x codes)."""
    centred = (returns - returns.mean()).fillna(0)
    scaled = centred / np.linalg.norm(centred, axis=0)
    eigvals, eigvecs = np.linalg.eigh(scaled.T @ scaled)
    assert list(loadings.index) == list(returns.columns)
    assert_allclose(loadings["eigenvalue"], eigvals[-1], rtol=1e-9)
    assert_allclose(
        loadings["loading"], eigvecs[:, -1] * np.sign(eigvecs[:, -1].sum()), atol=1e-5
    )


def test_factor_loadings_match_dense_eigendecomposition(spark, data_folder):
    returns = query_returns(data_folder).pivot(
        index="trade_date", columns="code", values="r"
    )
    eligible = returns.loc[:, (returns.count() >= 40) & (returns.nunique() > 1)].drop(
        columns="001"
    )
    assert_leading_factor(
        to_indexed_pandas(fitted.market_factor_loadings(spark, data_folder), "code"),
        eligible,
    )


@pytest.mark.parametrize("symbols", [1, 150])
def test_factor_loadings_converge_on_pure_noise(spark, symbols):
    noise = np.random.default_rng(2).normal(1, 0.01, (140, symbols))
    closes = pd.DataFrame(
        noise.cumprod(axis=0), columns=[str(1000 + n) for n in range(symbols)]
    )
    bars_df = make_bars_df(
        spark, [row for code in closes for row in make_daily_bars(code, closes[code])]
    )
    loadings = to_indexed_pandas(
        factor.market_factor_loadings(aggregate_daily_bars(bars_df)), "code"
    )
    assert_leading_factor(loadings, closes.pct_change())


def reference_garch(returns, alpha, beta):
    variance = long_run_variance = np.mean(returns**2)
    loss = 0
    for daily_return in returns:
        loss = loss + np.log(variance) + daily_return**2 / variance
        variance = (
            long_run_variance * (1 - alpha - beta)
            + alpha * daily_return**2
            + beta * variance
        )
    return loss / len(returns), np.sqrt(variance)


def test_garch_fit_is_at_least_as_good_as_grid_search(spark, data_folder):
    returns_by_code = {
        code: group.to_numpy()
        for code, group in query_returns(data_folder).groupby("code")["r"]
    }
    grid = np.array([(a / 20, b / 20) for a in range(20) for b in range(20 - a)]).T
    fits = to_indexed_pandas(fitted.volatility_model(spark, data_folder), "code")

    assert list(fits.index) == [
        code for code, r in returns_by_code.items() if len(r) >= 60 and r.any()
    ]
    for code, fit in fits.iterrows():
        assert fit["return_count"] == len(returns_by_code[code])
        assert fit["alpha"] >= 0 and fit["beta"] >= 0 and fit["alpha"] + fit["beta"] < 1
        expected = reference_garch(returns_by_code[code], fit["alpha"], fit["beta"])
        assert_allclose(fit[["loss", "next_volatility"]], expected, rtol=1e-9)
        assert (
            fit["loss"] <= reference_garch(returns_by_code[code], *grid)[0].min() + 1e-9
        )


def test_direction_probabilities_match_newtons_method(spark, data_folder):
    daily_bars = query_daily_bars(data_folder).set_index(DAY_KEY)
    closes = daily_bars.groupby("code")["close"]
    moving_averages = [
        closes.transform(lambda s: s.shift().rolling(n).mean()) for n in (5, 20)
    ]
    base_prices = (closes.shift(2), *moving_averages)
    features = [
        (100 * (closes.shift() / base - 1)).clip(-10, 10) for base in base_prices
    ]
    has_enough_history = closes.cumcount() >= 20
    x = pd.concat(features, axis=1).assign(intercept=1.0)[has_enough_history]
    went_up = (daily_bars["close"] > closes.shift())[has_enough_history]
    is_training = x.index.get_level_values("trade_date") < get_holdout_start(spark)

    x_train = x.values[is_training]
    y_train = went_up.values[is_training]
    weights = np.zeros(4)
    ridge = np.diag([0.01, 0.01, 0.01, 0])
    for _ in range(20):
        p = 1 / (1 + np.exp(-x_train @ weights))
        gradient = x_train.T @ (p - y_train) / len(p) + ridge @ weights
        weights -= np.linalg.solve(
            (x_train.T * p * (1 - p)) @ x_train / len(p) + ridge, gradient
        )

    predictions = to_indexed_pandas(
        fitted.next_day_direction_model(spark, data_folder), *DAY_KEY
    )
    assert predictions["went_up"].to_dict() == went_up[~is_training].to_dict()
    assert_allclose(
        predictions["p_up"],
        1 / (1 + np.exp(-x.values[~is_training] @ weights)),
        rtol=1e-7,
    )


def test_direction_forecast_requires_both_classes_and_volume_forecast_works_untrained(
    spark,
):
    daily_df = aggregate_daily_bars(
        make_bars_df(spark, make_daily_bars("0050", range(10, 50)))
    )
    assert forecasts.forecast_direction(daily_df, date(2024, 2, 1)).isEmpty()
    for holdout_start in (date(2020, 1, 1), date(2024, 2, 1)):
        predicted = forecasts.forecast_volume(daily_df, holdout_start).toPandas()[
            "predicted"
        ]
        assert len(predicted) >= 9
        assert_allclose(predicted, np.log1p(100))


def test_volume_forecast_beats_naive_baselines_on_holdout(spark, sample_folder):
    daily_bars = query_daily_bars(sample_folder).set_index(DAY_KEY)
    log_volumes = np.log1p(daily_bars["volume"]).groupby("code")
    baselines = pd.DataFrame(
        {
            "actual": log_volumes.shift(0),
            "prev_actual": log_volumes.shift(),
            "mean_20": log_volumes.transform(lambda s: s.shift().rolling(20).mean()),
        }
    ).dropna()
    baselines = baselines[
        baselines.index.get_level_values("trade_date") >= get_holdout_start(spark)
    ]

    predictions = to_indexed_pandas(
        fitted.next_day_volume_model(spark, sample_folder), *DAY_KEY
    )
    rmse = (predictions.sub(predictions["actual"], axis=0) ** 2).mean(
        skipna=False
    ) ** 0.5
    pd.testing.assert_frame_equal(predictions[baselines.columns], baselines)
    assert rmse["predicted"] <= 0.95 * min(rmse["prev_actual"], rmse["mean_20"])


def test_volume_forecast_has_no_lookahead_bias(spark):
    volumes = np.random.default_rng(4).integers(1, 1000, 90)

    def predict(volumes):
        daily_df = aggregate_daily_bars(
            make_bars_df(spark, make_daily_bars("0050", [10] * 90, volumes))
        )
        return to_indexed_pandas(
            forecasts.forecast_volume(daily_df, date(2024, 3, 1)), *DAY_KEY
        )["predicted"].values

    before = predict(volumes)
    after = predict([*volumes[:80], *[10**6] * 10])
    assert_allclose(before[:-9], after[:-9])
    assert not np.allclose(before[-9:], after[-9:])


def test_clusters_converge_and_are_no_worse_than_equal_size_groups(spark, data_folder):
    volumes = table(
        data_folder,
        sql.VALID_BARS_CTE,
        "SELECT code, (hour(ts) * 60 + minute(ts) - 511) // 30 AS slot, volume FROM valid "
        "WHERE code <> '001' AND volume IS NOT NULL AND slot BETWEEN 1 AND 9",
    ).pivot_table("volume", "code", "slot", "sum", fill_value=0)
    profiles = volumes.div(volumes.sum(axis=1), axis=0)
    assignments = to_indexed_pandas(
        fitted.volume_profile_clusters(spark, data_folder), "code"
    )

    by_cluster = profiles.groupby(assignments["cluster_code"])
    assigned_dist = np.linalg.norm(profiles - by_cluster.transform("mean"), axis=1)
    nearest_dist = np.linalg.norm(
        profiles.values[:, None] - by_cluster.mean().values, axis=2
    ).min(axis=1)
    equal_groups = np.array_split(profiles.sort_values([1, "code"]).values, 4)

    assert list(assignments.index) == list(profiles.index)
    assert len(by_cluster) == 4 and all(
        label == group.index.min() for label, group in by_cluster
    )
    assert_allclose(assignments["distance"], assigned_dist, atol=1e-12)
    assert (assigned_dist <= nearest_dist + 0.001).all()
    assert (assigned_dist**2).sum() <= sum(
        ((group - group.mean(axis=0)) ** 2).sum() for group in equal_groups
    )


@pytest.mark.parametrize(
    "hours", [[10, 10, 10, 10, 10, 11, 12, 13], [10, 11, 10, 11, 10], [10]]
)
def test_cluster_count_is_limited_by_distinct_profiles(spark, hours):
    rows = [
        make_bar(f"2024-01-02 {hour}:00", code=f"10{n}") for n, hour in enumerate(hours)
    ]
    result_df = clusters.volume_profile_clusters(make_bars_df(spark, rows))
    expected = [
        (f"10{n}", f"10{hours.index(hour)}", 0.0) for n, hour in enumerate(hours)
    ]
    assert collect_sorted(result_df) == expected


def test_flags_only_injected_anomalies_with_expected_reasons(spark):
    rng = np.random.default_rng(6)

    def make_normal_bars(code, base_price, days):
        timestamps = [
            datetime(2024, 1, day, 9, minute) for day in days for minute in range(1, 41)
        ]
        closes = base_price * rng.normal(1, 0.001, len(timestamps)).cumprod()
        volumes = np.ceil(rng.lognormal(4, 0.6, len(timestamps))).astype(int)
        return [
            make_bar(
                ts,
                close,
                code,
                high=close * 1.002,
                volume=volume,
                amount=close * volume,
            )
            for ts, close, volume in zip(timestamps, closes, volumes)
        ]

    def scale(row, multiplier, *columns):
        row.update({column: row[column] * multiplier for column in columns})

    stored_bars = make_normal_bars("0050", 20, range(1, 11)) + make_normal_bars(
        "1101", 900, range(1, 11)
    )
    stored_bars.append(make_bar("2024-01-01 12:00", None, volume=None))
    feed_bars = make_normal_bars("0050", 22, range(11, 18)) + make_normal_bars(
        "new", 5, range(11, 14)
    )
    monetary_columns = ("open", "high", "low", "close", "amount")
    scale(feed_bars[0], 10, *monetary_columns)
    scale(feed_bars[45], -1, *monetary_columns)
    feed_bars[45].update(high=feed_bars[45]["close"])
    scale(feed_bars[50], 1.3, "high")
    scale(feed_bars[60], 10_000, "volume", "amount")
    scale(feed_bars[70], 1000, "amount")
    scale(feed_bars[300], 0.1, *monetary_columns)
    for row in feed_bars[120:160]:
        scale(row, 0.5, *monetary_columns)
    reasons = {
        0: "price",
        45: "price",
        50: "range",
        60: "volume",
        70: "amount",
        300: "price",
    }
    reasons |= dict.fromkeys(range(120, 160), "day_level")

    scores = anomalies.bar_anomaly_scores(
        make_bars_df(spark, stored_bars), make_bars_df(spark, feed_bars)
    )
    scores = to_indexed_pandas(scores, "source", "seq")
    assert len(scores) == len(stored_bars) + len(feed_bars)
    assert scores.loc["feed"].loc[[1, 301], "judged_by"].tolist() == [
        "symbol",
        "market",
    ]
    flagged = scores[scores["is_anomaly"]]["reason"].to_dict()
    assert flagged == {("feed", index + 1): reason for index, reason in reasons.items()}


def test_every_bar_is_scored_and_known_spikes_are_flagged(spark, sample_folder):
    all_scores = to_indexed_pandas(
        fitted.bar_anomaly_scores(spark, sample_folder), "source", "seq"
    )
    inputs = Inputs(spark, sample_folder)
    rule_violations = all_scores.query("judged_by == 'rule'")
    assert (
        len(all_scores) == inputs.minute_bars.count() + inputs.feed.distinct().count()
    )
    assert rule_violations["is_anomaly"].all() and {
        "zero",
        "no_time",
        "high_too_low",
    } <= set(rule_violations["reason"])

    scores = all_scores.drop(rule_violations.index).loc["store"]
    valid_bars = table(
        sample_folder, sql.VALID_BARS_CTE, "SELECT seq FROM valid ORDER BY seq"
    )
    # A bad tick deviates from both neighbours; bars adjacent to a stock split deviate from only one.
    bad_ticks = table(
        sample_folder,
        sql.MINUTE_CLOSES_CTE,
        "SELECT seq FROM kept WINDOW w AS (PARTITION BY code ORDER BY ts) QUALIFY "
        "abs(close / lag(close) OVER w - 1) > 0.2 AND abs(close / lead(close) OVER w - 1) > 0.2",
    )

    assert (
        list(scores.index) == list(valid_bars["seq"])
        and np.isfinite(scores["score"]).all()
    )
    assert len(bad_ticks) > 10 and scores.loc[bad_ticks["seq"], "is_anomaly"].all()
    assert scores["is_anomaly"].mean() < 0.01


def test_adjusts_for_splits_but_not_bad_ticks_or_price_drops(spark):
    rng = np.random.default_rng(8)
    day = np.arange(120)
    market_cap = 50 * rng.normal(1, 0.01, len(day)).cumprod()
    share_counts = {
        "split": np.where(day < 30, 1, 4),
        "twice": np.select([day < 30, day < 80], [1, 2], 2 / 1.6),
        "bonus": np.where(day < 60, 1, 1.25),
    }
    rows = make_daily_bars(
        "tick", market_cap * np.where(day == 50, 10, 1) * np.where(day == 70, -1, 1)
    )
    rows += make_daily_bars("fall", market_cap * np.where(day < 60, 1, 0.8))
    for code, shares in share_counts.items():
        rows += make_daily_bars(code, market_cap / shares, 100 * shares)

    history = to_indexed_pandas(
        splits.split_adjusted_history(aggregate_daily_bars(make_bars_df(spark, rows))),
        *DAY_KEY,
    )

    events = history["share_ratio"].dropna().items()
    assert [
        (code, (split_date - date(2024, 1, 1)).days, ratio)
        for (code, split_date), ratio in events
    ] == [
        ("bonus", 60, 1.25),
        ("split", 30, 4.0),
        ("twice", 30, 2.0),
        ("twice", 80, 0.625),
    ]
    for code, shares in share_counts.items():
        assert (
            history.loc[code, "is_judged"].tolist()
            == [False] * 3 + [True] * 115 + [False] * 2
        )
        adjusted_closes = pd.Series(market_cap / shares[-1])
        assert_allclose(history.loc[code, "close"], adjusted_closes)
        assert_allclose(history.loc[code, "volume"], 100 * shares[-1])
        assert_allclose(
            history.loc[code, "sma20"], adjusted_closes.rolling(20).mean(), atol=0.0051
        )


def test_split_adjustment_keeps_all_days_and_leaves_latest_bars_unchanged(
    spark, data_folder
):
    daily_bars = query_daily_bars(data_folder).set_index(DAY_KEY)
    history = to_indexed_pandas(
        fitted.split_adjusted_history(spark, data_folder), *DAY_KEY
    )

    assert_allclose(history["close"] * history["adjustment"], daily_bars["close"])
    assert (history.groupby("code")["adjustment"].last() == 1).all()
