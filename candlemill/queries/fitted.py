"""Queries that fit models to the bars and return the results."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.models import anomalies, clusters, factor, forecasts, splits, volatility
from candlemill.operators.rollup import aggregate_daily_bars
from candlemill.queries import get_holdout_start
from candlemill.sources.inputs import Inputs


def next_day_volume_model(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each symbol's volume over the holdout period, alongside two naive baselines."""
    daily_bars = aggregate_daily_bars(Inputs(spark, folder).minute_bars)
    return forecasts.forecast_volume(daily_bars, get_holdout_start(spark))


def next_day_direction_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that a symbol closes higher on each holdout day."""
    daily_bars = aggregate_daily_bars(Inputs(spark, folder).minute_bars)
    return forecasts.forecast_direction(daily_bars, get_holdout_start(spark))


def volatility_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit GARCH(1,1) to each symbol's daily returns and forecast next-day volatility."""
    return volatility.garch_forecasts(
        aggregate_daily_bars(Inputs(spark, folder).minute_bars)
    )


def clipped_return_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's bar-to-bar return statistics after iteratively removing outliers."""
    return volatility.clipped_return_stats(Inputs(spark, folder).minute_bars)


def market_factor_loadings(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each stock's loading on the dominant common factor in daily returns."""
    return factor.market_factor_loadings(
        aggregate_daily_bars(Inputs(spark, folder).minute_bars)
    )


def volume_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group stocks into four clusters by intraday volume profile."""
    return clusters.volume_profile_clusters(Inputs(spark, folder).minute_bars)


def bar_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a per-symbol anomaly score and its reason for every valid stored and feed bar."""
    inputs = Inputs(spark, folder)
    return anomalies.bar_anomaly_scores(inputs.minute_bars, inputs.feed)


def split_adjusted_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily bars and moving averages adjusted for inferred splits and capital changes."""
    return splits.split_adjusted_history(
        aggregate_daily_bars(Inputs(spark, folder).minute_bars)
    )
