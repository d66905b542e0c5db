"""Per-symbol anomaly scoring for bars.

The validation rules only catch internally inconsistent bars. A misplaced decimal point, a flipped
sign or a wrong volume passes validation, but is an outlier relative to the symbol's history.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.prices import array_median, clip, relative_change
from candlemill.functions.times import trade_date
from candlemill.functions.windows import DAILY
from candlemill.operators.cleaning import (
    nan_to_null,
    split_invalid_bars,
    filter_valid_bars,
)
from candlemill.operators.lookups import lookup_join
from candlemill.schemas import DAY_KEY
from candlemill.scratch import checkpoint

# The minimum scale of each bar feature. Without this floor, a one-tick move would get an
# infinite score for a symbol whose price has hardly ever changed.
MIN_FEATURE_SCALES = {
    "price": 0.005,
    "day_level": 0.02,
    "range": 0.005,
    "volume": 0.5,
    "amount": 0.005,
}

# The 2nd and 98th percentiles of a normal distribution are this many standard deviations apart.
_QUANTILES = (0.02, 0.5, 0.98)
_QUANTILE_SPAN = 4.107

# Quantiles are estimated from histograms: bins per minimum scale, and the largest absolute bin.
_BINS_PER_SCALE = 4
_OVERFLOW_BIN = 1000.0

# Fixed score for a bar that fails a validation rule; no model is needed to flag it.
RULE_VIOLATION_SCORE = 1000.0


def extract_bar_features(bars: DataFrame) -> DataFrame:
    """Extract features that are independent of the price level from the valid bars.

    `price` compares the close with the day's typical close, and `day_level` compares that with the
    surrounding days. `range` is the relative high-low range, `volume` is the log volume, and
    `amount` compares the traded value with volume times close.
    """
    valid_bars = filter_valid_bars(bars).withColumn("trade_date", trade_date())
    close = F.col("close")
    return lookup_join(
        valid_bars, _compute_day_levels(valid_bars), DAY_KEY, "left"
    ).select(
        "seq",
        "code",
        "ts",
        relative_change(close, F.col("typical")).alias("price"),
        "day_level",
        ((F.col("high") - F.col("low")) / F.abs(close)).alias("range"),
        F.ln("volume").alias("volume"),
        relative_change(F.col("amount"), F.col("volume") * close).alias("amount"),
    )


def _compute_day_levels(bars: DataFrame) -> DataFrame:
    """Compute each day's `typical` close and its `day_level` relative to a centred 5-day median.

    `typical` is the median of the first close, the last close and the trimmed mean, all computed on
    absolute values. It is robust to one bad tick and, unlike a full median, needs no sort.
    """
    trimmed_sum = F.sum("close") - F.min("close") - F.max("close")
    trimmed = F.when(F.count("*") > 2, trimmed_sum / (F.count("*") - 2)).otherwise(
        F.min("close")
    )
    estimates = [F.min_by("close", "seq"), F.max_by("close", "seq"), trimmed]
    by_day = (
        bars.dropna(subset="close")
        .withColumn("close", F.abs("close"))
        .groupBy(*DAY_KEY)
    )
    typical = by_day.agg(array_median(F.array(*estimates)).alias("typical"))
    rolling = F.collect_list("typical").over(DAILY.window.rowsBetween(-2, 2))
    return typical.withColumn(
        "day_level", relative_change(F.col("typical"), array_median(rolling))
    )


def fit_feature_profiles(features: DataFrame, min_bars: int = 100) -> DataFrame:
    """Estimate each feature's centre and scale per code, and market-wide under a null code.

    Both are based on quantiles, so they are robust to outliers in the history. A code gets its own
    statistics for a feature only if it has at least `min_bars` bars with that feature.
    """
    bins = [
        F.rint(clip(F.col(feature) * (_BINS_PER_SCALE / scale), _OVERFLOW_BIN)).cast(
            "int"
        )
        for feature, scale in MIN_FEATURE_SCALES.items()
    ]
    histograms = (
        nan_to_null(features)
        .select("code", F.posexplode(F.array(*bins)).alias("trait_no", "bin"))
        .groupBy("code", "trait_no", "bin")
        .count()
        .dropna(subset="bin")
    )
    quantiles = (
        histograms.groupingSets(
            [["trait_no", "code"], ["trait_no"]], "trait_no", "code"
        )
        .agg(
            F.percentile("bin", _QUANTILES, F.col("count")).alias("at"),
            F.sum("count").alias("bars"),
        )
        .filter(F.col("code").isNull() | (F.col("bars") >= min_bars))
    )
    agg_exprs = []
    for feature_index, (feature, min_scale) in enumerate(MIN_FEATURE_SCALES.items()):
        low, centre, high = (
            F.col("at")[n] * (min_scale / _BINS_PER_SCALE) for n in range(3)
        )
        scale = F.greatest((high - low) / _QUANTILE_SPAN, F.lit(min_scale))
        for name, value in {
            f"{feature}_centre": centre,
            f"{feature}_spread": scale,
        }.items():
            agg_exprs.append(
                F.max(F.when(F.col("trait_no") == feature_index, value)).alias(name)
            )
    return checkpoint(quantiles.groupBy("code").agg(*agg_exprs))


def score_bars(
    features: DataFrame, profiles: DataFrame, threshold: float = 8.0
) -> DataFrame:
    """Score each bar by its largest absolute robust z-score; `reason` names that feature.

    A code without its own profile falls back to the market's; `judged_by` records which was used.
    """
    market_profile = profiles.filter(F.col("code").isNull()).first()

    def get_stat(name: str) -> Column:
        return F.coalesce(name, F.lit(market_profile[name] if market_profile else None))

    def score_feature(name: str) -> Column:
        score = F.abs(F.col(name) - get_stat(f"{name}_centre")) / get_stat(
            f"{name}_spread"
        )
        profile = F.when(F.col(f"{name}_centre").isNull(), "market").otherwise("symbol")
        return F.struct(
            score.alias("score"), F.lit(name).alias("reason"), profile.alias("profile")
        )

    joined = lookup_join(features, profiles, ["code"], "left")
    score = F.coalesce("oddest.score", F.lit(0.0))
    return joined.withColumn(
        "oddest", F.greatest(*map(score_feature, MIN_FEATURE_SCALES))
    ).select(
        "seq",
        "code",
        "ts",
        score.alias("score"),
        F.when(score > 0, F.col("oddest.reason")).alias("reason"),
        (score > threshold).alias("is_anomaly"),
        F.col("oddest.profile").alias("judged_by"),
    )


def score_invalid_bars(bars: DataFrame) -> DataFrame:
    """Score invalid bars with the same columns as `score_bars`; `reason` names the failed rule."""
    constants = {"score": RULE_VIOLATION_SCORE, "is_anomaly": True, "judged_by": "rule"}
    invalid_bars = split_invalid_bars(bars)[1].select("seq", "code", "ts", "reason")
    return invalid_bars.withColumns(
        {name: F.lit(value) for name, value in constants.items()}
    )


def bar_anomaly_scores(bars: DataFrame, feed: DataFrame) -> DataFrame:
    """Fit profiles on the stored bars, then score every `store` bar and distinct `feed` message."""
    sources = {"store": bars, "feed": feed.distinct()}
    features = {source: extract_bar_features(df) for source, df in sources.items()}
    profiles = fit_feature_profiles(features["store"])
    store_scores, feed_scores = (
        score_bars(features[source], profiles)
        .unionByName(score_invalid_bars(df))
        .select(F.lit(source).alias("source"), "*")
        for source, df in sources.items()
    )
    return store_scores.union(feed_scores)
