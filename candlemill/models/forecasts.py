"""Next-day forecasts: one model over all symbols, trained before a cut-off and scored after it.

Features are computed from earlier days only, to avoid look-ahead bias.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.prices import clip, null_to_zero
from candlemill.functions.windows import DAILY
from candlemill.schemas import DAY_KEY
from candlemill.scratch import materialize

WARM_UP_DAYS = 20


def _train_test_split(
    daily_bars: DataFrame,
    columns: Mapping[str, Column],
    features: list[Column],
    holdout_start: date,
) -> tuple[DataFrame, DataFrame]:
    """Split the days after each code's warm-up period into training and holdout sets."""
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    examples = daily_bars.select(
        *DAY_KEY, *aliased_columns, F.array(*features).alias("features")
    )
    examples = materialize(DAILY.from_row(examples, WARM_UP_DAYS + 1))
    examples = examples.withColumn("features", array_to_vector("features"))
    is_training = F.col("trade_date") < F.lit(holdout_start)
    return examples.filter(is_training), examples.filter(~is_training)


def forecast_volume(daily_bars: DataFrame, holdout_start: date) -> DataFrame:
    """Forecast `actual`, defined as ln(1 + volume), for each holdout day.

    A ridge regression predicts the deviation from the 20-day mean, using the deviations of recent
    lags and of shorter and longer means. This puts high- and low-volume symbols on the same scale.
    The two naive forecasts, `prev_actual` and `mean_20`, are returned for comparison.
    """
    actual = F.log1p("volume")
    baseline = F.avg("actual").over(DAILY.previous_rows(WARM_UP_DAYS))
    predictors = [
        *(DAILY.previous("actual", lag) for lag in (1, 2, 3)),
        *(F.avg("actual").over(DAILY.previous_rows(length)) for length in (5, 60)),
        F.avg("actual").over(DAILY.before),
    ]
    columns = {
        "actual": F.col("actual"),
        "prev_actual": predictors[0],
        "mean_20": baseline,
    }
    training, holdout = _train_test_split(
        daily_bars.withColumn("actual", actual),
        columns,
        [predictor - baseline for predictor in predictors],
        holdout_start,
    )
    if training.isEmpty():
        scored = holdout.withColumn("prediction", F.lit(0.0))
    else:
        labelled = training.withColumn("label", F.col("actual") - F.col("mean_20"))
        scored = (
            LinearRegression(solver="normal", regParam=1e-3)
            .fit(labelled)
            .transform(holdout)
        )
    predicted = F.greatest(F.col("mean_20") + F.col("prediction"), F.lit(0.0))
    return scored.select(
        *DAY_KEY, "actual", predicted.alias("predicted"), "prev_actual", "mean_20"
    )


def forecast_direction(
    daily_bars: DataFrame, holdout_start: date, penalty: float = 0.005
) -> DataFrame:
    """Predict the probability `p_up` that each holdout day closes above the previous close.

    Fits a logistic regression on the previous close's percentage deviation from the close before it
    and from its 5- and 20-day means. `penalty` is the L2 coefficient relative to the mean loss.
    The result is empty unless the training set contains both classes.
    """
    prev_close = DAILY.previous("close")
    refs = [
        DAILY.previous("close", 2),
        *(
            F.avg("close").over(DAILY.previous_rows(length))
            for length in (5, WARM_UP_DAYS)
        ),
    ]
    features = [
        clip(100 * null_to_zero(F.try_divide(prev_close, ref) - 1), 10.0)
        for ref in refs
    ]
    columns = {"went_up": F.col("close") > prev_close}
    training, holdout = _train_test_split(daily_bars, columns, features, holdout_start)
    if training.select("went_up").distinct().count() < 2:
        return holdout.select(*DAY_KEY, "went_up", F.lit(0.5).alias("p_up")).limit(0)

    regression = LogisticRegression(
        regParam=2 * penalty, standardization=False, tol=1e-12
    )
    model = regression.fit(
        training.withColumn("label", F.col("went_up").cast("double"))
    )
    p_up = vector_to_array("probability")[1]
    return model.transform(holdout).select(*DAY_KEY, "went_up", p_up.alias("p_up"))
