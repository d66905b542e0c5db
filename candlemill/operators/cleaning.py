"""Filter out and report invalid minute bars."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.validity import (
    drop_reason,
    has_zero,
    is_inconsistent,
    reject_label,
)
from candlemill.schemas import BAR_VALUES

REPORT_SAMPLES = 2


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns, since Spark orders NaN above every number."""
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns({name: F.nanvl(name, F.lit(None)) for name in double_cols})


def drop_null_timestamps(bars: DataFrame) -> DataFrame:
    return bars.filter(F.col("ts").isNotNull())


def drop_zero_rows(bars: DataFrame, columns: Sequence[str] = BAR_VALUES) -> DataFrame:
    """Drop bars in which any of `columns` is zero.

    For bars parsed from files, the `has_zero` flag computed from all raw fields takes precedence.
    """
    existing_flag = F.col("has_zero") if "has_zero" in bars.columns else F.lit(None)
    return bars.filter(~F.coalesce(existing_flag, has_zero(columns))).drop("has_zero")


def flag_invalid_bars(bars: DataFrame) -> DataFrame:
    """Drop bars with a null timestamp or zero value, and flag inconsistent ones as `is_invalid`."""
    nonzero_bars = drop_zero_rows(drop_null_timestamps(bars))
    return nan_to_null(nonzero_bars).withColumn("is_invalid", is_inconsistent())


def filter_valid_bars(bars: DataFrame) -> DataFrame:
    """Return the bars that pass every validation rule. Nulls and duplicates may remain."""
    return flag_invalid_bars(bars).filter(~F.col("is_invalid")).drop("is_invalid")


def filter_invalid_bars(bars: DataFrame) -> DataFrame:
    return flag_invalid_bars(bars).filter("is_invalid").drop("is_invalid")


def split_invalid_bars(bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid bars and the rejected bars, the latter with a rejection `reason`."""
    flagged = nan_to_null(bars).withColumn("reason", drop_reason())
    return filter_valid_bars(bars), flagged.filter(F.col("reason").isNotNull())


def get_first_rejects(rejected: DataFrame, limit: int = REPORT_SAMPLES) -> DataFrame:
    """Return each code's first rejects by arrival. Spark applies the limit before the shuffle."""
    row_no = F.row_number().over(Window.partitionBy("code").orderBy("seq"))
    return rejected.withColumn("place", row_no).filter(F.col("place") <= limit)


def quality_report(rejected: DataFrame, max_samples: int = REPORT_SAMPLES) -> DataFrame:
    """Count rejected bars per code and list the first few as searchable labels.

    Scans the `code`, `ts` and `seq` columns of `rejected` twice.
    """
    ranked_label = F.struct("place", reject_label().alias("label"))
    labels = (
        get_first_rejects(rejected, max_samples)
        .groupBy("code")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(ranked_label))["label"], ", "
            ).alias("labels")
        )
    )
    counts = rejected.groupBy("code").agg(F.count("*").alias("bad_count"))
    is_truncated = F.col("bad_count") > max_samples
    return counts.join(labels, "code").select(
        "code",
        "bad_count",
        F.concat("labels", F.when(is_truncated, "...").otherwise("")).alias("samples"),
        is_truncated.alias("truncated"),
    )
