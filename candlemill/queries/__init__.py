"""Every job and report as a function of `(spark, folder)` that returns a DataFrame.

`folder` holds the input tables, as described in `candlemill.sources.inputs.Inputs`. Jobs that write
get a fresh warehouse in the session's checkpoint folder, so a query never modifies its input.

Where a result can be expressed in SQL, a constant next to the query holds reference DuckDB SQL,
written for clarity rather than scale. The tests compare each query with its reference SQL.
"""

from datetime import date, datetime

from pyspark.sql import SparkSession

# Queries use a fixed run time for reproducibility, unless this session setting overrides it.
# The jobs themselves take the time as an argument.
RUN_TIME_SETTING = "spark.candlemill.asOf"
DEFAULT_RUN_TIME = datetime(2026, 6, 30, 15)


def get_run_time(spark: SparkSession) -> datetime:
    return datetime.fromisoformat(
        spark.conf.get(RUN_TIME_SETTING, DEFAULT_RUN_TIME.isoformat())
    )


def get_holdout_start(spark: SparkSession) -> date:
    """Return the first day of the run's month. That month is held out from model training."""
    return get_run_time(spark).date().replace(day=1)
