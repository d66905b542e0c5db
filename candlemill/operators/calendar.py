"""The trading calendar, derived from the dates on which any symbol has data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def build_trading_calendar(daily_bars: DataFrame) -> DataFrame:
    """Return each distinct `trade_date` with its number, adjacent sessions and later session count.

    With at most 366 narrow rows a year, the calendar is safe to sort in a single partition and to
    broadcast regardless of the input size.
    """
    date_window = Window.orderBy("trade_date")
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    session_no = F.row_number().over(date_window).cast("long")
    dates = daily_bars.select("trade_date").distinct()
    return F.broadcast(
        dates.select(
            "trade_date",
            session_no.alias("session_no"),
            F.lag("trade_date").over(date_window).alias("previous_session"),
            F.lead("trade_date").over(date_window).alias("next_session"),
            (F.count("*").over(full_window) - session_no).alias("later_sessions"),
        )
    )
