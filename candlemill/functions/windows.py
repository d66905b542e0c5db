"""Window frames and time series specs for per-symbol calculations."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


@dataclass(frozen=True)
class SeriesSpec:
    """Window definition for series partitioned by `keys` and ordered by `order`."""

    keys: tuple[str, ...]
    order: str

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(self.order)

    @property
    def whole(self) -> WindowSpec:
        return self.window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    @property
    def before(self) -> WindowSpec:
        return preceding_rows_window(self.window)

    @property
    def so_far(self) -> WindowSpec:
        return cumulative_window(self.window)

    def last_rows(self, count: int) -> WindowSpec:
        """Return a trailing window of `count` rows, including the current row."""
        return self.window.rowsBetween(1 - count, Window.currentRow)

    def previous_rows(self, count: int) -> WindowSpec:
        """Return a window of the `count` rows preceding the current row."""
        return self.window.rowsBetween(-count, -1)

    def row_no(self) -> Column:
        return F.row_number().over(self.window)

    def previous(self, value: Column | str, offset: int = 1) -> Column:
        return F.lag(value, offset).over(self.window)

    def following(self, value: Column | str, offset: int = 1) -> Column:
        return F.lead(value, offset).over(self.window)

    def from_row(self, df: DataFrame, start_row: int) -> DataFrame:
        """Keep each series from row `start_row` (1-based) onward, skipping a window's warm-up."""
        numbered = df.withColumn("_row_no", self.row_no())
        return numbered.filter(F.col("_row_no") >= start_row).drop("_row_no")


# These window partitions stay small regardless of a code's raw row count: one row per date, one row
# per timestamp within a day, and one row per timestamp within a segment of the code's history.
DAILY = SeriesSpec(("code",), "trade_date")
INTRADAY = SeriesSpec(("code", "trade_date"), "ts")
SEGMENTED = SeriesSpec(("code", "segment"), "ts")
