"""The output tables of all batch jobs, stored under one root folder."""

from pyspark.sql import DataFrame, SparkSession

from candlemill import schemas
from candlemill.schemas import DAY_KEY
from candlemill.scratch import scratch_path
from candlemill.sources.minute_store import MinuteStore
from candlemill.sources.table import Table


class Warehouse:
    """The tables under `root`. A table that has never been written reads as empty.

    If given, `history` is the initial data of the minute store; see `MinuteStore`.
    """

    def __init__(
        self, spark: SparkSession, root: str, history: DataFrame | None = None
    ):
        self.spark = spark
        self.root = root
        self.tables: dict[str, Table] = {}

        # Bars, symbol names, and the category mapping used by the last download.
        self.minutes = MinuteStore(spark, f"{root}/minute_bars", history)
        self.daily = self._table("daily_bars", schemas.DAILY_BARS, key=DAY_KEY)
        self.names = self._table(
            "symbol_names", schemas.SYMBOL_NAMES, file_format="json"
        )
        self.categories = self._table("categories", schemas.CATEGORIES)
        self.clean_bars = self._table("clean_bars", schemas.MINUTE_BARS)
        self.merged_bars = self._table(
            "merged_bars", schemas.MERGED_BARS, key=DAY_KEY, key_is_unique=False
        )
        self.file_bars = self._table("file_bars", schemas.FILE_BARS)
        self.reply_bars = self._table("reply_bars", schemas.REPLY_BARS)

        # Rejected and quarantined input.
        self.dropped_bars = self._table("dropped_bars", schemas.DROPPED_BARS)
        self.untimed_bars = self._table("untimed_bars", schemas.MINUTE_BARS)
        self.quarantined_lines = self._table("quarantined_lines", schemas.TEXT_LINES)
        self.refused_replies = self._table("refused_replies", schemas.REFUSED_REPLIES)

        # Reports.
        self.quality_report = self._table("quality_report", schemas.QUALITY_REPORT)
        self.file_quality = self._table("file_quality", schemas.QUALITY_REPORT)
        self.damaged_files = self._table("damaged_files", schemas.DAMAGED_FILES)
        self.empty_fetches = self._table("empty_fetches", schemas.EMPTY_FETCHES)
        self.run_summary = self._table("run_summary", schemas.RUN_SUMMARY)
        self.run_failures = self._table("run_failures", schemas.RUN_FAILURES)
        self.traffic = self._table("traffic", schemas.TRAFFIC)
        self.file_downloads = self._table("file_downloads", schemas.FILE_DOWNLOADS)
        self.daily_file_checks = self._table(
            "daily_file_checks", schemas.DAILY_FILE_CHECKS
        )

    @classmethod
    def temporary(
        cls, spark: SparkSession, history: DataFrame | None = None
    ) -> "Warehouse":
        """Create a warehouse in the session's checkpoint folder, for a dry run."""
        return cls(spark, scratch_path(spark, "warehouse"), history)

    def contents(self) -> dict[str, DataFrame]:
        """Return a DataFrame for each table that has been written, keyed by table name."""
        dfs_by_name = {
            name: table.read() for name, table in self.tables.items() if table.batches()
        }
        if self.minutes.exists():
            dfs_by_name["minute_bars"] = self.minutes.read_flagged()
        return dfs_by_name

    def _table(self, name: str, schema: str, **options) -> Table:
        self.tables[name] = Table(self.spark, f"{self.root}/{name}", schema, **options)
        return self.tables[name]
