"""Readers for the job input tables, each with an explicit schema."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill import schemas
from candlemill.filesystem import FileSystem
from candlemill.operators.universe import flatten_category_maps
from candlemill.sources.table import empty_dataframe
from candlemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# If set to a warehouse path, `minute_bars` is read from that warehouse's minute store instead.
WAREHOUSE_SETTING = "spark.candlemill.warehouse"

TABLE_SCHEMAS = {
    "minute_bars": schemas.MINUTE_BARS,
    "feed_bars": schemas.MINUTE_BARS,
    "minute_csv_lines": schemas.TEXT_LINES,
    "legacy_folder_lines": schemas.TEXT_LINES,
    "fetch_responses": schemas.REPLIES,
    "contract_catalog": schemas.CONTRACTS,
    "categories": schemas.CATEGORIES,
    "category_files": schemas.CATEGORY_FILES,
}


@dataclass(frozen=True)
class Inputs:
    """A folder with one Parquet file or folder, `NAME.parquet`, per table in `TABLE_SCHEMAS`."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    @property
    def minute_bars(self) -> DataFrame:
        """Raw minute bars: an append-only log where `seq` is unique and gives the arrival order."""
        if warehouse_root := self.spark.conf.get(WAREHOUSE_SETTING, None):
            return Warehouse(self.spark, warehouse_root).minutes.read()
        return self.table("minute_bars")

    @property
    def feed(self) -> DataFrame:
        """Messages received from the broker feed. Rows with the same `seq` are duplicates."""
        return self.table("feed_bars")

    @property
    def file_lines(self) -> DataFrame:
        """A folder of CSV files, archived as one row per line."""
        return self.table("minute_csv_lines")

    @property
    def replies(self) -> DataFrame:
        """The broker's raw responses to past download requests."""
        return self.table("fetch_responses")

    @property
    def contracts(self) -> DataFrame:
        return scan_contracts(self.spark, self.path("contract_catalog"))

    @property
    def categories(self) -> DataFrame:
        """The category map in force: the table, or else the file `categories.json5`."""
        if FileSystem(self.spark, self.path("categories")).exists(
            self.path("categories")
        ):
            return self.table("categories")
        return scan_categories(self.spark, f"{self.folder}/categories.json5")


def scan_contracts(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the broker's contract catalog from Parquet, ORC, JSON Lines or CSV with a header."""
    reader = spark.read.schema(schemas.CONTRACTS).format(file_format)
    if file_format == "csv":
        reader = reader.options(
            header=True, enforceSchema=False, multiLine=True, escape='"'
        )
    return reader.load(path, mode="FAILFAST")


def scan_categories(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON5 category map as `exchange, category, label` rows.

    A missing file yields an empty map, which excludes nothing. An unreadable file raises an error,
    because treating it as empty would include every derivative in the universe.
    """
    filesystem = FileSystem(spark, path)
    if not filesystem.exists(path):
        log.warning("no category map at %s; no category is excluded", path)
        return empty_dataframe(spark, schemas.CATEGORIES)
    raw_df = spark.read.text(path, wholetext=True)
    entries = flatten_category_maps(
        raw_df.select(F.lit(path), "value").toDF("file_name", "body")
    )
    if entries.filter(F.col("status") != "unreadable").isEmpty():
        raise ValueError(f"{path} is not a JSON5 map of exchange, category and label")
    return entries.filter(F.col("status") == "ok").select(
        "exchange", "category", "label"
    )
