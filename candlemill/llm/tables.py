"""Helpers for reading and sampling corpus tables and staging intermediate results."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.scratch import materialize
from candlemill.session import with_settings

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from a corpus directory using its predefined schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{corpus_dir}/{name}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Repair invalid UTF-8 and replace nulls with empty strings, keeping the column name."""
    return F.coalesce(F.make_valid_utf8(column), F.lit("")).alias(column)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return `text, label` for up to `max_rows` ids sampled from `labels` (`doc_id, label`).

    Sampling is by id hash, so it is deterministic. The limit allows the sample to be broadcast,
    which avoids shuffling the texts. Rows with a null id or label are ignored, and an id with
    several labels gets the maximum.
    """
    by_id = labels.select("doc_id", "label").dropna().groupBy("doc_id")
    sample = (
        by_id.agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return texts.select(sanitize_text(), "label")


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which each action deletes its shuffle files on completion.

    A multi-step job then only needs enough local disk for its largest step.
    """
    return with_settings(spark, {_SHUFFLE_CLEANUP: True})


def stage(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage, where it survives executor loss, and read it back.

    Adaptive query execution can split skewed partitions in any join between two staged tables.
    """
    with shuffle_cleanup(df.sparkSession):
        return materialize(df)
