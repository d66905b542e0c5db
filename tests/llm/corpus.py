"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba ker mi sto lan du pre vo tin sa gor el fu nim ra che os wil".split()
# Names that the operators use for their own output and intermediate columns.
CLASHING_COLUMNS = (
    "row",
    "lines",
    "line",
    "repeats",
    "count",
    "score",
    "label",
    "node",
    "root",
    "bucket",
    "fingerprint",
    "component_id",
    "pool",
    "rank",
    "item_id",
    "start",
    "learn",
    "odd.name",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate text from synthetic words. Texts with different seeds share no passages."""
    rng = random.Random(f"prose {seed}")
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def make_df(
    spark: SparkSession, rows: list[tuple], **column_types: pa.DataType
) -> DataFrame:
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(column_types)))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of `doc_id, text` rows with `CLASHING_COLUMNS` added."""
    return with_clashing_columns(
        make_df(spark, rows, doc_id=pa.int64(), text=pa.string())
    ).repartition(3)


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return null, empty, blank, non-ASCII and very long texts, a duplicate row and a null id."""
    texts = [
        None,
        "",
        " \n\t ",
        "Ünï 𝒳 東京 — ẞ x",
        generate_text(-1, 30_000),
        generate_text(-2, 40),
    ]
    rows = list(enumerate(texts, first_id))
    return [*rows, rows[-1], (None, generate_text(-3, 40))]


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a null-safe sort order."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)
