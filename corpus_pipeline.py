"""Pipeline that turns a raw corpus into packed training sequences.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the corpus folder with the
labels and the benchmark. All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm.decontamination import drop_contaminated
from candlemill.llm.line_dedup import find_duplicate_lines, remove_lines
from candlemill.llm.queries import toxicity_model, training_pieces
from candlemill.llm.simhash import drop_near_duplicates
from candlemill.llm.tables import read_table, stage
from candlemill.llm.toxicity import drop_toxic


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus and its labels.

    Each row is scored on its text alone. Null and empty texts are kept.
    """
    corpus, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, toxicity_model(corpus, labels))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and recompute `n_chars`.

    Documents left with only blank lines are dropped. Texts that were already null or blank are
    kept, as are rows with a null id. Duplicate rows have the same lines removed.
    """
    deduplicated = remove_lines(docs, find_duplicate_lines(docs), drop_emptied=True)
    return deduplicated.withColumn("n_chars", F.length("text").cast("long"))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash group, by smallest id. Null and empty texts form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per packed chunk with its token ids. Empty text yields only the EOS token."""
    return training_pieces(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", dedup_lines),
    ("simhash_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the corpus, writing each result to shared storage for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
