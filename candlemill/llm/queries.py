"""Queries that run each operator with production settings, as functions of `(spark, folder)`.

`folder` contains the corpus tables described by `candlemill.llm.tables.SCHEMAS`. Where a result
can be expressed in SQL, a constant next to the query holds a reference implementation in DuckDB's
dialect, which is not designed to scale.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm import secret_scan, toxicity
from candlemill.llm.class_lm import score_documents
from candlemill.llm.decontamination import find_contamination
from candlemill.llm.embedding_dedup import embedding_components
from candlemill.llm.html_text import main_text
from candlemill.llm.importance import importance_resample
from candlemill.llm.line_dedup import find_duplicate_lines, remove_lines
from candlemill.llm.packing import pack_documents
from candlemill.llm.simhash import simhash_components
from candlemill.llm.tables import sample_labelled_texts, read_table

# Maximum number of high-quality documents used to fit the target model in `quality_sample`.
MAX_TARGET_DOCS = 100_000
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of its fixed-rule matches."""
    docs = read_table(spark, folder, "documents")
    model = secret_scan.train_randomness_model(secret_scan.bootstrap_samples(docs))
    fixed_kinds = [rule.kind for rule in secret_scan.FIXED_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
        )

    return secret_scan.find_secrets(docs, model).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in fixed_kinds
        ),
        F.sha2(format_spans(filter_spans(*fixed_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size(filter_spans(secret_scan.MODEL_RULE.kind))
        .cast("long")
        .alias("n_random"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate lines from each document and report the source of each removed line."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    deduped = remove_lines(docs, find_duplicate_lines(docs), report="removed")
    return deduped.withColumn("n_removed", F.size("removed").cast("long"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate count, its connected component, and whether to keep it."""
    components = embedding_components(read_table(spark, folder, "embeddings"))
    return components.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


EMBEDDING_GROUPS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable AS a, usable AS b
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.9),
reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON reached.other = links.vec_id)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other) AS component_id, vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's importance weight and whether it was sampled.

    The target distribution is the documents labelled high quality. The sampling fraction equals
    their share of the labelled documents.
    """
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").withColumnRenamed("quality", "label")
    positive_rate = labels.agg(F.coalesce(F.avg("label"), F.lit(1.0))).first()[0]
    target = sample_labelled_texts(
        docs, labels.filter(F.col("label") == 1), MAX_TARGET_DOCS
    )
    return importance_resample(docs, target, round(positive_rate * docs.count()))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and its near-duplicate group."""
    components = simhash_components(read_table(spark, folder, "documents"))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    pages = read_table(spark, folder, "pages")
    texts = pages.select("page_id", "url", main_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a class-based language model, holding a tenth out of training."""
    return score_documents(
        read_table(spark, folder, "documents"), held_out=_assign_fold(10) == 0
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity, holding a third of the labels out of training."""
    docs = read_table(spark, folder, "documents")
    score = toxicity_model(docs, read_table(spark, folder, "labels")).score("text")
    scored = docs.select(
        "doc_id", _label_is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each (document, benchmark item) pair where the document contains the item."""
    docs = read_table(spark, folder, "documents")
    return find_contamination(docs, read_table(spark, folder, "benchmark"))


BENCHMARK_LEAKS_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents),
shingles AS (
    SELECT DISTINCT is_item, id, unnest(list_transform(
        range(greatest(len(w) - 4, least(len(w), 1))), lambda i: w[i + 1 : i + 5])) AS shingle
    FROM (SELECT *, regexp_extract_all(lower(text), '[\pL\pN]+') AS w FROM texts)),
items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS item_size
    FROM shingles WHERE is_item)
SELECT id AS doc_id, item_id, count(*) AS shared, item_size, shared / item_size AS containment
FROM shingles JOIN items USING (shingle) WHERE NOT is_item
GROUP BY id, item_id, item_size HAVING containment >= 0.8
"""


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the placement of each document piece, with a checksum instead of its token ids."""
    return training_pieces(read_table(spark, folder, "documents")).drop("token_ids")


def training_pieces(docs: DataFrame) -> DataFrame:
    """Pack `docs` using the tokenizer in `$TOKENIZER_DIR`, and checksum each piece's token ids."""
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(docs, tokenizer_path, END_OF_DOCUMENT_ID).select(
        *(
            "doc_id",
            "start",
            "length",
            F.crc32("token_ids").alias("ids_crc32"),
            "doc_tokens",
        ),
        *("sequence_id", "offset", "cost", "token_ids"),
    )


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train a model on the `toxic` column of `labels`, excluding the held-out third."""
    train_labels = labels.filter(~_label_is_held_out()).select(
        "doc_id", F.col("toxic").alias("label")
    )
    return toxicity.train_toxicity_model(docs, train_labels)


def _label_is_held_out() -> Column:
    return _assign_fold(3) == 1


def _assign_fold(n_folds: int) -> Column:
    """Assign each `doc_id` to a fold by CRC32, so that other systems can reproduce the split."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
