"""From raw documents to training tokens: five stages, each written as Parquet and read again by the next."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesforge.llm import byte_bpe, decontamination, ngram_join, queries, secret_scan, toxicity
from salesforge.llm.batches import unused


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    return docs.where(toxicity.score(F.col("text"), queries.toxicity_model(spark, sf_dir)) < 0.5)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies, the one with the least id, and one of equal rows."""
    row = unused("row_hash", docs.columns)
    kept = ngram_join.similar_texts(docs).where("leads").select(F.xxhash64("doc_id", "text_hash").alias("kept"))
    known = docs.withColumn(row, F.xxhash64("doc_id", F.xxhash64(F.coalesce("text", F.lit("")))))
    return known.join(kept, known[row] == kept["kept"], "left_semi").dropDuplicates([row]).drop(row)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item or an edited copy of one."""
    row = unused("row_hash", docs.columns)
    # Ids may be missing or repeated, so a row is known by its id and text.
    known = docs.withColumn(row, F.xxhash64("doc_id", F.xxhash64(F.coalesce("text", F.lit("")))))
    copies = decontamination.find_copies(known, queries.table(spark, sf_dir, "benchmark"), doc_key=row).select(F.col(row).alias("copy")).distinct()
    return known.join(copies, known[row] == copies["copy"], "left_anti").drop(row)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; all documents stay."""
    spans = unused("spans", docs.columns)
    found = docs.withColumn(spans, secret_scan.secrets(F.col("text")))
    clean = found.withColumn("text", secret_scan.redacted(F.col("text"), F.col(spans))).drop(spans)
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every text and their number; columns of these names are replaced."""
    ranks = queries.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return docs.withColumn("token_ids", byte_bpe.encode(F.col("text"), ranks)).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("secrets", without_secrets),
    ("token ids", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`. Their results stay in a new folder beside the checkpoints."""
    docs = queries.table(spark, sf_dir, "documents")
    folder = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
