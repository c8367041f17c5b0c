"""Jobs over the tables in a folder: `documents` (doc_id, text), `labels` (doc_id, quality, toxic), `benchmark` (item_id, text).

Each job reads its tables whole and returns a row for each document, pair or finding.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesforge.llm import byte_bpe, decontamination, importance_resampling, license_scan, maxent_lm, ngram_join, order_minhash, secret_scan, target_resampling, token_counts, toxicity


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of a folder. Sets a checkpoint folder where the session has none."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        if (shared := spark.conf.get("spark.checkpoint.dir", None)) is None and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(shared or os.path.join(os.environ.get("TMPDIR", "/tmp"), "salesforge-checkpoints"))
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> bytes:
    """A small vocabulary file of the folder that TOKENIZER_DIR names, read once and sent with the tasks."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def fold(folds: int, key: str = "doc_id") -> Column:
    """A fixed fold of a document, from its id as text. A null id is in no fold."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds)), F.lit(-1))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies of every document."""
    return ngram_join.similar_texts(table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of documents that state a licence."""
    return license_scan.find_licenses(table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Order-sensitive fingerprints of all documents and of copies whose second half comes from the next document."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, folder, "documents").select(
        "doc_id", F.xxhash64(text).alias("_tie"), F.length(text).cast("long").alias("n_chars"),
        order_minhash.fingerprint(F.col("text")).alias("fingerprint"), order_minhash.packed(F.col("text")).alias("packed"),
    )
    bins = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows, following = order_minhash.in_following_order(docs, "doc_id", bins)
    rows = rows.withColumn("next_packed", F.lead("packed").over(following)).withColumn("next", F.lead("fingerprint").over(following)).where(~F.col("_copy"))
    found = rows.withColumn("edited", order_minhash.with_second_half_of(F.col("packed"), F.col("next_packed"))).select(
        "doc_id", "n_chars", "fingerprint", "next", F.sha2("edited", 256).alias("edited_sha256"), order_minhash.fingerprint(F.col("edited")).alias("edited_fingerprint")
    )
    near = order_minhash.likeness
    return found.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", near(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"), near(F.col("fingerprint"), F.col("next")).alias("near_next"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Places of keys, passwords and other secrets in every document."""
    found = table(spark, folder, "documents").select("doc_id", secret_scan.secrets(F.col("text")).alias("found"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s["kind"] != "guess")
    return found.select("doc_id", *map(count, ("assign", "access", "hex", "guess")), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def document_token_ids(spark: SparkSession, folder: str, ranks: str = "byte_bpe_multi_50k.tiktoken") -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    file = tokenizer_file(ranks)
    coded = table(spark, folder, "documents").select("doc_id", byte_bpe.encode(F.col("text"), file).alias("ids"))
    coded = coded.withColumn("decoded", byte_bpe.decode(F.col("ids"), file))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, folder: str, model: str = "piece_bpe_32k.model", limit: int = 4096) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of `limit` tokens."""
    counted = table(spark, folder, "documents").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), token_counts.count_tokens(F.col("text"), tokenizer_file(model)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn by how much they read like the labelled good ones; as large a share as is good among the labelled."""
    labels = table(spark, folder, "labels").where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    good = labels.agg(F.avg("quality")).first()[0] or 0.0
    chosen, _ = toxicity.sampled(labels.where("quality = 1").select("doc_id"), "doc_id")
    docs = table(spark, folder, "documents").select("doc_id", "text")
    ratios = importance_resampling.ratios(docs.join(F.broadcast(chosen.withColumn("good", F.lit(True))), "doc_id", "left"))
    weighed = docs.select("doc_id", importance_resampling.log_weight(F.col("text"), ratios).alias("log_weight"))
    weighed = weighed.withColumn("sample_key", F.col("log_weight") + importance_resampling.gumbel(F.col("doc_id"))).checkpoint()
    return importance_resampling.largest(weighed, "sample_key", "doc_id", round(good * weighed.count()))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document; a seventh of them is held out from training."""
    docs = table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", fold(7) == 2)
    model = maxent_lm.train(docs.where(~F.col("held_out")))
    scored = maxent_lm.score(docs, model, ["doc_id", "held_out"])
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def toxicity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Weights learned from the labelled documents outside the held-out fifth."""
    labels = table(spark, folder, "labels").where("toxic in (0, 1)").where(fold(5) > 0).select("doc_id", "toxic").distinct()
    chosen, count = toxicity.sampled(labels, "doc_id")
    return toxicity.train(table(spark, folder, "documents").select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), label="toxic", rows=count)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is toxic."""
    scored = table(spark, folder, "documents").select("doc_id", (fold(5) == 0).alias("held_out"), toxicity.score(F.col("text"), toxicity_model(spark, folder)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item or an edited copy of one."""
    return decontamination.find_copies(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def target_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by how much they read like the benchmark's texts; every document with its score."""
    return target_resampling.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
