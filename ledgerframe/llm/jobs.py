"""Ready-to-run jobs over a folder of text tables, each an operator with its usual settings.

Every function takes ``(spark, folder)``, where ``folder`` holds ``<table>.parquet``, and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm import alignment, decontamination, language, mixing, quality, repeats, sharding, simhash, topk, toxicity, urls

SHARDS = 24
#: Hosts and paths that are let in or kept out; the longest fitting one holds.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that the quality classifier keeps, with its score."""
    scored = quality.score_quality(_table(spark, folder, "documents"))
    return scored.where("quality >= 0.5").select(F.col("id").alias("doc_id"), "quality")


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 chance, by a model of four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return language.score_texts(_table(spark, folder, "documents"), held_out).withColumnRenamed("id", "doc_id")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a uniform shuffle over 24 shards of equal row counts."""
    text = F.col("text").cast("binary")
    docs = _table(spark, folder, "documents").select("doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"), F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"))
    placed = sharding.shuffle_to_shards(docs, SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items: which, how closely, and where."""
    held = decontamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return held.toDF("doc_id", "item_id", "edits", "stop")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's verdict by the listed hosts and paths."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.match_rules(_table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once strings of 50 bytes seen in earlier ones are cut."""
    cut = repeats.remove_repeats(_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"])
    return cut.select(F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", mixing.word_count("text").alias("size"))
    return mixing.mix(docs).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    return topk.top_products(_table(spark, folder, "embeddings"), "id % 50 = 0")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from three quarters of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scored = toxicity.score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"), ~held_out)
    return scored.select(F.col("id").alias("doc_id"), "score").select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def tokenizer_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How two public tokenizers cut every document, and how common the links between their tokens are."""
    found = alignment.aligned_tokens(_table(spark, folder, "documents"), tokenizers)
    return found.select(F.col("id").alias("doc_id"), F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
