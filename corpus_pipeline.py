"""A training corpus from raw documents, in stages that each build on the last one's table.

Low-quality documents go, then all but one of each group of near duplicates, then those
that hold benchmark items; what is left is mixed to the sources' weights and dealt into
shuffled shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm import decontamination, mixing, quality, sharding, simhash
from ledgerframe.llm.jobs import SHARDS
from ledgerframe.llm.storage import materialise


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them: repeated, once, or not at all."""
    packed = docs.select(F.struct("*").alias("doc"), "doc_id", "source", mixing.word_count("text").alias("size"))
    copies = F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))
    return mixing.mix(packed).select("doc", copies).select("doc.*")


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All rows in random order, with their shard and their slot in it."""
    return sharding.shuffle_to_shards(docs, SHARDS)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each stage's table is written."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
