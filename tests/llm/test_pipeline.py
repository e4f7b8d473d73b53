"""The corpus pipeline over a small folder of tables."""

import os

import corpus_pipeline


def test_stages_keep_columns_and_shards_are_whole(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = stage(spark, docs, sf001)
        docs = docs.cache()
        if name != "shards":
            assert docs.columns == columns
        assert 0.7 * before < docs.count() < 1.3 * before
    shards = docs.groupBy("shard").agg({"slot": "max", "*": "count"}).collect()
    assert len(shards) == 24 and all(r["max(slot)"] == r["count(1)"] - 1 for r in shards)


def test_mixing_keeps_columns_of_any_name(spark):
    docs = spark.createDataFrame([(k, "a b c", "s", "mine", "mine", "mine", "mine") for k in range(30)], ["doc_id", "text", "source", "target", "_row", "copies", "size"])
    found = corpus_pipeline.mix_sources(spark, docs, "")
    assert found.columns == docs.columns and found.exceptAll(docs).isEmpty() and found.count() == 30
