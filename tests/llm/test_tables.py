"""Operators on vectors, pages and chat logs, and the job modules."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from ledgerframe.llm import chat, topk, urls


def test_top_products_match_full_scores(spark):
    rng = np.random.default_rng(5)
    vectors = [(k, [float(x) for x in rng.normal(size=12) * (1 + k % 5)]) for k in range(300)]
    vectors += [(300 + k, vectors[7][1]) for k in range(40)]
    odd = [(400, None), (401, [1.0, None]), (402, [math.nan] * 12), (403, [math.inf] * 12), (404, []), (0, vectors[0][1])]
    table = spark.createDataFrame([(*v, 1) for v in vectors + odd], "vec_id long, embedding array<double>, score int").repartition(4)
    found = topk.top_products(table, "id % 20 = 0").collect()
    whole = np.floor(256 * np.array([v for _, v in vectors])).astype(int)
    for q in range(0, 340, 20):
        scores = whole @ whole[q]
        best = sorted((k for k in range(340) if k != q), key=lambda k: (-scores[k], k))[:5]
        assert sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q) == [(n, k, scores[k]) for n, k in enumerate(best, 1)]
    assert len(found) == 17 * 5
    assert topk.top_products(table.limit(0), "id % 20 = 0").count() == 0
    assert topk.top_products(table.where("vec_id in (1, 2, 400)"), "id = 1").count() == 1


def test_large_products_are_exact(spark):
    rng = np.random.default_rng(6)
    vectors = {k: [int(x) for x in rng.integers(10**6, 10**7, 9)] for k in range(60)}
    table = spark.createDataFrame([(k, [float(x) for x in v]) for k, v in vectors.items()], "vec_id long, embedding array<double>")
    for r in topk.top_products(table, "id % 10 = 0", scale=16).collect():
        product = sum(256 * a * b for a, b in zip(vectors[r["query_id"]], vectors[r["vec_id"]], strict=True))
        better = sum(sum(256 * a * b for a, b in zip(vectors[r["query_id"]], v, strict=True)) > product for k, v in vectors.items() if k != r["query_id"])
        assert (r["score"], r["rank"]) == (product, better + 1)


def test_short_vectors_are_not_scored():
    rng = np.random.default_rng(7)
    vectors = rng.integers(-99, 99, (8192, 16)) * np.where(np.arange(8192) < 512, 100, 1)[:, None]
    first = topk.Search(np.arange(20), vectors[:20], np.eye(16), 5)
    first.offer(np.arange(8192), vectors)
    again = topk.Search(np.arange(20), vectors[:20], np.eye(16), 5, first.scores[:, -1])
    again.offer(np.arange(8192), vectors)
    assert (first.scores == again.scores).all() and first.scored == again.scored == 20 * 512
    short = topk.Search(np.arange(20), vectors[:20], np.eye(16), 5, first.scores[:, -1])
    short.offer(np.arange(512, 8192), vectors[512:])
    assert short.scored == 0


def test_longest_rule_wins(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/x", "block"), ("b.a.com", "/x", "allow"), ("a.com", None, "allow"), (None, "/", "block"), ("", "/", "block")], "host string, path string, verdict string")
    want = {
        "http://A.com/x1?q": ("a.com", "/x1", "a.com/x", "block"),
        "https://b.a.com/xy#t": ("b.a.com", "/xy", "b.a.com/x", "allow"),
        "http://ba.com": ("ba.com", "", None, "none"),
        "http://ba.com/": ("ba.com", "/", "com/", "allow"),
        "http://a.com?x://y/x": ("a.com", "", "a.com", "allow"),
        "http:///x": ("", "/x", None, "none"),
        "a.com/x": ("", "", None, "none"),
        "": ("", "", None, "none"),
        None: ("", "", None, "none"),
    }
    pages = spark.createDataFrame([(u, "old", 1) for u in want] + [(None, "old", 2)], "url string, rule string, best long")
    found = urls.match_rules(pages, rules, otherwise="none").collect()
    assert len(found) == 10
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found} == want
    assert urls.match_rules(pages, rules.limit(0)).where("verdict = 'allow' and rule is null").count() == 10


def test_listed_urls_are_found_however_they_are_written(spark):
    listed = spark.createDataFrame([("https://Example.com",), ("http://a.org/x?q=1#top",), ("http://a.org/x?q=1",), (None,), ("no url",)], "url string")
    want = {
        "http://www.example.com:80/": True, "https://user@EXAMPLE.com./#t": True, "http://example.com/x": False, "http://a.org/x": False,
        "https://a.org:443/x?q=1": True, "http://a.org/X?q=1": False, "http://a.org:8080/x?q=1": False, "": False, "example.com": False, None: False,
    }
    pages = spark.createDataFrame([(u, k, "mine") for k, u in enumerate(want)] * 2, "url string, best int, name string")
    found = urls.match_urls(pages, listed)
    assert found.columns == ["url", "best", "name", "listed"] and found.count() == 20
    assert {r["url"]: r["listed"] for r in found.collect()} == want
    assert urls.match_urls(pages, listed.limit(0)).where("listed").count() == 0


def test_filter_never_misses_a_key():
    keys = np.random.default_rng(6).integers(0, 1 << 63, 20_000, dtype=np.uint64)
    bloom = urls.BlockedBloom(300)
    bloom.add(keys[:10_000])
    assert bloom.might_hold(keys[:10_000]).all() and bloom.might_hold(keys[10_000:]).mean() < 0.05


def test_log_folds_to_final_messages(spark):
    # An invented chat log: streamed pieces out of order, an edit, a regeneration, a repeated event.
    events = [
        (1, 3, 1, "delta", None, "lo"), (1, 1, 1, "delta", "user", "hel"), (1, 4, 2, "delta", "assistant", "wrong"),
        (1, 5, 2, "regenerate", None, None), (1, 6, 2, "delta", None, "ri"), (1, 7, 2, "delta", None, "ght"),
        (1, 8, 1, "edit", None, "hi"), (1, 9, 1, "delta", None, "!"), (1, 10, 2, "seen", None, "x"), (2, 1, 1, "delta", None, None),
    ]
    log = spark.createDataFrame(events, "conv_id long, seq long, message long, kind string, role string, text string")
    found = sorted(tuple(r) for r in chat.fold_messages(log).select("conv_id", "message", "role", "text").collect())
    assert found == [(1, 1, "user", "hi!"), (1, 2, "assistant", "right"), (2, 1, "", "")]
    assert chat.render(chat.fold_messages(log.limit(0))).count() == 0


def test_rendered_turns_read_back(spark):
    # Made-up turns that try to forge the marks.
    pick = random.Random(8)
    parts = ["\\", "#", "###", "</turn>", "\n", " ", "assistant:\n", "é", "<", "$1", "### assistant:\n", "\n</turn>\n"]
    turns = [(c, t, t, pick.choice(["user", "assistant", "a:\nb", ""]), "".join(pick.choice(parts) for _ in range(pick.randint(0, 9)))) for c in range(60) for t in range(5)]
    messages = spark.createDataFrame(turns, "conv_id long, message long, place long, role string, text string")
    out = chat.render(messages).select("conv_id", chat.parse(F.col("text")).alias("turns"), chat.learned("segments").alias("learned"))
    for r in out.collect():
        own = [t for t in turns if t[0] == r["conv_id"]]
        assert [tuple(t) for t in r["turns"]] == [(t[3], t[4]) for t in own]
        assert r["learned"] == "".join(t[4] for t in own if t[3] == "assistant")
