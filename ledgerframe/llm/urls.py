"""URL rules by host and path: which listed rule fits a page, found by hash join.

A rule names a host, all its subdomains with it, and the start of a path. The keys a
URL could match are its host's suffixes with those starts of its path that have the
length of some rule's. A blocked Bloom filter of the listed keys passes the few that may
be listed; an exact join with the list removes its false positives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.storage import combined

#: Bits of one filter block: a key sets and tests bits in a single cache line.
BLOCK_BITS = 512
PROBES = 6
#: The filter's largest size, which bounds what is broadcast. Beyond it more false
#: positives go to the join; the result stays the same.
MAX_FILTER_BYTES = 64 << 20


def host(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: str) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class BlockedBloom:
    """A Bloom filter whose probes for a key all fall into one 512-bit block."""

    def __init__(self, blocks: int, bits: np.ndarray | None = None):
        self.bits = np.zeros((blocks, BLOCK_BITS // 8), np.uint8) if bits is None else bits

    def _spots(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        block = (keys >> np.uint64(20)) % np.uint64(len(self.bits))
        step = keys * np.uint64(0x9E3779B97F4A7C15)
        probes = np.stack([(step >> np.uint64(9 * k)) % np.uint64(BLOCK_BITS) for k in range(1, PROBES + 1)], 1)
        return block.astype(np.int64)[:, None], probes.astype(np.int64)

    def add(self, keys: np.ndarray) -> None:
        block, probes = self._spots(keys)
        np.bitwise_or.at(self.bits, (block, probes >> 3), (1 << (probes & 7)).astype(np.uint8))

    def might_hold(self, keys: np.ndarray) -> np.ndarray:
        block, probes = self._spots(keys)
        return ((self.bits[block, probes >> 3] >> (probes & 7)) & 1).all(1)


def build_filter(keys: DataFrame, bits_per_key: int = 12) -> BlockedBloom:
    """A filter of the one string column of ``keys``; parts are built where the keys lie."""
    blocks = min(MAX_FILTER_BYTES * 8 // BLOCK_BITS, max(1, -(-keys.count() * bits_per_key // BLOCK_BITS)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = BlockedBloom(blocks)
        for batch in batches:
            part.add(np.array([xxhash.xxh64_intdigest(k) for k in batch.column(0).to_pylist()], np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array([part.bits.tobytes()], pa.binary())], ["bits"])

    bits = combined(keys.mapInArrow(run, "bits binary"), np.dtype(np.uint8), np.bitwise_or)
    return BlockedBloom(blocks, bits.reshape(blocks, -1))


def match_rules(pages: DataFrame, rules: DataFrame, url_column: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with columns host, path, rule and verdict.

    ``rules`` has columns host, path and verdict. The longest fitting rule wins, then the
    one with the longer host; without one, ``rule`` is NULL and ``verdict`` is
    ``otherwise``. A URL that is NULL or has no ``://`` has an empty host and path and
    fits no rule. Every page row is kept, repeated ones too; columns with the names of
    the new ones are replaced. Rules with a NULL or empty host fit nothing; of rules that
    contradict each other the verdict first in the alphabet holds.
    """
    spark = pages.sparkSession
    listed = rules.where("host is not null and host != ''").select(F.concat("host", F.coalesce("path", F.lit(""))).alias("rule"), F.col("host").alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), "verdict")
    listed = listed.groupBy("rule", "rule_host", "rule_path").agg(F.min("verdict").alias("verdict"))
    lengths: Sequence[int] = [r[0] for r in listed.select(F.length("rule_path")).distinct().collect()]
    bloom = spark.sparkContext.broadcast(build_filter(listed.select(F.concat_ws("\n", "rule_host", "rule_path"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys = [], []
            for row, (name, rest) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)):
                labels = name.split(".")
                for k in range(len(labels)):
                    keys += [".".join(labels[k:]) + "\n" + rest[:n] for n in lengths if n <= len(rest)]
                rows += [row] * (len(keys) - len(rows))
            if not keys:
                continue
            hits = np.flatnonzero(bloom.value.might_hold(np.array([xxhash.xxh64_intdigest(k) for k in keys], np.uint64)))
            own = np.array(rows)[hits]
            at = [batch.column(c).take(pa.array(own)) for c in (0, 1)]
            found = [keys[h].partition("\n") for h in hits]
            yield pa.RecordBatch.from_arrays([*at, pa.array([f[0] for f in found], pa.string()), pa.array([f[2] for f in found], pa.string())], ["host", "path", "rule_host", "rule_path"])

    # The pages' own columns travel packed, whatever their names.
    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    split = pages.select(F.struct(*kept).alias("page"), host(url_column).alias("host"), path(url_column).alias("path"))
    places = split.select("host", "path").where("host != ''").distinct()
    possible = places.mapInArrow(run, "host string, path string, rule_host string, rule_path string")
    best = possible.join(listed, ["rule_host", "rule_path"]).groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), F.length("rule_host"))).alias("best"))
    return split.join(best, ["host", "path"], "left").select("page.*", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))


def canonical(url: str) -> Column:
    """One form for the ways to write an address: no scheme, user or fragment, the host in lower case
    and without ``www.``, a final dot or a default port, and at least ``/`` for a path.

    NULL where there is no host.
    """
    name = F.regexp_replace(F.regexp_replace(host(url), r"^.*@", ""), r"\.?(:(80|443)?)?$", "")
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*(\?[^#]*)", 1)
    rest = F.when(path(url) == "", "/").otherwise(path(url))
    return F.when(name != "", F.concat(F.regexp_replace(name, r"^www\.", ""), rest, query))


def match_urls(pages: DataFrame, urls: DataFrame, url_column: str = "url") -> DataFrame:
    """``pages`` with a column ``listed``: whether a table of URLs holds the page's, however either is written.

    ``urls`` has a column url; repeated, NULL and malformed entries change nothing. Every page row is
    kept, and a column of the name ``listed`` replaced. Only what passes the filter is shuffled and joined.
    """
    names = urls.select(canonical("url").alias("name")).where("name is not null").distinct()
    bloom = pages.sparkSession.sparkContext.broadcast(build_filter(names))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.array([xxhash.xxh64_intdigest(name) for name in batch.column(0).to_pylist()], np.uint64)
            yield batch.filter(pa.array(bloom.value.might_hold(keys))) if len(keys) else batch

    kept = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c.lower() != "listed"]).alias("page")
    named = pages.select(kept, canonical(url_column).alias("name"))
    possible = named.select("name").where("name is not null").mapInArrow(run, "name string").distinct()
    found = possible.join(names, "name").withColumn("listed", F.lit(True))
    return named.join(found, "name", "left").select("page.*", F.coalesce("listed", F.lit(False)).alias("listed"))
