"""Near-duplicate documents by SimHash: fingerprints, links within a bit distance, groups.

Fingerprints of equal value are one node of the search, however many documents share
them. The binary trie over the sorted fingerprints is joined with itself: node pairs
are walked down together, bit by bit, and dropped when they differ in more bits than
allowed. Of ``distance + 1`` runs of bits at least one is equal in any linked pair, so
the trie is dealt out by each run in turn, with that run at the top.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.components import component_roots
from ledgerframe.llm.storage import materialise

SEED = 42
#: Node pairs that one step of the trie walk holds at most, give or take their children.
FRONTIER = 1 << 18


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles; zero for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[: len(words) - n] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts, ends[n - 1 :].tolist(), strict=True)], np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        counts += np.unpackbits(hashes[at : at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """Rows (id, code): each text's fingerprint as a signed 64-bit value."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.int64())], ["id", "code"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))
    return rows.mapInArrow(run, "id long, code long")


def close_pairs(codes: np.ndarray, shared: int, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of pairs in sorted, distinct ``codes`` that agree in their first ``shared``
    bits and differ in at most ``distance`` of the others.

    A trie node is a range of ``codes``; a frontier holds pairs of nodes at one depth.
    """
    top = codes >> np.uint64(64 - shared) if shared else np.zeros(len(codes), np.uint64)
    first = np.flatnonzero(np.r_[True, top[1:] != top[:-1]]) if len(codes) else np.zeros(0, np.int64)
    last = np.r_[first[1:], len(codes)]
    wide = last - first > 1
    root = np.stack([first[wide], last[wide], first[wide], last[wide], np.zeros(wide.sum(), np.int64)])
    stack = [(63 - shared, root)]
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            stack += [(bit, pairs[:, half:]), (bit, pairs[:, :half])]
            continue
        if not pairs.shape[1]:
            continue
        if bit < 0:
            yield pairs[0], pairs[2]
            continue
        b = np.uint64(bit)
        a0, a1, b0, b1, apart = pairs
        a_mid = np.clip(np.searchsorted(codes, (codes[a0] >> b | np.uint64(1)) << b), a0, a1)
        b_mid = np.clip(np.searchsorted(codes, (codes[b0] >> b | np.uint64(1)) << b), b0, b1)
        own = a0 == b0
        below = np.concatenate(
            [
                np.stack([a0, a_mid, b0, b_mid, apart]),
                np.stack([a_mid, a1, b_mid, b1, apart]),
                np.stack([a0, a_mid, b_mid, b1, apart + 1]),
                np.stack([a_mid, a1, b0, b_mid, apart + 1])[:, ~own],
            ],
            axis=1,
        )
        a0, a1, b0, b1, apart = below
        stack.append((bit - 1, below[:, (a0 < a1) & (b0 < b1) & (apart <= distance) & ((a0 != b0) | (a1 - a0 > 1))]))


def forest(size: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The least position each position is tied to through ``pairs``."""
    root = np.arange(size)
    for i, j in pairs:
        while True:
            low = np.minimum(root[i], root[j])
            if (root[i] == low).all() and (root[j] == low).all():
                break
            np.minimum.at(root, root[i], low)
            np.minimum.at(root, root[j], low)
            while (root[root] != root).any():
                root = root[root]
    return root


def _rotated(code: str, by: int) -> Column:
    return F.shiftleft(code, by).bitwiseOR(F.shiftrightunsigned(code, 64 - by)) if by else F.col(code)


def code_links(codes: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that tie together all distinct ``code`` values within ``distance`` bits.

    In each part of the trie only a spanning tree of its pairs is kept, so a cluster of
    many similar fingerprints gives as many links as it has members.
    """
    edges = [round(64 * k / (distance + 1)) for k in range(distance + 2)]
    turned = [
        F.struct(F.lit(k).alias("run"), _rotated("code", at).alias("turned"), F.lit(64 - (end - at)).alias("low"))
        for k, (at, end) in enumerate(zip(edges, edges[1:], strict=False))
    ]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            runs, values = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            for k in np.unique(runs):
                parts.setdefault(int(k), []).append(values[runs == k])
        for k, found in parts.items():
            values = np.unique(np.concatenate(found))
            root = forest(len(values), close_pairs(values, edges[k + 1] - edges[k], distance))
            tied = np.flatnonzero(root != np.arange(len(values)))
            back, up = np.uint64(edges[k]), np.uint64((64 - edges[k]) % 64)
            a, b = ((x >> back | x << up if edges[k] else x).view(np.int64) for x in (values[tied], values[root[tied]]))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    dealt = codes.select(F.explode(F.array(*turned)).alias("t")).select("t.run", "t.turned", F.expr("shiftrightunsigned(t.turned, t.low)").alias("top"))
    return dealt.repartition("run", "top").select("run", "turned").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """Each document's fingerprint and near-duplicate group: rows (id, code, component).

    ``component`` is the smallest id reachable over links of at most ``distance`` bits,
    the document's own included. Every input row has a row. NULL and empty texts have
    fingerprint zero and are linked like others; other columns are ignored; rows with a
    NULL id are grouped too but never name a group, unless nothing else is in it.
    """
    marked = materialise(fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    nodes = marked.groupBy("code").agg(F.min("id").alias("least"))
    roots = component_roots(code_links(nodes.select("code"), distance)).withColumnRenamed("node", "code")
    rooted = materialise(nodes.join(roots, "code", "left").select("code", "least", F.coalesce("root", "code").alias("root")), "roots")
    named = rooted.groupBy("root").agg(F.min("least").alias("component"))
    return marked.join(rooted.join(named, "root").select("code", "component"), "code").select("id", "code", "component")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its near-duplicate group.

    Rows that repeat that id stay together; rows with a NULL id stay only in groups
    where no row has one.
    """
    groups = near_duplicates(docs, id_column, text_column, shingle_words, distance)
    first = groups.where(F.col("id").eqNullSafe(F.col("component"))).select(F.col("id").alias("_kept")).distinct()
    return docs.join(first, docs[id_column].cast("long").eqNullSafe(first["_kept"]), "left_semi")
