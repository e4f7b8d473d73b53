"""A quality classifier trained without labels.

Heuristic labellers each vote on whether a text reads like prose, or abstain. Expectation
maximisation over the counts of their vote patterns estimates how often each one is
right, and from that how likely each pattern is to mark good text. Those odds then
serve as labels for a linear scorer over hashed features, which decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm import text as tx

#: What the labellers measure: limits between good text and bad, as shares.
LIMITS = {"capitals": 0.3, "marks": 0.12, "marked words": 0.1, "repeats": 0.1, "bare words": 0.1, "few words": 0.7}
#: Shorter texts are measured as if plain words filled them up to this many: one odd word proves little.
FULL_WORDS = 20
#: Labellers abstain in texts of fewer words.
LEAST_WORDS = {"capitals": 20, "marks": 20, "marked words": 5, "repeats": 5, "bare words": 5, "few words": 20}
SLOTS, STEPS = 4096, 8

_ASCII = np.arange(256) < 128
_CAPITAL, _LETTER, _MARK = (np.zeros(256, bool) for _ in range(3))
_CAPITAL[65:91] = _LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_MARK[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


@dataclass
class Measured:
    """Shares per text (a row each, columns as in ``LIMITS``), words per text, and the words."""

    shares: np.ndarray
    sizes: np.ndarray
    row: np.ndarray
    slot: np.ndarray


def measure(data: np.ndarray, offsets: np.ndarray) -> Measured:
    """Measure the texts that lie back to back in ``data``."""
    rows = len(offsets) - 1
    starts, ends, row = tx.words(data, offsets)
    size = np.bincount(row, minlength=rows)
    bytes_of = np.stack([np.bincount(data[a:b], minlength=256) for a, b in zip(offsets, offsets[1:], strict=False)])
    capitals, letters, marks = (bytes_of @ kind for kind in (_CAPITAL, _LETTER & _ASCII, _MARK))

    name = tx.span_hashes(data, starts, ends)
    again, bare = np.zeros(len(name), bool), np.zeros(len(name), bool)
    if len(name):
        again[1:] = (name[1:] == name[:-1]) & (row[1:] == row[:-1])
        bare = np.maximum.reduceat(_LETTER[data].view(np.uint8), starts) == 0
    doubled = _MARK[data[ends - 1]] & _MARK[data[np.maximum(ends - 2, starts)]]
    # Words of a text differ in the low 40 bits of their hashes, texts in the bits above.
    cell = np.sort(row.astype(np.uint64) << np.uint64(40) | name >> np.uint64(24))
    new = np.r_[True, cell[1:] != cell[:-1]][: len(cell)]
    different = np.bincount((cell[new] >> np.uint64(40)).astype(np.int64), minlength=rows)
    by_word = [np.bincount(row[flag], minlength=rows) for flag in (doubled, again, bare)]
    shares = np.stack(
        [capitals / np.maximum(1, letters), marks / np.maximum(1, np.diff(offsets)), *(n / np.maximum(1, size) for n in by_word), 1 - different / np.maximum(1, size)],
        axis=1,
    )
    shares *= np.minimum(1, size / FULL_WORDS)[:, None]
    return Measured(shares, size, row, tx.endings(data, starts, ends, SLOTS))


def vote(seen: Measured) -> np.ndarray:
    """A digit per labeller, first one highest: 0 against, 1 for, 2 abstains."""
    votes = np.where(seen.sizes[:, None] < np.array([LEAST_WORDS[name] for name in LIMITS]), 2, seen.shares <= np.array(list(LIMITS.values())))
    return votes @ 3 ** np.arange(len(LIMITS))[::-1]


def label_model(counts: dict[int, int], rounds: int = 100) -> dict[int, float]:
    """The chance that each vote pattern marks good text.

    Starts from labellers that rarely blame good text and find some of the bad; each
    round re-estimates both rates, and the share of good text, from all texts at once.
    """
    patterns = np.array(sorted(counts))
    weight = np.array([counts[p] for p in patterns.tolist()], float)
    votes = patterns[:, None] // 3 ** np.arange(len(LIMITS))[::-1] % 3
    against, given = votes == 0, votes != 2
    good, blame = 0.8, np.array([[0.02] * len(LIMITS), [0.5] * len(LIMITS)])
    for _ in range(rounds):
        logs = [np.where(against, np.log(b), np.log(1 - b)) * given for b in blame]
        odds = np.log(good / (1 - good)) + (logs[0] - logs[1]).sum(1)
        chance = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        good = (weight @ chance + 1) / (weight.sum() + 2)
        for k, own in enumerate((weight * chance, weight * (1 - chance))):
            blame[k] = np.clip((own @ against + 0.1) / (own @ given + 1), 1e-4, 1 - 1e-4)
        blame[0] = np.minimum(blame[0], blame[1])
    return dict(zip(patterns.tolist(), chance.tolist(), strict=True))


def features(seen: Measured) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features as (row, slot, value), by row: word endings by share, and each measured
    share by its step."""
    rows = len(seen.sizes)
    cell, n = np.unique(seen.row * SLOTS + seen.slot, return_counts=True)
    row = cell // SLOTS
    limits = np.array(list(LIMITS.values()))
    step = np.minimum(seen.shares / limits * 2, STEPS - 1).astype(np.int64)
    extra = SLOTS + np.arange(len(LIMITS)) * STEPS + step
    row = np.r_[row, np.repeat(np.arange(rows), len(LIMITS)), np.arange(rows)]
    slot = np.r_[cell % SLOTS, extra.ravel(), np.full(rows, SLOTS + len(LIMITS) * STEPS)]
    value = np.r_[n / np.maximum(1, seen.sizes)[cell // SLOTS], np.ones(extra.size + rows)]
    order = np.argsort(row, kind="stable")
    return row[order], slot[order], value[order]


def train(row: np.ndarray, slot: np.ndarray, value: np.ndarray, labels: np.ndarray, rounds: int = 150, decay: float = 1e-4) -> np.ndarray:
    """Weights of a logistic scorer, by gradient steps scaled per feature."""
    size = SLOTS + len(LIMITS) * STEPS + 1
    weights, past = np.zeros(size), np.full(size, 1e-8)
    for _ in range(rounds):
        score = np.bincount(row, value * weights[slot], len(labels))
        wrong = 1 / (1 + np.exp(-np.clip(score, -50, 50))) - labels
        slope = np.bincount(slot, value * wrong[row], size) / len(labels) + decay * weights
        past += slope**2
        weights -= 0.5 * slope / np.sqrt(past)
    return weights


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Measured]]:
    for batch in batches:
        for first, last, data, offsets in tx.slices(*tx.packed(batch.column(1))):
            yield batch.column(0).slice(first, last - first), measure(data, offsets)


def score_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", training_rows: int = 20_000, seed: int = 5) -> DataFrame:
    """Rows (id, quality): the scorer's chance that each text is good, one for every row.

    The label model uses the votes on all texts; the scorer is fitted on about
    ``training_rows`` of them, picked by a hash of their id. Texts of fewer words
    than any of ``LEAST_WORDS``, NULL and empty ones among them, get no votes.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, seen in _measured(batches):
            yield pa.RecordBatch.from_arrays([pa.array(vote(seen), pa.int64())], ["pattern"])

    counts = {r["pattern"]: r["count"] for r in texts.mapInArrow(votes, "pattern long").groupBy("pattern").count().collect()}
    if not counts:
        return texts.select("id", F.lit(1.0).alias("quality"))
    chances = label_model(counts)

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, seen in _measured(batches):
            row, slot, value = features(seen)
            cuts = pa.array(np.searchsorted(row, np.arange(len(seen.sizes) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(cuts, pa.array(x)) for x in (slot.astype(np.int32), value.astype(np.float32))]
            yield pa.RecordBatch.from_arrays([pa.array([chances[p] for p in vote(seen).tolist()]), *lists], ["label", "slots", "shares"])

    share = min(1.0, training_rows / sum(counts.values()))
    picked = texts.where(F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    found = picked.mapInArrow(examples, "label double, slots array<int>, shares array<float>").toArrow()
    sizes = found.column("slots").combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    flat = [found.column(c).combine_chunks().flatten().to_numpy() for c in ("slots", "shares")]
    weights = train(np.repeat(np.arange(len(sizes)), sizes), *flat, found.column("label").to_numpy())

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, seen in _measured(batches):
            row, slot, value = features(seen)
            score = np.bincount(row, value * weights[slot], len(ids))
            yield pa.RecordBatch.from_arrays([ids, pa.array(1 / (1 + np.exp(-score)))], ["id", "quality"])

    return texts.mapInArrow(scores, "id long, quality double")


def keep_good(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least: float = 0.5, **options) -> DataFrame:
    """The rows of ``docs`` that the classifier finds more likely good than ``least``.

    Rows with a NULL id stay; of rows that share an id, all go if one is bad.
    """
    bad = score_quality(docs, id_column, text_column, **options).where(F.col("quality") < least).select(F.col("id").alias("_bad")).distinct()
    return docs.join(bad, docs[id_column].cast("long") == bad["_bad"], "left_anti")
