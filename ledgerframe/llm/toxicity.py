"""A sparse toxicity scorer, learned from labelled texts.

Logistic regression over hashed words, word pairs and pairs with one word skipped, trained
by follow-the-regularised-leader: each feature has its own learning rate, which falls
with the slopes it has seen, and keeps a weight of zero until its evidence exceeds a
threshold. What remains is a short list of weights that every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm import text as tx

SLOTS = 1 << 20
#: Learning rate, evidence a feature must show, and pull of all weights towards zero.
RATE, SPARSITY, DECAY = 1.0, 3.0, 1.0
#: Texts per step.
BATCH = 32

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[:128] = 32
_PLAIN[65:91] = _PLAIN[97:123] = np.arange(97, 123)


def features(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Which features each text has, as (row, slot), each once and by row.

    Words are runs of letters, A-Z in lower case. ``wanted`` flags the slots that matter.
    """
    data = _PLAIN[data]
    starts, ends, row = tx.words(data, offsets)
    name = tx.span_hashes(data, starts, ends)
    rows, names = [row], [name]
    for gap in (1, 2):
        near = row[gap:] == row[:-gap]
        pair = name[:-gap] * np.uint64(0x9E3779B97F4A7C15) + name[gap:] * np.uint64(2 * gap + 1)
        rows.append(row[gap:][near])
        names.append(pair[near])
    row, slot = np.concatenate(rows), (tx.mixed(np.concatenate(names)) % np.uint64(SLOTS)).astype(np.int64)
    if wanted is not None:
        row, slot = row[wanted[slot]], slot[wanted[slot]]
    cell = np.unique(row * SLOTS + slot)
    return cell // SLOTS, cell % SLOTS


def chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -35, 35)))


class Learner:
    """Sums of slopes and of their squares per feature, from which its weight follows."""

    def __init__(self, base: float):
        self.base, self.slopes, self.squares = base, np.zeros(SLOTS), np.zeros(SLOTS)

    def weights(self, slots: np.ndarray) -> np.ndarray:
        slope = self.slopes[slots]
        past = np.sign(slope) * SPARSITY - slope
        return np.where(np.abs(slope) <= SPARSITY, 0.0, past / ((1 + np.sqrt(self.squares[slots])) / RATE + DECAY))

    def step(self, row: np.ndarray, slot: np.ndarray, toxic: np.ndarray) -> None:
        """Learn from a few texts at once."""
        own, at = np.unique(slot, return_inverse=True)
        weights, squares = self.weights(own), self.squares[own]
        wrong = (chance(np.bincount(row, weights[at], len(toxic)) + self.base) - toxic)[row]
        new = squares + np.bincount(at, wrong**2, len(own))
        self.slopes[own] += np.bincount(at, wrong, len(own)) - (np.sqrt(new) - np.sqrt(squares)) / RATE * weights
        self.squares[own] = new


def fit(examples: DataFrame, base: float, streams: int) -> np.ndarray:
    """A weight for each slot, from rows (stream, spot, text, toxic).

    Each stream is one pass over its rows in order of ``spot``; a weight is its average
    over the streams. Tasks read their rows batch by batch and send only weights that aren't zero.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learners: dict[int, Learner] = {}
        for batch in batches:
            stream, toxic = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            for k in np.unique(stream).tolist():
                learner = learners.setdefault(k, Learner(base))
                mine = pa.array(np.flatnonzero(stream == k))
                data, offsets = tx.packed(batch.column(1).take(mine))
                label = toxic[stream == k]
                for first in range(0, len(label), BATCH):
                    cut = offsets[first : first + BATCH + 1]
                    learner.step(*features(data[cut[0] : cut[-1]], cut - cut[0]), label[first : first + BATCH])
        for learner in learners.values():
            weights = learner.weights(np.arange(SLOTS))
            slots = np.flatnonzero(weights)
            yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(weights[slots])], ["slot", "weight"])

    dealt = examples.repartition(streams, "stream").sortWithinPartitions("stream", "spot").select("stream", "text", "toxic")
    found = dealt.mapInArrow(run, "slot long, weight double").groupBy("slot").agg(F.sum("weight").alias("weight")).toArrow()
    out = np.zeros(SLOTS)
    out[found.column("slot").to_numpy()] = found.column("weight").to_numpy() / streams
    return out


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    learn_from: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    training_rows: int = 100_000,
    rows_per_stream: int = 25_000,
    seed: int = 3,
) -> DataFrame:
    """Rows (id, score), one for each row of ``docs``: how likely its text is toxic, 0 to 1.

    ``labels`` says by ``id_column`` which documents are toxic (1) and which aren't (0);
    ``learn_from`` is a condition on its columns that picks the rows to learn from. About
    ``training_rows`` of them are used, picked by a hash of their id, in streams of
    ``rows_per_stream``. NULL labels are ignored; of labels that contradict each other the
    higher counts. A text without words, NULL ones among them, scores as toxic texts are
    common; without labels every score is 1 in 11. Other columns are ignored.
    """
    known = labels.where(F.lit(True) if learn_from is None else learn_from)
    known = known.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("double").alias("toxic")).dropna()
    known = known.groupBy("id").agg(F.max("toxic").alias("toxic"))
    rows, toxic = known.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0.0))).first()
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))
    base, weights = float(np.log((toxic + 1) / (rows - toxic + 10))), np.zeros(SLOTS)
    if rows:
        spot = F.xxhash64(F.lit(seed), "id")
        share = int(min(1.0, training_rows / rows) * (1 << 30))
        picked = known.where(F.pmod(spot, F.lit(1 << 30)) < share)
        streams = max(1, round(min(rows, training_rows) / rows_per_stream))
        stream = F.pmod(F.shiftright(spot, 32), F.lit(streams)).alias("stream")
        # At most about training_rows ids and labels travel to all tasks.
        weights = fit(texts.join(F.broadcast(picked), "id").select(stream, spot.alias("spot"), "text", "toxic"), base, streams)

    slots = np.flatnonzero(weights)
    sent = docs.sparkSession.sparkContext.broadcast((slots, weights[slots]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = np.zeros(SLOTS)
        weight[sent.value[0]] = sent.value[1]
        wanted = weight != 0
        for batch in batches:
            for first, last, data, offsets in tx.slices(*tx.packed(batch.column(1))):
                row, slot = features(data, offsets, wanted)
                score = np.bincount(row, weight[slot], last - first) + base
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.array(chance(score))], ["id", "score"])

    return texts.mapInArrow(run, "id long, score double")
