"""A maximum-entropy language model over hashed features, and the scores it gives texts.

The next word is predicted from the words before it in three steps: its class, its group of words within
the class, and the word in its group. The first two are softmaxes over the sum of feature weights: the
previous word, the two before it on their own (skips), and the last two together (a trigram). For the
class, which gathers word endings that keep similar company, words are known by their endings; for the
group each is hashed whole. In its group a word has its smoothed share. The end of a text is a
token with its own class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm import text as tx
from ledgerframe.llm.storage import block_count, combined, materialise

SLOTS = 2048
END, END_NAME = SLOTS, np.uint64(0x5EED0FE17D0FE17D)
#: Word companions are counted under this many hashed neighbours.
COMPANY = 128
CLASSES, GROUPS = 16, 16
#: Features of the first step: three endings, and hashed pairs of them.
PAIRS = 4096
ENDINGS = 3 * (SLOTS + 1) + PAIRS
#: Rows of weights of the second step, for as many different words; more words share them.
LEAST_ROWS, MOST_ROWS = 1 << 12, 1 << 15
#: Per step, how far slopes move the weights, and what they are measured against at first.
RATES, CALM = (0.3, 0.1), (1e-8, 1.0)
BATCH = 1 << 14
BLOCK_BYTES = 8 << 20
#: A word's code: its ending's slot, and as many bits of its hash.
NAME_BITS = 20


@dataclass
class Tokens:
    """The tokens of several texts in order, an end after each text's words."""

    name: np.ndarray
    slot: np.ndarray
    row: np.ndarray

    @property
    def code(self) -> np.ndarray:
        return (self.slot << NAME_BITS | (self.name & np.uint64((1 << NAME_BITS) - 1)).astype(np.int64)).astype(np.uint32)


def tokens(data: np.ndarray, offsets: np.ndarray) -> Tokens:
    data, rows = tx.lower(data), len(offsets) - 1
    starts, ends, row = tx.words(data, offsets)
    of = np.repeat(np.arange(rows), np.bincount(row, minlength=rows) + 1)
    name, slot = np.full(len(of), END_NAME), np.full(len(of), END)
    place = np.arange(len(row)) + row
    name[place] = tx.span_hashes(data, starts, ends)
    slot[place] = tx.endings(data, starts, ends, SLOTS)
    return Tokens(name, slot, of)


def slot_of(code: np.ndarray) -> np.ndarray:
    return (code >> np.uint32(NAME_BITS)).astype(np.int64)


def group_of(code: np.ndarray) -> np.ndarray:
    return (code % np.uint32(GROUPS)).astype(np.int64)


def before(code: np.ndarray) -> np.ndarray:
    """The codes one, two and three tokens back in each token's text, or that of a text's end."""
    last = np.uint32(END << NAME_BITS)
    ended = np.flatnonzero(slot_of(code) == END)
    since = np.arange(len(code)) - np.r_[0, ended + 1][np.searchsorted(ended, np.arange(len(code)))]
    wide = np.r_[np.full(3, last), code]
    return np.stack([np.where(since >= k, wide[3 - k : len(wide) - k], last) for k in (1, 2, 3)])


def endings_before(back: np.ndarray) -> np.ndarray:
    """The rows of weights of the first step's four features."""
    one, two, three = slot_of(back)
    pair = (one * 40503 + two * 2654435 >> 3) % PAIRS
    return np.stack([one, SLOTS + 1 + two, 2 * (SLOTS + 1) + three, 3 * (SLOTS + 1) + pair])


def words_before(back: np.ndarray, own: np.ndarray, rows: int) -> np.ndarray:
    """The rows of weights of the second step's four features, which depend on the word's class."""
    one, two, three = back.astype(np.uint64)
    found = np.stack([one, two + np.uint64(1 << 33), three + np.uint64(1 << 34), one * np.uint64(0x9E3779B97F4A7C15) ^ two << np.uint64(20)])
    found = (found + own.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)) * np.uint64(0xD6E8FEB86659FD93)
    return ((found ^ found >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)).astype(np.int64) % rows


def chances(weights: np.ndarray, bias: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Chances of each outcome (columns) for tokens with these rows of weights."""
    scores = weights[found[0]] + bias
    for f in found[1:]:
        scores += weights[f]
    scores -= scores.max(1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(1, keepdims=True)
    return scores


def learn(weights: np.ndarray, past: np.ndarray, bias: np.ndarray, found: np.ndarray, label: np.ndarray, rate: float) -> None:
    """One gradient step on a batch, in place; ``past`` sums the squares of former slopes."""
    if not len(label):
        return
    wrong = chances(weights, bias, found)
    wrong[np.arange(len(label)), label] -= 1
    for f in found:
        order = np.argsort(f.astype(np.uint16), kind="stable")
        own = f[order]
        first = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        slope = np.add.reduceat(wrong[order], first, axis=0)
        at = own[first]
        past[at] += slope**2
        weights[at] -= rate * slope / np.sqrt(past[at])


def group_endings(company: np.ndarray, classes: int, rounds: int = 25) -> np.ndarray:
    """A class for each ending: k-means on the shares of its neighbours, the commonest first
    as centres, then whatever lies farthest from them."""
    weight = company.sum(1)
    shape = np.sqrt(company / np.maximum(1, weight)[:, None])
    centres = shape[[int(weight.argmax())]]
    while len(centres) < classes:
        centres = np.vstack([centres, shape[(weight * (1 - (shape @ centres.T).max(1))).argmax()]])
    for _ in range(rounds):
        own = (shape @ centres.T).argmax(1)
        for k in range(classes):
            total = (shape[own == k] * weight[own == k, None]).sum(0)
            centres[k] = total / max(1e-12, np.linalg.norm(total))
    return own


@dataclass
class Model:
    """The class of each slot; per class and group the tokens and words learned from; and the
    weights of both steps."""

    classes: np.ndarray
    tokens: np.ndarray
    words: np.ndarray
    weights: tuple[np.ndarray, np.ndarray]

    def __post_init__(self) -> None:
        self.mass = self.tokens + 0.5 * (self.words + 1)
        # The end of a text is one token, whatever its hash.
        self.mass[CLASSES] = self.mass[CLASSES].sum() - 0.5 * (GROUPS - 1)
        # Without any context, outcomes are as likely as they are common.
        self.bias = [np.log(x).astype(np.float32) for x in (np.r_[self.mass[:CLASSES].sum(1), self.mass[CLASSES, 0]], self.mass)]

    def steps(self, code: np.ndarray, back: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each step: its bias, its rows of weights, the tokens that take it, and their outcomes.

        The end of a text is alone in its class and takes only the first.
        """
        own = self.classes[slot_of(code)]
        yield self.bias[0], endings_before(back), np.arange(len(code)), own
        inner = np.flatnonzero(own < CLASSES)
        own = own[inner]
        yield self.bias[1][own], words_before(back[:, inner], own, len(self.weights[1])), inner, group_of(code[inner])

    def score(self, code: np.ndarray, count: np.ndarray) -> np.ndarray:
        """log10 chance of each token; all unknown words of a group are one word."""
        own = self.classes[slot_of(code)]
        out, back = np.log10((count + 0.5) / self.mass[own, group_of(code)]), before(code)
        for at in range(0, len(code), BATCH):
            for weights, (bias, rows, tokens, label) in zip(self.weights, self.steps(code[at : at + BATCH], back[:, at : at + BATCH]), strict=True):
                chance = chances(weights, bias, rows)[np.arange(len(label)), label]
                out[at + tokens] += np.log10(np.maximum(chance, 1e-30))
        return out


def _read(texts: DataFrame) -> DataFrame:
    """Word counts (name, slot, n) of the texts a task reads, and their codes in order (run)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["name", "slot", "n", "run"]
        for batch in batches:
            seen = []
            for _, _, data, offsets in tx.slices(*tx.packed(batch.column(0))):
                found = tokens(data, offsets)
                order = np.argsort(found.name)
                name = found.name[order]
                first = np.flatnonzero(np.r_[True, name[1:] != name[:-1]])
                seen.append((name[first], found.slot[order][first], np.diff(np.r_[first, len(name)])))
                none = pa.nulls(1, pa.int64())
                yield pa.RecordBatch.from_arrays([none, none, none, pa.array([found.code.tobytes()], pa.binary())], names)
            if seen:
                name, slot, n = map(np.concatenate, zip(*seen, strict=True))
                order = np.argsort(name)
                name, slot, n = name[order], slot[order], n[order]
                first = np.flatnonzero(np.r_[True, name[1:] != name[:-1]])
                yield pa.RecordBatch.from_arrays([pa.array(name[first].view(np.int64)), pa.array(slot[first]), pa.array(np.add.reduceat(n, first)), pa.nulls(len(first), pa.binary())], names)

    return texts.mapInArrow(run, "name long, slot long, n long, run binary")


def _codes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for run in batch.column(0):
            yield np.frombuffer(run.as_py(), np.uint32)


def fit(texts: DataFrame, rounds: int = 2) -> tuple[Model, DataFrame]:
    """Learn from a binary text column: the model, and the vocabulary (name, n).

    Every text is learned from once. In each of ``rounds`` rounds all tasks take gradient steps
    over their share of the texts, from common weights, and the weights they reach are
    averaged by the number of tokens.
    """
    read = materialise(_read(texts), "tokens")
    words = materialise(read.where("name is not null").groupBy("name").agg(F.max("slot").alias("slot"), F.sum("n").alias("n")), "vocabulary")
    runs = read.where("run is not null").select("run")

    def company(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((SLOTS + 1) * 2 * COMPANY, np.int64)
        for slot in map(slot_of, _codes(batches)):
            for side, (own, other) in enumerate(((slot[1:], slot[:-1]), (slot[:-1], slot[1:]))):
                total += np.bincount(own * 2 * COMPANY + side * COMPANY + other % COMPANY, minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    classes = np.full(SLOTS + 1, CLASSES)
    near = combined(runs.mapInArrow(company, "part binary"), np.dtype(np.int64)).reshape(-1, 2 * COMPANY)
    if len(near) and near[:SLOTS].any():
        classes[:SLOTS] = group_endings(near[:SLOTS].astype(float), CLASSES)

    # One word's group follows from its hash, as in its code.
    group = F.col("name").bitwiseAND(F.lit(GROUPS - 1)).cast("int")
    counted = words.groupBy("slot", group.alias("group")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    cell = classes[counted["slot"].to_numpy(np.int64)] * GROUPS + counted["group"].to_numpy(np.int64)
    sizes = [np.bincount(cell, counted[c].to_numpy(float), (CLASSES + 1) * GROUPS).reshape(-1, GROUPS) for c in ("n", "words")]
    rows = int(min(MOST_ROWS, max(LEAST_ROWS, 1 << int(counted["words"].sum()).bit_length())))
    model = Model(classes, *sizes, (np.zeros((ENDINGS, CLASSES + 1), np.float32), np.zeros((rows, GROUPS), np.float32)))

    for turn in range(rounds):
        common = texts.sparkSession.sparkContext.broadcast(model)

        def steps(batches: Iterator[pa.RecordBatch], common=common) -> Iterator[pa.RecordBatch]:
            own, seen = common.value, 0
            weights = [w.copy() for w in own.weights]
            past = [np.full_like(w, calm) for w, calm in zip(weights, CALM, strict=True)]
            for code in _codes(batches):
                back = before(code)
                for at in range(0, len(code), BATCH):
                    for k, (bias, rows, _, label) in enumerate(own.steps(code[at : at + BATCH], back[:, at : at + BATCH])):
                        learn(weights[k], past[k], bias, rows, label, RATES[k])
                seen += len(code)
            share = np.float32(seen / BATCH)
            yield pa.RecordBatch.from_arrays([pa.array([np.concatenate([*(w.ravel() * share for w in weights), [share]]).astype(np.float32).tobytes()], pa.binary())], ["part"])

        mine = runs.where(F.pmod(F.crc32("run"), F.lit(rounds)) == turn)
        total = combined(mine.mapInArrow(steps, "part binary"), np.dtype(np.float32), tasks=4)
        if len(total) and total[-1]:
            flat = np.split(total[:-1] / total[-1], [model.weights[0].size])
            model = Model(classes, *sizes, tuple(x.reshape(w.shape) for x, w in zip(flat, model.weights, strict=True)))
    return model, words.select("name", "n")


def score_texts(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Scores of all texts by a model of those that aren't ``held_out``.

    Returns rows (id, held_out, n_tokens, n_known, train_tokens, base_score, score), one for
    each row of ``docs``. Scores are log10 chances of the whole text, its end included:
    ``base_score`` from smoothed word counts alone, ``score`` from the model. NULL texts are
    empty: they hold just the end. Other columns are ignored. Without texts to learn
    from, nothing is known and counts alone give 0.

    Word counts reach the texts in blocks: each block of texts asks for its distinct words
    once, so a common word travels once per block and not once per text.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.coalesce(F.col(text_column).cast("binary"), F.lit(b"")).alias("text"))
    model, words = fit(texts.where("not held_out").select("text"))
    train, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    blocks = block_count(texts, "text", BLOCK_BYTES)
    texts = texts.withColumn("block", F.pmod(F.xxhash64("id", F.octet_length("text")), F.lit(blocks)))

    def asked(key: tuple, table: pa.Table) -> pa.Table:
        found = [np.unique(tokens(d, o).name) for _, _, d, o in tx.slices(*tx.packed(table.column("text")))]
        name = np.unique(np.concatenate(found)).view(np.int64)
        return pa.table({"block": pa.array(np.full(len(name), key[0].as_py())), "name": pa.array(name)})

    wanted = texts.select("block", "text").groupBy("block").applyInArrow(asked, "block long, name long")
    known = materialise(wanted.join(words, "name").select("block", "name", "n"), "known")
    whole = docs.sparkSession.sparkContext.broadcast(model)

    def score(table: pa.Table, counts: pa.Table) -> pa.Table:
        name, n = counts.column("name").to_numpy().view(np.uint64), counts.column("n").to_numpy()
        order = np.argsort(name)
        name, n = np.r_[name[order], np.uint64(0)], np.r_[n[order], 0]
        out = []
        for first, last, data, offsets in tx.slices(*tx.packed(table.column("text"))):
            found = tokens(data, offsets)
            at = np.searchsorted(name[:-1], found.name)
            count = np.where(name[at] == found.name, n[at], 0)
            base = np.log10((count + 0.5) / (train + 0.5 * (distinct + 1)))
            each = (np.ones(len(count)), count > 0, base, whole.value.score(found.code, count))
            out.append(np.stack([np.bincount(found.row, x, last - first) for x in each]))
        total = np.concatenate(out, axis=1) if out else np.zeros((4, 0))
        sizes = [pa.array(x.astype(np.int64)) for x in (total[0], total[1], np.full(total.shape[1], train))]
        return pa.table([table.column("id"), table.column("held_out"), *sizes, pa.array(total[2]), pa.array(total[3])], names=names)

    names = ["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    schema = "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return texts.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(score, schema)
