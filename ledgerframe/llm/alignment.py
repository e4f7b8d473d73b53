"""How two tokenizers cut the same texts, and which of their tokens stand for each other.

Both token sequences of a text spell the same bytes. Where a token of each ends at the same
byte, the sequences are cut into groups, and the two tokens are linked. Most groups
hold one token a side with the same bytes: a table from the first vocabulary to the second
names those pairs beforehand, so a count per token covers them. Only links of the
other groups are counted as pairs.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.storage import combined, materialise

BYTE_BPE, PIECE_BPE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Characters encoded at a time.
RUN_CHARS = 1 << 19
#: How the byte-level tokenizer splits a text before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The byte each letter of a byte-level vocabulary stands for: printable Latin-1
    characters stand for themselves, from U+0100 on letters stand for the other bytes in order."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(rest)}


class Pair:
    """The two tokenizers, the bytes of their tokens, and the second's token for each of the first's."""

    def __init__(self, first: str, second: bytes):
        letters, vocabulary = byte_letters(), json.loads(first)["model"]["vocab"]
        special = {t["content"] for t in json.loads(first)["added_tokens"]}
        self.spelled = [bytes(letters[c] for c in t) for t in sorted(vocabulary, key=vocabulary.get)]
        # Ids follow the order of merges, so they serve as ranks; special tokens are never merged.
        ranks = {self.spelled[i]: i for t, i in vocabulary.items() if t not in special}
        self.first = tiktoken.Encoding("byte level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.second, self.pieces = sentencepiece.SentencePieceProcessor(model_proto=second), []
        for i in range(self.second.vocab_size()):
            piece = self.second.id_to_piece(i)
            self.pieces.append(bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode())
        # A whole piece comes after the byte piece of the same spelling, and is the one in use.
        same = {piece: i for i, piece in enumerate(self.pieces)}
        self.same = np.array([same.get(t, -1) for t in self.spelled])
        self.sizes = [np.array([len(t) for t in side]) for side in (self.spelled, self.pieces)]
        digits = [str(k) for k in range(max(map(len, (self.spelled, self.pieces))))]
        self.written = {mark: np.array([d + mark for d in digits], object) for mark in ",|;"}

    def encode(self, texts: Sequence[bytes]) -> tuple[list[list[int]], list[list[int]]]:
        """Token ids by both; none for texts that are empty or that either one changes."""
        plain = [t.decode("utf-8", "replace") for t in texts]
        first = [self.first.encode_ordinary(" " + t) for t in plain]
        second = self.second.encode(plain, num_threads=1)
        for k, text in enumerate(texts):
            whole = b" " + text
            if not text or b"".join(map(self.spelled.__getitem__, first[k])) != whole or b"".join(map(self.pieces.__getitem__, second[k])) != whole:
                first[k], second[k] = [], []
        return first, second


@lru_cache(maxsize=1)
def loaded(first: str, second: bytes) -> Pair:
    return Pair(first, second)


@dataclass
class Aligned:
    """Texts cut into groups: per text its tokens, groups and groups as written; per group its
    text, its linked last tokens, and whether they are one token a side with the same bytes."""

    tokens: tuple[np.ndarray, np.ndarray]
    groups: np.ndarray
    written: list[str]
    row: np.ndarray
    links: tuple[np.ndarray, np.ndarray]
    regular: np.ndarray


def align(pair: Pair, texts: Sequence[bytes]) -> Aligned:
    """Encode the texts and cut both token sequences where a token of each ends."""
    encoded = pair.encode(texts)
    counts = tuple(np.array([len(x) for x in side], np.int64) for side in encoded)
    ids = [np.fromiter(chain.from_iterable(side), np.int64, n.sum()) for side, n in zip(encoded, counts, strict=True)]
    # Both sides spell the same bytes text after text, so places in all texts together agree.
    ends = [np.cumsum(size[own]) for size, own in zip(pair.sizes, ids, strict=True)]
    cuts = np.intersect1d(*ends, assume_unique=True)
    last = [np.searchsorted(end, cuts) for end in ends]
    links = ids[0][last[0]], ids[1][last[1]]
    sizes = [np.diff(at, prepend=-1) for at in last]
    regular = (sizes[0] == 1) & (sizes[1] == 1) & (pair.same[links[0]] == links[1])
    row = np.repeat(np.arange(len(texts)), counts[0])[last[0]]

    # Each group is written as its first tokens, then its second ones.
    words = np.empty(len(ids[0]) + len(ids[1]), object)
    before = [np.r_[0, at + 1] for at in last]
    for side, mark in enumerate("|;"):
        group = np.repeat(np.arange(len(cuts)), sizes[side])
        place = np.arange(len(ids[side])) + before[1 - side][group + side]
        words[place] = pair.written[","][ids[side]]
        words[place[last[side]]] = pair.written[mark][links[side]]
    bounds = np.r_[0, np.cumsum(counts[0] + counts[1])]
    written = ["".join(words[a:b])[:-1] for a, b in zip(bounds, bounds[1:], strict=False)]
    return Aligned(counts, np.bincount(row, minlength=len(texts)), written, row, links, regular)


def _runs(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Texts in runs of bounded length, each with its first row."""
    first, run, size = 0, [], 0
    for k, text in enumerate(texts):
        run.append(text.as_py() or b"")
        size += len(run[-1])
        if size >= RUN_CHARS:
            yield first, run
            first, run, size = k + 1, [], 0
    if run:
        yield first, run


def _lists(row: np.ndarray, values: np.ndarray, rows: int) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(rows + 1)), pa.int32()), pa.array(values))


def _values(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False)


def _rows(column: pa.ListArray) -> np.ndarray:
    """The row of every list entry."""
    return np.repeat(np.arange(len(column)), column.value_lengths().to_numpy(zero_copy_only=False))


def _cut(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows, fewer at a time: each may hold thousands of links."""
    for batch in batches:
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)


def aligned_tokens(docs: DataFrame, folder: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How the byte-level and the piece tokenizer in ``folder`` cut each text, one row for each of ``docs``.

    Returns rows (id, n_first, n_second, n_groups, groups, n_links, n_best, count_sum).
    ``groups`` is the SHA-256 of the groups, written ``a1,a2|b1;a3|b2,b3``. A link's count is how
    many links of all texts join the same two tokens: ``count_sum`` adds them up, and
    ``n_best`` says how many links have the highest count of their second token. The second
    tokenizer puts a space before a text, so the first is given one too. NULL and empty
    texts, and texts that a tokenizer doesn't give back byte for byte, have no tokens: zeros
    and an empty ``groups``. Repeated rows count each; other columns are ignored.
    ``folder`` is read by the driver alone and defaults to the environment's TOKENIZER_DIR.

    Of two tokens that end together the shorter ends the longer, so vocabularies of n tokens with m
    bytes allow no more than about n + m different links: their counts fit every task, whatever the texts.
    """
    folder, spark = folder or os.environ["TOKENIZER_DIR"], docs.sparkSession
    with open(os.path.join(folder, BYTE_BPE), encoding="utf-8") as f, open(os.path.join(folder, PIECE_BPE), "rb") as g:
        files = f.read(), g.read()
    sent, pair = spark.sparkContext.broadcast(files), loaded(*files)
    width = len(pair.pieces)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = loaded(*sent.value)
        for batch in batches:
            for first, texts in _runs(batch.column(1)):
                found = align(own, texts)
                a, b = found.links
                even, odd = found.regular, ~found.regular
                digests = [hashlib.sha256(w.encode()).hexdigest() if w else "" for w in found.written]
                lists = _lists(found.row[even], a[even].astype(np.int32), len(texts)), _lists(found.row[odd], a[odd] * width + b[odd], len(texts))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), *map(pa.array, (*found.tokens, found.groups, digests)), *lists], names)

    names = ["id", "n_first", "n_second", "n_groups", "groups", "same", "other"]
    schema = "id long, n_first long, n_second long, n_groups long, groups string, same array<int>, other array<long>"
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))
    aligned = materialise(texts.mapInArrow(cut, schema), "aligned")

    def even_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(pair_same), np.int64)
        for batch in _cut(batches):
            total += np.bincount(_values(batch.column(0)), minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    def odd_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            link, n = np.unique(_values(batch.column(0)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(link), pa.array(n)], ["link", "n"])

    pair_same = pair.same
    even = combined(aligned.select("same").mapInArrow(even_counts, "part binary"), np.dtype(np.int64))
    even = even if len(even) else np.zeros(len(pair_same), np.int64)
    table = aligned.select("other").mapInArrow(odd_counts, "link long, n long").groupBy("link").agg(F.sum("n").alias("n")).orderBy("link").toArrow()
    link, n = (table.column(c).to_numpy() for c in ("link", "n"))

    best = np.zeros(width, np.int64)
    np.maximum.at(best, pair_same[pair_same >= 0], even[pair_same >= 0])
    np.maximum.at(best, link % width, n)
    counts = spark.sparkContext.broadcast((even, even == best[pair_same], link, n, n == best[link % width]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        even, even_best, link, n, odd_best = counts.value
        for batch in _cut(batches):
            row, own = _rows(batch.column(5)), _values(batch.column(5))
            other_row, other = _rows(batch.column(6)), _values(batch.column(6))
            at, rows = np.searchsorted(link, other), len(batch)
            total, tops = np.zeros(rows, np.int64), np.bincount(row[even_best[own]], minlength=rows) + np.bincount(other_row[odd_best[at]], minlength=rows)
            np.add.at(total, row, even[own])
            np.add.at(total, other_row, n[at])
            links = np.bincount(row, minlength=rows) + np.bincount(other_row, minlength=rows)
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *map(pa.array, (links, tops, total))], out)

    out = [*names[:5], "n_links", "n_best", "count_sum"]
    return aligned.mapInArrow(count, "id long, n_first long, n_second long, n_groups long, groups string, n_links long, n_best long, count_sum long")
