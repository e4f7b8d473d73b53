"""Long byte strings that documents repeat, by suffix arrays.

A suffix array over all text would have to move every suffix. Instead each window of
``length`` bytes is filed under its anchor: the gram in it with the smallest hash. Equal
windows have equal anchors, so only anchors that several documents hold matter. The text
around those, one snippet per anchor, is sorted in suffix arrays, one per group of anchors.
A scan with a stack over the common-prefix lengths walks the tree of intervals; those
whose members are preceded by different bytes are the maximal repeats. A repeat longer
than a snippet shows as a chain of overlapping ones.

A common phrase is an anchor with ever new surroundings. The windows around such a crowded
anchor are filed one by one, each under its own hash, so that no group grows with the phrase.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm import text as tx
from ledgerframe.llm.storage import block_count, materialise

#: Bytes of an anchor.
GRAM = 20
BLOCK_BYTES = 4 << 20
#: Snippets around one anchor that are still sorted together; each takes some 10 KB there.
CROWD = 4096
_B = 0x9E3779B97F4A7C15 | 1
_LOW, _HIGH = np.uint64(0xFFFFFFFF), np.uint64(0xFFFFFFFF00000000)


@dataclass
class Snippets:
    """Runs of windows that share an anchor: the anchor's hash, the bytes they span, and
    the row of the text they lie in."""

    anchor: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray

    def where(self, keep: np.ndarray) -> Snippets:
        return Snippets(self.anchor[keep], self.start[keep], self.end[keep], self.row[keep])

    def spread(self, crowded: np.ndarray, data: np.ndarray, length: int) -> Snippets:
        """The same windows, those around ``crowded`` anchors one by one: such a window is its
        own anchor."""
        alone = np.isin(self.anchor, crowded)
        if not alone.any():
            return self
        own, rest = self.where(alone), self.where(~alone)
        many = own.end - own.start - length + 1
        start = np.repeat(own.start - np.cumsum(many) + many, many) + np.arange(many.sum())
        parts = (tx.span_hashes(data, start, start + length), start, start + length, np.repeat(own.row, many))
        return Snippets(*(np.r_[a, b] for a, b in zip((rest.anchor, rest.start, rest.end, rest.row), parts, strict=True)))


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position, from those of 1, 2, 4, 8 and 16."""
    h, size = data.astype(np.uint64) + np.uint64(1), 1
    four = None
    while size < 16:
        h = h[:-size] * np.uint64(pow(_B, size, 1 << 64)) + h[size:]
        size *= 2
        four = h if size == 4 else four
    return tx.mixed(h[: len(data) - GRAM + 1] * np.uint64(pow(_B, 4, 1 << 64)) + four[16:])


def snippets(data: np.ndarray, offsets: np.ndarray, length: int) -> Snippets:
    """Cut texts, which lie back to back, into snippets; no window crosses two texts."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return Snippets(none.astype(np.uint64), none, none, none)
    grams = _gram_hashes(data)
    least, wide = (grams & _HIGH) | np.arange(len(grams), dtype=np.uint64), 1
    span = length - GRAM + 1
    while wide * 2 <= span:
        least = np.minimum(least[:-wide], least[wide:])
        wide *= 2
    least = np.minimum(least[: len(data) - length + 1], least[span - wide :])
    full = np.diff(offsets) >= length
    edge = np.zeros(len(data) + 2, np.int8)
    edge[offsets[:-1][full]] += 1
    edge[offsets[1:][full] - length + 1] -= 1
    window = np.flatnonzero(np.cumsum(edge, dtype=np.int8)[: len(least)])
    place = (least[window] & _LOW).astype(np.int64)
    first = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (window[1:] != window[:-1] + 1)]) if len(window) else none
    start, end = window[first], window[np.r_[first[1:], len(window)] - 1] + length if len(window) else none
    return Snippets(grams[place[first]], start, end, np.searchsorted(offsets, start, "right") - 1)


def _found(table: pa.Table, length: int):
    """Snippets of a table's texts, part by part: first row, bytes, offsets, snippets."""
    for first, _, data, offsets in tx.slices(*tx.packed(table.column("text"))):
        yield first, data, offsets, snippets(data, offsets, length)


def maximal_repeats(texts: list[bytes] | np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Maximal repeats of at least ``length`` bytes among different strings.

    The strings lie back to back in ``texts`` and stop at ``ends``. Returns the size of each
    repeat and, for its occurrences, the repeat, string and offset: all of them, so a
    repeat inside a longer one lists the places of both. What precedes a string's first
    byte counts as different from everything.
    """
    data = np.frombuffer(b"".join(texts), np.uint8) if isinstance(texts, list) else texts
    begins = np.r_[0, ends[:-1]].astype(np.int64)
    many = np.maximum(0, ends - begins - length + 1)
    string = np.repeat(np.arange(len(ends)), many)
    offset = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    none = np.zeros(0, np.int64)
    if len(string) < 2:
        return none, none, none, none
    at, rest = begins[string] + offset, (ends - begins)[string] - offset
    width = int(rest.max())
    rows = np.lib.stride_tricks.sliding_window_view(np.r_[data, np.zeros(width, np.uint8)], width)[at]
    rows[np.arange(width) >= rest[:, None]] = 0
    order = np.argsort(rows.view(f"S{width}").ravel(), kind="stable")
    rows, rest = rows[order], rest[order]
    apart = rows[1:] != rows[:-1]
    common = np.minimum(np.where(apart.any(1), apart.argmax(1), width), np.minimum(rest[1:], rest[:-1]))
    before = np.where(offset[order] > 0, data[at[order] - 1].astype(np.int64), -1 - np.arange(len(order)))
    changes = np.r_[0, np.cumsum(before[1:] != before[:-1])]

    sizes, lows, highs = [], [], []
    long = common >= length
    inside = np.flatnonzero(long | np.r_[False, long[:-1]])
    stack: list[tuple[int, int]] = []
    last = -2
    for k, size in zip(inside.tolist(), np.where(long, common, 0)[inside].tolist(), strict=True):
        low = k
        while stack and (stack[-1][0] > size or k != last + 1):
            top, low = stack.pop()
            if changes[k] > changes[low]:
                sizes.append(top), lows.append(low), highs.append(k)
        if size and (not stack or stack[-1][0] < size):
            stack.append((size, low))
        last = k
    for top, low in reversed(stack):
        if changes[-1] > changes[low]:
            sizes.append(top), lows.append(low), highs.append(len(order) - 1)
    low, high = np.array(lows, np.int64), np.array(highs, np.int64)
    many = high - low + 1
    repeat = np.repeat(np.arange(len(low)), many)
    member = order[np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(low, many)]
    return np.array(sizes, np.int64), repeat, string[member], offset[member]


def _blobs(**columns: np.ndarray) -> dict[str, bytes]:
    return {k: v.tobytes() for k, v in columns.items()}


def _joined(table: pa.Table, column: str, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The arrays in a binary column, end to end, and how many values each row gave."""
    data, offsets = tx.packed(table.column(column))
    return data.view(kind), np.diff(offsets) // np.dtype(kind).itemsize


def _split(parts: np.ndarray) -> list[tuple[int, slice]]:
    """Runs of equal values in a sorted array."""
    cuts = np.flatnonzero(np.r_[True, parts[1:] != parts[:-1], True]) if len(parts) else [0]
    return [(int(parts[a]), slice(a, b)) for a, b in zip(cuts, cuts[1:], strict=False)]


def _offer_anchors(buckets: int, length: int):
    """A block's anchors, each once, by bucket, with the number of different snippets around it."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        parts = [(tx.span_hashes(data, s.start, s.end), s.anchor) for _, data, _, s in _found(table, length)]
        name, anchor = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (np.zeros(0, np.uint64),) * 2
        found, many = np.unique(anchor[np.unique(name, return_index=True)[1]], return_counts=True)
        bucket = (found >> np.uint64(32)) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        found, many = found[order], many[order].astype(np.int32)
        rows = [{"bucket": b, "block": key[0].as_py()} | _blobs(anchors=found[own], counts=many[own]) for b, own in _split(bucket[order])]
        return pa.Table.from_pylist(rows, pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("anchors", pa.binary()), ("counts", pa.binary())]))

    return run


def _shared_anchors(crowd: int):
    """Those anchors of a bucket that several blocks offer, by block, and apart from them the
    crowded ones, with more than ``crowd`` snippets."""

    def run(table: pa.Table) -> pa.Table:
        (anchor, sizes), (count, _) = _joined(table, "anchors", np.uint64), _joined(table, "counts", np.int32)
        block = np.repeat(table.column("block").to_numpy(), sizes)
        order = np.argsort(anchor)
        first = np.flatnonzero(np.r_[True, anchor[order][1:] != anchor[order][:-1]]) if len(order) else order
        offers = np.diff(np.r_[first, len(order)])
        crowded = np.repeat(np.add.reduceat(count[order], first, dtype=np.int64) > crowd, offers) if len(order) else np.zeros(0, bool)
        use = crowded | (np.repeat(offers, offers) > 1)
        shared, crowded = order[use], crowded[use]
        order = np.argsort(block[shared], kind="stable")
        shared, crowded = shared[order], crowded[order]
        rows = [{"block": b} | _blobs(anchors=anchor[shared[own]][~crowded[own]], crowded=anchor[shared[own]][crowded[own]]) for b, own in _split(block[shared])]
        return pa.Table.from_pylist(rows, pa.schema([("block", pa.int64()), ("anchors", pa.binary()), ("crowded", pa.binary())]))

    return run


_SNIPPETS = "bucket long, block long, keys binary, texts binary, sizes binary, least binary, most binary"
_RANGES = "block long, keys binary, offsets binary, sizes binary, least binary"


def _offer_snippets(buckets: int, length: int):
    """A block's snippets around shared anchors, each once, with the least and greatest id
    of the texts that hold it. A window filed by itself goes without its text."""

    def run(key: tuple, table: pa.Table, shared: pa.Table) -> pa.Table:
        ids, (elsewhere, crowded) = _ids(table), (_joined(shared, c, np.uint64)[0] for c in ("anchors", "crowded"))
        parts = [(first, data, s) for first, data, _, s in _found(table, length)]
        anchor = np.concatenate([s.anchor for *_, s in parts] or [np.zeros(0, np.uint64)])
        of = np.concatenate([ids[first + s.row] for first, _, s in parts] or [np.zeros(0, np.int64)])
        order = np.lexsort((of, anchor))
        here = anchor[order][1:][(anchor[order][1:] == anchor[order][:-1]) & (of[order][1:] != of[order][:-1])]
        wanted = np.unique(np.concatenate([elsewhere, crowded, here]))
        names, owners, anchors, texts = [], [], [], []
        for first, data, s in parts:
            s = s.where(np.isin(s.anchor, wanted)).spread(crowded, data, length)
            names.append(tx.span_hashes(data, s.start, s.end))
            owners.append(ids[first + s.row])
            anchors.append(s.anchor)
            once = np.unique(names[-1], return_index=True)[1]
            once = once[names[-1][once] != s.anchor[once]]
            texts.append({n: data[a:b].tobytes() for n, a, b in zip(names[-1][once].tolist(), s.start[once].tolist(), s.end[once].tolist(), strict=True)})
        text = {k: v for part in texts for k, v in part.items()}
        name, owner, anchor = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (names, owners, anchors))
        order = np.lexsort((owner, name))
        name, owner, anchor = name[order], owner[order], anchor[order]
        first = np.flatnonzero(np.r_[True, name[1:] != name[:-1]]) if len(name) else np.zeros(0, np.int64)
        last = np.r_[first[1:], len(name)] - 1 if len(name) else first
        bucket = anchor[first].astype(np.uint64) % np.uint64(buckets)
        rows = []
        order = np.argsort(bucket, kind="stable")
        for b, own in _split(bucket[order]):
            own = order[own]
            held = [text.get(n, b"") for n in name[first[own]].tolist()]
            sizes = np.array([len(t) for t in held], np.int32)
            rows.append({"bucket": b, "block": key[0].as_py(), "texts": b"".join(held)} | _blobs(keys=name[first[own]], sizes=sizes, least=owner[first[own]], most=owner[last[own]]))
        return pa.Table.from_pylist(rows, pa.schema([("bucket", pa.int64()), ("block", pa.int64()), *((c, pa.binary()) for c in ("keys", "texts", "sizes", "least", "most"))]))

    return run


def _find_repeats(length: int):
    """Ranges of each snippet in a bucket that repeat, with the least id that holds them, for
    the blocks where a greater id does too."""

    def run(table: pa.Table) -> pa.Table:
        (key, each), (size, _), (least, _), (most, _) = (_joined(table, c, k) for c, k in (("keys", np.uint64), ("sizes", np.int32), ("least", np.int64), ("most", np.int64)))
        data, block = _joined(table, "texts", np.uint8)[0], np.repeat(table.column("block").to_numpy(), each)
        name, once, string = np.unique(key, return_index=True, return_inverse=True)
        first = np.full(len(name), np.iinfo(np.int64).max)
        np.minimum.at(first, string, least)
        end = np.cumsum(size, dtype=np.int64)
        texts = [data[end[k] - size[k] : end[k]].tobytes() for k in once.tolist()]
        sizes, repeat, member, offset = maximal_repeats(texts, np.cumsum(size[once], dtype=np.int64), length)
        start = np.flatnonzero(np.r_[True, repeat[1:] != repeat[:-1]]) if len(repeat) else repeat
        low = np.minimum.reduceat(first[member], start)[repeat] if len(repeat) else repeat
        new = low < first[member]
        # A snippet held as a whole by several texts is a repeat by itself; so is a window without its text.
        of = np.r_[np.arange(len(name)), member[new]]
        order = np.argsort(of, kind="stable")
        offset, span, low = (np.r_[a, b][order] for a, b in ((np.zeros(len(name), np.int64), offset[new]), (np.maximum(size[once], length), sizes[repeat][new]), (first, low[new])))
        many = np.bincount(of, minlength=len(name))
        ask = np.repeat(np.arange(len(key)), many[string])
        at = np.arange(len(ask)) - np.repeat(np.cumsum(many[string]) - many[string], many[string]) + np.repeat((np.cumsum(many) - many)[string], many[string])
        useful = low[at] < most[ask]
        ask, at = ask[useful], at[useful]
        order = np.argsort(block[ask], kind="stable")
        ask, at = ask[order], at[order]
        rows = [{"block": b} | _blobs(keys=key[ask[own]], offsets=offset[at[own]].astype(np.int32), sizes=span[at[own]].astype(np.int32), least=low[at[own]]) for b, own in _split(block[ask])]
        return pa.Table.from_pylist(rows, pa.schema([("block", pa.int64()), *((c, pa.binary()) for c in ("keys", "offsets", "sizes", "least"))]))

    return run


def _ids(table: pa.Table) -> np.ndarray:
    return table.column("id").to_numpy()


def _cut(length: int):
    """The texts of a block without the ranges that a smaller id holds."""

    def run(table: pa.Table, ranges: pa.Table) -> pa.Table:
        ids, crowded = _ids(table), _joined(ranges, "crowded", np.uint64)[0]
        key, offset, size, least = (_joined(ranges, c, k)[0] for c, k in (("keys", np.uint64), ("offsets", np.int32), ("sizes", np.int32), ("least", np.int64)))
        order = np.argsort(key)
        key, offset, size, least = key[order], offset[order], size[order], least[order]
        out = []
        for first, last, data, offsets in tx.slices(*tx.packed(table.column("text"))):
            s = snippets(data, offsets, length).spread(crowded, data, length)
            name = tx.span_hashes(data, s.start, s.end)
            low, high = np.searchsorted(key, name), np.searchsorted(key, name, "right")
            own = np.repeat(np.arange(len(name)), high - low)
            at = np.arange(len(own)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[own]
            hit = least[at] < ids[first + s.row[own]]
            start = s.start[own[hit]] + offset[at[hit]]
            edge = np.bincount(start, minlength=len(data) + 1) - np.bincount(start + size[at[hit]], minlength=len(data) + 1)
            gone = np.cumsum(edge)[:-1] > 0
            opens, closes = gone.copy(), gone.copy()
            opens[1:] &= ~gone[:-1]
            closes[:-1] &= ~gone[1:]
            full = offsets[:-1] < offsets[1:]
            opens[offsets[:-1][full]] = gone[offsets[:-1][full]]
            closes[offsets[1:][full] - 1] = gone[offsets[1:][full] - 1]
            opens, closes = np.flatnonzero(opens), np.flatnonzero(closes) + 1
            row = np.searchsorted(offsets, opens, "right") - 1
            spans = pa.StructArray.from_arrays([pa.array(opens - offsets[row]), pa.array(closes - offsets[row])], ["start", "stop"])
            spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(last - first + 1)), pa.int32()), spans)
            left = np.r_[0, np.cumsum(~gone)][offsets].astype(np.int32)
            kept = pa.Array.from_buffers(pa.binary(), last - first, [None, pa.py_buffer(left), pa.py_buffer(data[~gone])])
            out.append(pa.table([table.column("row_id").slice(first, last - first).combine_chunks(), pa.array(np.diff(offsets)), spans, kept], names=["id", "n_bytes", "removed", "kept"]))
        return pa.concat_tables(out)

    return run


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 50) -> DataFrame:
    """Texts without the byte strings that a text with a smaller id holds too.

    Every byte in a string of ``length`` bytes that also occurs in a text of a smaller id
    goes; strings are judged on the texts as given. Returns rows (id, n_bytes, removed,
    kept), one for each row of ``docs``: ``removed`` lists the cut ranges in order, ``kept``
    is what is left, as bytes, for a cut may split a character. NULL texts are empty;
    rows with a NULL id count as the last; rows that share an id leave each other alone;
    other columns are ignored.
    """
    last = F.lit((1 << 63) - 1)
    texts = docs.select(F.col(id_column).cast("long").alias("row_id"), F.coalesce(F.col(text_column).cast("binary"), F.lit(b"")).alias("text"))
    blocks = block_count(texts, "text", BLOCK_BYTES)
    texts = texts.select("row_id", F.coalesce("row_id", last).alias("id"), "text", F.pmod(F.xxhash64("row_id", F.octet_length("text")), F.lit(blocks)).alias("block"))
    by_block = texts.groupBy("block")

    anchors = texts.select("block", "text").groupBy("block").applyInArrow(_offer_anchors(max(1, blocks // 2), length), "bucket long, block long, anchors binary, counts binary")
    shared = materialise(anchors.groupBy("bucket").applyInArrow(_shared_anchors(CROWD), "block long, anchors binary, crowded binary"), "anchors")
    found = by_block.cogroup(shared.groupBy("block")).applyInArrow(_offer_snippets(4 * blocks, length), _SNIPPETS)
    ranges = materialise(found.groupBy("bucket").applyInArrow(_find_repeats(length), _RANGES), "repeats")
    ranges = ranges.unionByName(shared.where(F.octet_length("crowded") > 0).select("block", "crowded"), allowMissingColumns=True)
    schema = "id long, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary"
    return by_block.cogroup(ranges.groupBy("block")).applyInArrow(_cut(length), schema)
