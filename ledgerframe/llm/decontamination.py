"""Documents that hold a benchmark item, up to a few edits.

An item within ``k`` edits of a passage, cut into ``k + 1`` pieces, has a piece that the
passage repeats exactly. One automaton finds all pieces of many items in a single pass
over a text; around each hit Myers' bit-parallel edit distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Items searched for in one pass; bounds the automaton, which every task holds.
ITEM_BLOCK = 20_000


def plain(text: str | None) -> str:
    """Lower case, with single spaces between words."""
    return " ".join((text or "").lower().split())


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """``edits + 1`` pieces of near-equal length that make up the item, with their places."""
    cuts = [len(item) * k // (edits + 1) for k in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def closest(item: str, text: str) -> tuple[int, int]:
    """The fewest edits between the item and any part of ``text``, and where that part ends.

    Bit i of the vectors says whether the distance rises or falls from row i to i + 1 of
    the edit table; each character of ``text`` moves a whole column on.
    """
    size = len(item)
    full, top = (1 << size) - 1, 1 << (size - 1)
    where: dict[str, int] = {}
    for k, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << k
    rise, fall, now = full, 0, size
    best, end = size, 0
    for at, c in enumerate(text, 1):
        same = where.get(c, 0)
        turn = same | fall
        flat = (((same & rise) + rise) ^ rise) | same
        up, down = fall | ~(flat | rise) & full, rise & flat
        now += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        rise, fall = down | ~(turn | up) & full, up & turn
        if now < best:
            best, end = now, at
    return best, end


def item_hits(text: str, automaton: ahocorasick.Automaton, items: dict[int, tuple[str, int]]) -> dict[int, tuple[int, int]]:
    """For each item found in ``text``: the edits of its best passage so far, and its end."""
    found: dict[int, tuple[int, int]] = {}
    clear: dict[int, int] = {}
    for end, places in automaton.iter(text):
        for key, offset, length in places:
            item, edits = items[key]
            start = end + 1 - length - offset
            if key in found or clear.get(key) == start:
                continue
            if not edits:
                # The only piece is the item itself.
                if not (text[start - 1 : start].isalnum() or text[end + 1 : end + 2].isalnum()):
                    found[key] = 0, end + 1
                continue
            clear[key] = start
            low = max(0, start - edits)
            distance, stop = closest(item, text[low : start + len(item) + edits])
            if distance <= edits:
                found[key] = distance, low + stop
    return found


def contaminated(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text: str = "text", error_rate: float = 0.05) -> DataFrame:
    """Rows (id, item, edits, stop): benchmark items that documents hold.

    An item counts as held if some passage differs from it by at most ``error_rate`` of
    its characters (inserted, deleted or changed), case and white space aside. ``edits``
    are those of the first passage found, ``stop`` is where it ends in the plain text.
    Items too short for an edit must occur as they are, as whole words. NULL and empty items
    match nothing; so do NULL and empty documents. A repeated row gives its
    result again; items with the same text are reported each; other columns are ignored.
    Items are searched for in blocks, all documents for each.
    """
    spark, schema = docs.sparkSession, "id long, item long, edits int, stop int"
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("text is not null")
    asked = items.select(F.col(item_column).cast("long").alias("item"), F.col(item_text).alias("text")).where("text is not null")
    blocks, found = max(1, -(-asked.count() // ITEM_BLOCK)), None
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        wanted = [(r["item"], plain(r["text"])) for r in rows]
        own = spark.sparkContext.broadcast([(i, t, int(len(t) * error_rate)) for i, t in wanted if t])

        def run(batches: Iterator[pa.RecordBatch], own=own) -> Iterator[pa.RecordBatch]:
            places: dict[str, list[tuple[int, int, int]]] = {}
            for key, (_, text, edits) in enumerate(own.value):
                for offset, piece in pieces(text, edits):
                    places.setdefault(piece, []).append((key, offset, len(piece)))
            automaton = ahocorasick.Automaton()
            for piece, at in places.items():
                automaton.add_word(piece, at)
            automaton.make_automaton()
            texts = {key: (text, edits) for key, (_, text, edits) in enumerate(own.value)}
            for batch in batches:
                out = []
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    hits = item_hits(plain(text.as_py()), automaton, texts) if places else {}
                    out += [(doc, own.value[key][0], *hit) for key, hit in hits.items()]
                columns = [pa.array([row[k] for row in out], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.int32(), pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "item", "edits", "stop"])

        part = texts.mapInArrow(run, schema)
        found = part if found is None else found.union(part)
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item; rows with a NULL id stay."""
    held = contaminated(docs, items, id_column, **options).select(F.col("id").alias("_held")).distinct()
    return docs.join(held, docs[id_column].cast("long") == held["_held"], "left_anti")
