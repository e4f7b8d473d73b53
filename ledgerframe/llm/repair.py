"""Cheapest edits that give damaged chats a regular structure again.

A chat should be empty, or an optional system turn and then user and assistant turns in
alternation. Blank and repeated turns go; which others to keep, relabel or drop, and where
to add one, is a shortest path over what was written last. Long chats are cut into chunks
whose costs are found at the same time, from a guess of what follows them. A second
pass hands each chunk what its successor found, and recomputes it only as far as the
costs differ by more than a constant: from there on the same edits are best. The path is
then read off those costs from the front.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.storage import materialise

#: What the last turn written was.
NONE, SYSTEM, USER, ASSISTANT = range(4)
#: The turn that an added or relabelled one has to be, and the turns that may follow.
DUE = (USER, USER, ASSISTANT, USER)
FOLLOWS = ({SYSTEM, USER}, {USER}, {ASSISTANT}, {USER})
NAMES = {USER: "user", ASSISTANT: "assistant"}
#: A turn's kind is what its role begins with (0 for anything else), plus 4 if its text breaks off.
INITIALS, CUT_OFF = {"s": SYSTEM, "u": USER, "a": ASSISTANT}, 4
CHUNK_BITS = 10
#: Edits sent on at a time.
RUN = 1 << 16

_BLANK = r"^[\x20\x09-\x0D]*\z"
_FINISHED = r"[.!?][\x20\x09-\x0D]*\z"


@dataclass(frozen=True)
class Costs:
    """Costs of edits; ``cut_off`` is added for each turn that stays though its text breaks off."""

    keep: int = 0
    relabel: int = 1
    delete: int = 2
    insert: int = 5
    cut_off: int = 5

    def of(self, edit: str) -> int:
        return {"K": self.keep, "R": self.relabel, "D": self.delete, "I": self.insert}[edit]


@dataclass
class Paths:
    """All cost vectors that can occur, and what follows from each.

    A vector holds the least cost of the rest of a chat for each last turn, less the smallest of
    them. Costs are whole numbers and inserting bounds their differences, so there are few.
    ``before[v][kind]`` is the vector ahead of a turn with vector ``v`` behind it;
    ``edits[v][kind][last]`` are the best edits there, as (letter, new last turn).
    """

    costs: Costs = field(default_factory=Costs)

    def __post_init__(self) -> None:
        self.end = tuple(self._with_inserts([0, 10**6, 10**6, 0]))
        self.vectors, self.before, self.edits = [self.end], [], []
        for vector in self.vectors:
            self.before.append([])
            self.edits.append([])
            for kind in range(8):
                ahead = self._with_inserts([min(c for _, _, c in self._moves(vector, kind, last)) for last in range(4)])
                self.edits[-1].append([self._best(vector, kind, last, ahead) for last in range(4)])
                ahead = tuple(c - min(ahead) for c in ahead)
                if ahead not in self.vectors:
                    self.vectors.append(ahead)
                self.before[-1].append(self.vectors.index(ahead))

    def _with_inserts(self, costs: list[int]) -> list[int]:
        for _ in range(4):
            costs = [min(c, self.costs.insert + costs[DUE[last]]) for last, c in enumerate(costs)]
        return costs

    def _moves(self, vector: tuple[int, ...], kind: int, last: int) -> list[tuple[str, int, int]]:
        """What can be done with a turn: letter, last turn afterwards, and cost to the end."""
        stays, own = self.costs.cut_off * (kind >= CUT_OFF), kind % CUT_OFF
        moves = [("D", last, self.costs.delete + vector[last])]
        if own in FOLLOWS[last]:
            moves.append(("K", own, self.costs.keep + stays + vector[own]))
        return [*moves, ("R", DUE[last], self.costs.relabel + stays + vector[DUE[last]])]

    def _best(self, vector: tuple[int, ...], kind: int, last: int, ahead: list[int]) -> list[tuple[str, int]]:
        """The edits of least cost up to and with this turn, least letters first."""
        out: list[tuple[str, int]] = []
        while True:
            moves = self._moves(vector, kind, last) + [("I", DUE[last], self.costs.insert + ahead[DUE[last]])]
            letter, then, _ = min(m for m in moves if m[2] == ahead[last])
            out.append((letter, then))
            if letter != "I":
                return out
            last = then

    def closing(self, last: int) -> list[tuple[str, int]]:
        """Turns to add at the end of a chat."""
        out = []
        while self.end[last]:
            last = DUE[last]
            out.append(("I", last))
        return out


def _costs_ahead(paths: Paths, kinds: list[int], end: int, known: list[int] | None = None) -> list[int]:
    """The vector ahead of each turn, and last the one behind all. Stops where it meets ``known``."""
    out = [0] * len(kinds) + [end] if known is None else [*known[:-1], end]
    for k in range(len(kinds) - 1, -1, -1):
        end = paths.before[end][kinds[k]]
        if known is not None and known[k] == end:
            break
        out[k] = end
    return out


def best_edits(turns: DataFrame, paths: Paths) -> DataFrame:
    """Edits (conv_id, place, step, edit, last) of all turns (conv_id, place, kind).

    ``last`` is what the last turn written is after the edit. A turn's own edit has the highest
    step at its place; turns to add come before it, and those at a chat's end have no place.
    """
    key = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}"
    chunks = turns.groupBy("conv_id", F.shiftright("place", CHUNK_BITS).alias("chunk"))
    chunks = chunks.agg(F.sort_array(F.collect_list(F.struct("place", "kind"))).alias("turns")).select("conv_id", "chunk", "turns.place", "turns.kind")
    names, costs = ["conv_id", "chunk", "place", "kind", "ahead", "closes"], pa.list_(pa.int32())

    def guess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ahead = [_costs_ahead(paths, kinds, 0) for kinds in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ahead, costs)], names[:5])

    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat, end = object(), 0
        for batch in batches:
            ahead, closes = [], []
            for own, kinds, known in zip(*(batch.column(c).to_pylist() for c in (0, 3, 4)), strict=True):
                # Each chunk was taken for the last of its chat, which holds for the first one met here.
                closes.append(own != chat)
                ahead.append(known if own != chat else _costs_ahead(paths, kinds, end, known))
                chat, end = own, ahead[-1][0]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(ahead, costs), pa.array(closes)], names)

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, rows = NONE, []
        for batch in batches:
            for chat, _, places, kinds, ahead, closes in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for place, kind, behind in zip(places, kinds, ahead[1:], strict=True):
                    for step, (edit, then) in enumerate(paths.edits[behind][kind][last]):
                        rows.append((chat, place, step, edit, then))
                        last = then
                if closes:
                    rows += [(chat, None, step, *move) for step, move in enumerate(paths.closing(last))]
                    last = NONE
                if len(rows) >= RUN:
                    yield _batch(rows, batch.schema.field(0).type)
                    rows = []
            if rows:
                yield _batch(rows, batch.schema.field(0).type)
                rows = []

    schema = f"{key}, chunk long, place array<long>, kind array<int>, ahead array<int>"
    guessed = chunks.mapInArrow(guess, schema).repartition("conv_id")
    corrected = guessed.sortWithinPartitions("conv_id", F.desc("chunk")).mapInArrow(correct, f"{schema}, closes boolean")
    return corrected.sortWithinPartitions("conv_id", "chunk").mapInArrow(trace, f"{key}, place long, step int, edit string, last int")


def _batch(rows: list[tuple], key: pa.DataType) -> pa.RecordBatch:
    kinds = (key, pa.int64(), pa.int32(), pa.string(), pa.int32())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["conv_id", "place", "step", "edit", "last"])


def repair_chats(turns: DataFrame, costs: Costs | None = None) -> DataFrame:
    """The turns of all chats with their faults and the cheapest edits that mend them.

    ``turns`` has columns conv_id, turn, role and text; others are ignored. A chat's turns follow
    ``turn``, NULL first, then role, then text (its first 256 characters and a hash).
    Returns rows (conv_id, place, step, turn, role, text, fault, edit, new_role): every turn, and
    every one to add (without turn, role and text). ``place`` and ``step`` give the order, a NULL place
    comes last. ``fault`` is ``blank`` (only white space, or NULL), ``duplicate`` (role and text occur
    earlier in the chat), ``truncated`` (no ``.``, ``!`` or ``?`` at the end) or NULL. ``edit`` is K to
    keep the turn, R to give it ``new_role``, D to delete it or I to insert one; of equally cheap
    ways the one whose letters come first in the alphabet. What remains is empty, or an
    optional system turn and pairs of user and assistant turns, told by how roles begin.
    A NULL role is an empty one.
    """
    text, role = (F.coalesce(c, F.lit("")).alias(c) for c in ("text", "role"))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role, text)
    # The last keys tell long texts and repeated rows apart, so that a chat of any kind can be cut anywhere.
    order = [F.col("conv_id"), F.col("turn"), F.col("role"), F.left("text", F.lit(256)), F.xxhash64("text"), F.col("copy")]
    rows = rows.withColumn("copy", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    kind = F.coalesce(*[F.when(F.startswith("role", F.lit(c)), k) for c, k in INITIALS.items()], F.lit(0))
    kind = kind + F.when(F.col("text").rlike(_FINISHED), 0).otherwise(CUT_OFF)
    rows = materialise(rows.drop("copy").withColumns({"place": F.monotonically_increasing_id(), "blank": F.col("text").rlike(_BLANK), "kind": kind}), "turns")

    first = rows.where("not blank").groupBy("conv_id", F.md5(F.concat_ws(":", F.length("role"), "role", "text"))).agg(F.min("place").alias("place"), F.min("kind").alias("kind"))
    edits = best_edits(first.select("conv_id", "place", "kind"), Paths(costs or Costs())).withColumnRenamed("conv_id", "chat")
    both = rows.join(edits, "place", "full_outer")
    added = F.col("edit") == "I"
    fault = F.when(F.col("blank"), "blank").when(F.col("edit").isNull(), "duplicate").when(F.col("kind") >= CUT_OFF, "truncated")
    new = F.when(F.col("edit") == "K", F.col("role")).when(F.col("edit") != "D", F.when(F.col("last") == USER, NAMES[USER]).otherwise(NAMES[ASSISTANT]))
    own = [F.when(F.coalesce(added, F.lit(False)), None).otherwise(c).alias(name) for name, c in (("turn", F.col("turn")), ("role", F.col("role")), ("text", F.col("text")), ("fault", fault))]
    return both.select(F.coalesce("conv_id", "chat").alias("conv_id"), "place", F.coalesce("step", F.lit(0)).alias("step"), *own, F.coalesce("edit", F.lit("D")).alias("edit"), new.alias("new_role"))


def summarise_repairs(repaired: DataFrame, costs: Costs | None = None) -> DataFrame:
    """One row per chat of ``repair_chats``: what was wrong, and what mending it takes.

    Returns rows (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256):
    turn numbers missing between the first and the last, turns by fault, neighbours whose
    roles may not follow each other, the edits' cost and letters, and a digest of the repaired
    turns (``role:text``, joined by newlines). Rows stream by in order, so a chat of any length
    takes no more memory than its letters.
    """
    costs = costs or Costs()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat = None
        for batch in batches:
            done = []
            for key, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if chat is None or chat.key != key:
                    if chat is not None:
                        done.append(chat.result())
                    chat = _Summary(key, costs)
                chat.add(*row)
            yield _summaries(done, batch.schema.field(0), counts)
        if chat is not None:
            yield _summaries([chat.result()], batch.schema.field(0), counts)

    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_last("place"), "step")
    return ordered.select("conv_id", "turn", "role", "text", "fault", "edit", "new_role").mapInArrow(run, schema)


def _summaries(rows: list[tuple], key: pa.Field, counts: list[str]) -> pa.RecordBatch:
    fields = [key, *(pa.field(c, pa.int64()) for c in counts), pa.field("audit", pa.string()), pa.field("repaired_sha256", pa.string())]
    columns = zip(*rows, strict=True) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, fields, strict=True)], [f.name for f in fields])


class _Summary:
    """Counts over the turns of one chat, in order."""

    def __init__(self, key: object, costs: Costs):
        self.key, self.costs = key, costs
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.cost = self.numbers = 0
        self.first = self.last = self.before = None
        self.audit: list[str] = []
        self.kept, self.digest = 0, hashlib.sha256()

    def add(self, turn: int | None, role: str | None, text: str | None, fault: str | None, edit: str, new_role: str | None) -> None:
        self.audit.append(edit)
        self.cost += self.costs.of(edit) + (self.costs.cut_off if fault == "truncated" and edit != "D" else 0)
        if fault:
            self.faults[fault] += 1
        if edit != "I":
            if turn is not None and turn != self.last:
                self.first, self.last, self.numbers = turn if self.first is None else self.first, turn, self.numbers + 1
            self.illegal += self.before is not None and self.before + role[:1] not in ("su", "ua", "au")
            self.before = role[:1]
        if edit != "D":
            self.digest.update(f"{chr(10) if self.kept else ''}{new_role}:{text or ''}".encode())
            self.kept += 1

    def result(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        return (self.key, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())
