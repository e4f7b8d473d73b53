"""Mixing sources to target weights by pivotal rounding.

A source's target over its size says how often each of its documents should appear on
average. The whole part is certain; the fraction is settled in pairs: two documents
trade words until one of them is in or out, at odds that leave both expectations as
they were, and the other goes on to the next pair. What one task leaves over meets the
rest of its source further up a tree, so a source's words come within half a document of
its target, however its documents are spread.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.storage import materialise

#: Documents that one task of the tree settles.
FAN_IN = 4096


def word_count(text: str) -> Column:
    """Words of a text (runs of anything but ASCII white space); 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: Sequence[int], weights: Sequence[float], most: float) -> list[float]:
    """Share the sum of ``sizes`` by weight, no source above ``most`` times its size.

    What a full source can't take is shared among the others by weight, until none is
    above its limit.
    """
    out, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        unit = left / sum(weights[k] for k in open_)
        full = {k for k in open_ if weights[k] * unit > most * sizes[k]}
        for k in full or open_:
            out[k] = most * sizes[k] if full else weights[k] * unit
        if not full:
            break
        left -= sum(out[k] for k in full)
        open_ -= full
    return out


def settle(chances: np.ndarray, sizes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move words between pairs of documents until at most one chance is neither 0 nor 1.

    The sum of chance times size stays the same, and so does each chance on average.
    """
    chances, at, draws = chances.astype(float), None, rng.random(len(chances))
    for k in range(len(chances)):
        if not 0 < chances[k] < 1:
            continue
        if at is None:
            at = k
            continue
        p, q, s, t = chances[at], chances[k], sizes[at], sizes[k]
        up, down = min((1 - p) * s, q * t), min(p * s, (1 - q) * t)
        if draws[k] * (up + down) < down:
            ends = (p + up / s, q - up / t), ((1 - p) * s <= q * t, q * t <= (1 - p) * s, 1.0, 0.0)
        else:
            ends = (p - down / s, q + down / t), (p * s <= (1 - q) * t, (1 - q) * t <= p * s, 0.0, 1.0)
        (p, q), (first, second, p_end, q_end) = ends
        chances[at], chances[k] = p_end if first else p, q_end if second else q
        at = None if first and second else k if first else at
    return chances


def _settled(state: DataFrame, seed: int) -> DataFrame | None:
    """Settle (source, size, spot, row, chance) up the tree; one row of a source may keep a fraction."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        # Large documents first: the one left over at the end is then a small one.
        group = group.sort_values(["size", "spot", "row"], ascending=[False, True, True], ignore_index=True)
        rng = np.random.default_rng([seed, int(group["spot"].iloc[0]) % (1 << 63), len(group)])
        group["chance"] = settle(group["chance"].to_numpy(), group["size"].to_numpy(), rng)
        return group[["source", "size", "spot", "row", "chance"]]

    done = None
    while True:
        counts = materialise(state.groupBy("source").agg(F.ceil(F.count("*") / FAN_IN).alias("parts")), "parts")
        most = counts.agg(F.max("parts")).first()[0]
        if not most:
            return done
        state = state.join(counts.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of")))
        part = F.pmod(F.xxhash64("spot", "parts"), F.col("parts"))
        state = materialise(state.groupBy("source", part).applyInPandas(run, "source string, size double, spot long, row long, chance double"), "settled")
        ready = state if most == 1 else state.where("chance in (0, 1)")
        done = ready if done is None else done.union(ready)
        if most == 1:
            return done
        state = state.where("chance not in (0, 1)")


def mix(
    docs: DataFrame, id_column: str = "doc_id", size_column: str = "size", source_column: str = "source", weights: Sequence[float] = (1.0, 2.0, 3.0), most: float = 3.0, seed: int = 11
) -> DataFrame:
    """``docs`` with columns source_size, target and copies.

    Sources take ``weights`` in turn, in code-point order, NULL last, and share as many
    words as there are; ``most`` bounds how often a source, and any of its documents, is
    repeated. ``copies`` says how often the mix holds the document. Documents of size 0
    or NULL have no copies. Columns of ``docs`` with the names of the new ones are
    replaced. Draws follow from the ids and the seed, so a rerun agrees.
    """
    # The documents' own columns travel packed, whatever their names.
    kept = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("source_size", "target", "copies")]).alias("doc")
    source, size = F.col(source_column).cast("string").alias("source"), F.coalesce(F.col(size_column), F.lit(0)).alias("size")
    rows = docs.select(kept, source, size, F.xxhash64(F.lit(seed), id_column).alias("spot"))
    totals = rows.groupBy("source").agg(F.sum("size").alias("size")).collect()
    totals.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    sizes = [r["size"] for r in totals]
    shares = targets(sizes, [weights[k % len(weights)] for k in range(len(sizes))], most)
    table = docs.sparkSession.createDataFrame([(r["source"], n, t) for r, n, t in zip(totals, sizes, shares, strict=True)], "of string, source_size long, target double")
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rated = rows.join(table, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumns({"rate": rate, "row": F.monotonically_increasing_id()})
    rated = materialise(rated, "rated")

    state = rated.select("source", F.col("size").cast("double").alias("size"), "spot", "row", (F.col("rate") - F.floor("rate")).alias("chance"))
    settled, extra = _settled(state.where("chance > 0"), seed), F.lit(0)
    if settled is not None:
        # One document of a source may be left in between; it goes where the target is nearer.
        rated = rated.join(settled.select("row", (F.col("chance") >= 0.5).cast("int").alias("extra")), "row", "left")
        extra = F.coalesce("extra", F.lit(0))
    return rated.select("doc.*", "source_size", "target", (F.floor("rate") + extra).cast("long").alias("copies"))
