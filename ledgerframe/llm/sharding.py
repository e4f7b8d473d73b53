"""A uniform shuffle into shards of exact sizes, in DataFrame operations.

How many rows each input partition sends to each shard is drawn first, from the
distribution a uniform shuffle would give (multivariate hypergeometric). The rows are
then permuted within their partition and cut by those counts, exchanged, and permuted
again within their shard.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.llm.storage import materialise


def draw_marked(rng: np.random.Generator, marked: int, others: int, draws: int) -> int:
    """How many of ``draws`` rows taken without replacement are marked ones.

    Inverts the distribution over 14 standard deviations around its mean; counts may be
    of any size.
    """
    total = marked + others
    low, high = max(0, draws - others), min(marked, draws)
    if low == high:
        return low
    mean = draws * marked / total
    spread = int(14 * (mean * (others / total) * ((total - draws) / max(1, total - 1))) ** 0.5) + 40
    k = np.arange(max(low, int(mean) - spread), min(high, int(mean) + spread) + 1, dtype=float)
    step = np.log((marked - k[:-1]) * (draws - k[:-1])) - np.log((k[1:]) * (others - draws + k[1:]))
    weight = np.cumsum(np.r_[0.0, step])
    chance = np.cumsum(np.exp(weight - weight.max()))
    return int(k[np.searchsorted(chance, rng.random() * chance[-1], "right")])


def communication_matrix(rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows each partition sends to each shard; shard totals differ by one at most."""
    rng, total = np.random.default_rng(seed), sum(rows)
    room = [total // shards + (k < total % shards) for k in range(shards)]
    matrix = np.zeros((len(rows), shards), np.int64)
    for p, left in enumerate(rows):
        free = sum(room)
        for k in range(shards):
            matrix[p, k] = sent = draw_marked(rng, room[k], free - room[k], left)
            free -= room[k]
            left -= sent
            room[k] -= sent
    return matrix


def shuffle_to_shards(df: DataFrame, shards: int, seed: int = 7, rows_per_run: int = 1 << 20) -> DataFrame:
    """``df`` with two more columns: ``shard`` from 0, and ``slot``, the row's place in it.

    Every order of the rows is equally likely. Shards hold equal numbers of rows, or one
    more; slots run from 0 without gaps. Each row counts by itself, whatever it holds:
    repeated rows and NULLs are dealt like others, an empty table stays empty. Existing
    columns ``shard`` or ``slot`` are replaced.

    A shard's final order is settled in runs of about ``rows_per_run`` rows, so no task
    sorts a whole shard.
    """
    kept = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    row = F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row")
    # Each partition's numbers start from the seed plus its own number: seeds must lie further apart than that.
    drawn = df.select(row, F.spark_partition_id().alias("part"), F.rand(seed).alias("draw"), F.rand(seed + (1 << 40)).alias("order"))
    placed = drawn.sortWithinPartitions("draw").withColumn("place", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1))
    placed = materialise(placed.drop("draw"), "permuted")

    counts = placed.groupBy("part").count().orderBy("part").collect()
    matrix = communication_matrix([r["count"] for r in counts], shards, seed)
    ends = json.dumps([{"part": r["part"], "ends": np.cumsum(m).tolist()} for r, m in zip(counts, matrix, strict=True)])
    cuts = df.sparkSession.range(1).select(F.inline(F.from_json(F.lit(ends), "array<struct<part int, ends array<bigint>>>")))
    sent = placed.join(F.broadcast(cuts), "part").withColumn("shard", F.size(F.filter("ends", lambda e: e <= F.col("place"))))

    runs = max(1, -(-sum(r["count"] for r in counts) // (shards * rows_per_run)))
    sent = sent.withColumn("run", F.floor(F.col("order") * runs).cast("int")).select("row", "shard", "run", "order", "part", "place")
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sent.groupBy("shard", "run").count().select("shard", "run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("from"))
    within = Window.partitionBy("shard", "run").orderBy("order", "part", "place")
    slot = (F.col("from") + F.row_number().over(within) - 1).cast("long")
    return sent.join(F.broadcast(sizes), ["shard", "run"]).withColumn("slot", slot).select("row.*", "shard", "slot")
