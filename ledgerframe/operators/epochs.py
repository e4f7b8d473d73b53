"""Which gateways were paid in which reward epochs, as bits of whole numbers.

A gateway's name is long and its epochs are many. Epochs are numbered, and ``WORD`` of them
share one row per gateway: bit ``k`` of word ``w`` stands for epoch ``WORD * w + k``. Rows of a
stretch of time mostly lie together, so they are merged before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.plans import common

WORD = 64


def numbered_epochs(rewards: DataFrame) -> DataFrame:
    """``time, epoch``: the distinct times in order, from 0. They grow with time, not with the network."""
    return rewards.select("time").distinct().withColumn("epoch", F.row_number().over(Window.orderBy("time")).cast("long") - 1)


def paid_words(rewards: DataFrame, epochs: DataFrame) -> DataFrame:
    """``gateway, word, bits``: the numbered epochs in which each real gateway was paid."""
    paid = rewards.where(common.is_real_gateway()).select("gateway", "time").join(F.broadcast(epochs.select("time", "epoch")), "time")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("epoch", F.lit(WORD)).cast("int"))
    return paid.groupBy("gateway", F.floor(F.col("epoch") / WORD).cast("int").alias("word")).agg(F.bit_or(bit).alias("bits"))
