"""Incremental versions of the reward and supply reports over streams of ledger rows.

Every job here keeps exact running aggregates, in Spark's state store or in tables beside the
result, with **no watermark**, so a row that arrives long after later rows still counts, and the
final result does not depend on arrival order or batch boundaries. After each
micro-batch the changed rows are put into a plain Parquet table under the job's
output folder, of which only the days or key ranges that they belong to are written.
The checkpoint folder holds source offsets and state, so a stopped job resumes where it
left off; a batch that runs again puts the same rows in the same places.

Each ``start_*`` function takes a streaming DataFrame and output/checkpoint paths
and runs until the available input is processed; each ``read_*`` reads the
current result.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.functions import units
from ledgerframe.operators import rangejoin
from ledgerframe.operators.epochs import WORD, paid_words
from ledgerframe.plans import common
from ledgerframe.plans.accounts import running_totals, supply_rises
from ledgerframe.plans.rewards import distribution
from ledgerframe.sources import partitions, schemas


def table_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Stream one ledger table from ``<folder>/<table>.parquet``, a file or a folder of parts.

    Parts are read in order of arrival, at most ``max_files_per_trigger`` per micro-batch.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(folder, f"{table}.parquet"))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        raise FileNotFoundError(path.toString())
    stream = spark.readStream.schema(schemas.TABLES[table]).option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.getFileStatus(path).isDirectory():
        return stream.parquet(path.toString())
    return stream.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def run_to_completion(writer, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise RuntimeError(str(q.exception()))


def _paths(out_dir: str) -> tuple[str, str]:
    return os.path.join(out_dir, "result"), os.path.join(out_dir, "_checkpoint")


def _run(changes: DataFrame, out_dir: str, store: Callable[[DataFrame], None], mode: str = "update") -> None:
    """Hand each micro-batch to ``store``, computed once however often it is read there."""

    def on_batch(batch: DataFrame, _: int) -> None:
        batch = batch.persist()
        store(batch)
        batch.unpersist()

    run_to_completion(changes.writeStream.outputMode(mode).foreachBatch(on_batch), _paths(out_dir)[1])


def _keep(changes: DataFrame, out_dir: str, keys: list[str], part: Column) -> None:
    """Keep the latest row of each key in the result table."""
    _run(changes, out_dir, lambda batch: partitions.merge(batch.withColumn("part", part), _paths(out_dir)[0], keys))


def _result(spark: SparkSession, out_dir: str) -> DataFrame:
    return partitions.stored(spark, _paths(out_dir)[0]).drop("part")


# --- paid epochs --------------------------------------------------------------------


def _run_on_pay(rewards: DataFrame, out_dir: str, store: Callable[[SparkSession, int, list[int]], None]) -> None:
    """Keep what each epoch paid to whom, and call ``store`` with each batch's number and words of epochs.

    The table ``epochs`` has the totals of each batch by time, in a partition of its own, and the
    number that an epoch got when it first arrived. The table ``paid`` has a bit per gateway and epoch
    (``operators.epochs``), which a batch that runs again sets again.
    """
    epochs, paid = os.path.join(out_dir, "epochs"), os.path.join(out_dir, "paid")

    def on_batch(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        came = batch.groupBy("time").agg(F.count(F.lit(1)).alias("entries"), units.exact_sum("amount").alias("amount"))
        known = partitions.stored(spark, epochs).where(F.col("part") != number) if partitions.exists(spark, epochs) else spark.createDataFrame([], "time long, epoch long")
        known = known.select("time", "epoch").distinct()
        first = known.agg(F.coalesce(F.max("epoch") + 1, F.lit(0))).first()[0]
        came = came.join(known, "time", "left")
        fresh = F.row_number().over(Window.partitionBy(F.col("epoch").isNull()).orderBy("time")) - 1
        partitions.replace(came.withColumns({"epoch": F.coalesce("epoch", fresh + first), "part": F.lit(number)}), epochs, [number])

        came = partitions.stored(spark, epochs, [number]).select("time", "epoch")
        touched = sorted(r["word"] for r in came.select(F.floor(F.col("epoch") / WORD).cast("int").alias("word")).distinct().collect())
        if touched:
            words = paid_words(batch, came).withColumnRenamed("word", "part")
            if partitions.exists(spark, paid):
                words = words.unionByName(partitions.stored(spark, paid, touched)).groupBy("gateway", "part").agg(F.bit_or("bits").alias("bits"))
            partitions.replace(words, paid, touched)
            store(spark, number, touched)

    run_to_completion(rewards.select("time", "gateway", "amount").writeStream.foreachBatch(on_batch), _paths(out_dir)[1])


# --- epoch totals -------------------------------------------------------------------


def start_epoch_reward_totals(rewards: DataFrame, out_dir: str) -> None:
    """Per epoch: entries, exact amount and distinct real gateways, kept current."""

    def store(spark: SparkSession, _: int, words: list[int]) -> None:
        epochs = partitions.stored(spark, os.path.join(out_dir, "epochs")).groupBy("time", "epoch").agg(F.sum("entries").alias("entries"), units.exact_sum("amount").alias("amount"))
        epochs = epochs.withColumn("part", F.floor(F.col("epoch") / WORD).cast("int")).where(F.col("part").isin(words))
        paid = partitions.stored(spark, os.path.join(out_dir, "paid"), words)
        counts = paid.groupBy("part").agg(F.array(*[F.count_if(F.getbit("bits", F.lit(k)) == 1) for k in range(WORD)]).alias("counts"))
        gateways = F.coalesce(F.get("counts", F.pmod("epoch", F.lit(WORD)).cast("int")), F.lit(0))
        totals = epochs.join(counts, "part", "left").select("part", "time", "entries", "amount", gateways.alias("gateways"))
        partitions.replace(totals, _paths(out_dir)[0], words)

    _run_on_pay(rewards, out_dir, store)


def read_epoch_reward_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    return _result(spark, out_dir).select("time", "entries", "amount", units.scaled("amount").alias("hnt"), "gateways")


# --- per account and day --------------------------------------------------------------


def start_account_daily_rewards(rewards: DataFrame, out_dir: str) -> None:
    sec = F.col("gateway").eqNullSafe(F.lit(units.SECURITIES_GATEWAY))
    agg = rewards.groupBy("account", common.reward_day().alias("day")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum(units.exact("amount")).alias("amount"),
        F.sum(F.when(sec, units.exact("amount")).otherwise(F.lit(0).cast(units.EXACT))).alias("sec_amount"),
    )
    _keep(agg, out_dir, ["account", "day"], F.col("day"))


def read_account_daily_rewards(spark: SparkSession, out_dir: str) -> DataFrame:
    return _result(spark, out_dir).select("account", "day", "entries", units.scaled("amount").alias("hnt"), units.scaled("sec_amount").alias("securities_hnt"))


# --- per hex and day -----------------------------------------------------------------


def start_hex_daily_rewards(rewards: DataFrame, inventory: DataFrame, out_dir: str) -> None:
    """Rewards per (current cell, day), joining the stream to the fixed inventory."""
    inv = inventory.where(F.col("location_hex").isNotNull()).select(
        F.col("address").alias("gateway"), F.col("location_hex").alias("hex")
    )
    j = rewards.where(common.is_real_gateway()).join(inv, "gateway", "inner")
    agg = j.groupBy("hex", common.reward_day().alias("day")).agg(
        F.count(F.lit(1)).alias("entries"), F.sum(units.exact("amount")).alias("amount")
    )
    _keep(agg, out_dir, ["hex", "day"], F.col("day"))


def read_hex_daily_rewards(spark: SparkSession, out_dir: str) -> DataFrame:
    return _result(spark, out_dir).select("hex", "day", "entries", units.scaled("amount").alias("hnt"))


# --- per gateway --------------------------------------------------------------------


def start_gateway_activity(rewards: DataFrame, out_dir: str) -> None:
    agg = rewards.where(F.col("gateway").isNotNull()).groupBy("gateway").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum(units.exact("amount")).alias("amount"),
        F.min("block").alias("first_block"),
        F.max("block").alias("last_block"),
        F.max("time").alias("last_time"),
    )
    _keep(agg, out_dir, ["gateway"], partitions.key_part("gateway"))


def read_gateway_activity(spark: SparkSession, out_dir: str) -> DataFrame:
    return _result(spark, out_dir).select("gateway", "entries", units.scaled("amount").alias("hnt"), "first_block", "last_block", "last_time")


# --- valued rewards -----------------------------------------------------------------


def start_valued_rewards(rewards: DataFrame, prices: DataFrame, out_dir: str) -> None:
    """Append each reward valued at the price in force (a stream-static as-of join).

    Each micro-batch has a partition of its own, which it writes anew if it runs again. Tasks
    put equal names next to each other, so that these take up little room here and wherever
    the rows are written next.
    """
    p = prices.select(F.col("block").alias("price_block"), "price")
    v = rangejoin.asof_backward(rewards, "block", p, "price_block", how="left")
    usd_price = units.scaled("price")
    out = v.select(
        "block", "time", "transaction_hash", "account", "gateway", "amount", "price_block",
        usd_price.alias("usd_oracle_price"), (units.scaled("amount") * usd_price).alias("usd_amount"),
    )

    def on_batch(batch: DataFrame, number: int) -> None:
        # One number to sort by: accounts, and within an account its gateways.
        names = F.shiftleft(F.hash("account").cast("long"), 32) + F.hash("gateway")
        rows = batch.sortWithinPartitions(names)
        rows.write.options(**partitions.COMPACT).mode("overwrite").parquet(os.path.join(out_dir, "valued", f"part={number}"))

    run_to_completion(out.writeStream.foreachBatch(on_batch), _paths(out_dir)[1])


def read_valued_rewards(spark: SparkSession, out_dir: str) -> DataFrame:
    """The valued rows, with those that earlier versions stored in ``result``."""
    before, now = _paths(out_dir)[0], os.path.join(out_dir, "valued")
    tables = [path for path in (before, now) if partitions.exists(spark, path)] or [now]
    return reduce(DataFrame.unionByName, [spark.read.parquet(path).drop("part") for path in tables])


# --- daily epoch statistics -------------------------------------------------------------


def start_daily_epoch_stats(rewards: DataFrame, out_dir: str) -> None:
    """Totals of reward epochs by UTC day, from which their daily statistics are read."""
    epochs = rewards.groupBy("time").agg(F.sum(units.exact("amount")).alias("amount"))
    _keep(epochs, out_dir, ["time"], common.reward_day())


def read_daily_epoch_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    epochs = partitions.stored(spark, _paths(out_dir)[0]).withColumn("hnt", units.scaled("amount"))
    return epochs.groupBy(F.col("part").alias("day")).agg(*distribution("hnt", "amount")).select("day", "epochs", "min", "max", "total", "median", "stddev")


# --- daily supply -------------------------------------------------------------------


def start_daily_supply(accounts: DataFrame, cutoffs: DataFrame, out_dir: str) -> None:
    """The supply series kept current from a stream of balance snapshots.

    ``cutoffs`` is a fixed frame ``date, block`` (the latest block at or before each
    midnight). Snapshots are tagged with the first cutoff at or above their block
    (a stream-static range join) and the peak per (address, cutoff) is kept in
    state. What accounts add to supply at each cutoff is stored per group of accounts,
    and computed again for the groups that a batch touches.
    """
    cut = cutoffs.select(F.col("block").alias("cutoff")).where(F.col("cutoff").isNotNull()).distinct()
    pos = accounts.where(F.col("balance") > 0).select("address", "block", "balance")
    tagged = rangejoin.first_at_or_above(pos, "block", cut, "cutoff")
    peaks = tagged.groupBy("address", "cutoff").agg(F.max("balance").alias("peak"))
    by_account = os.path.join(out_dir, "peaks")

    def store(batch: DataFrame) -> None:
        groups = partitions.merge(batch.withColumn("part", partitions.key_part("address")), by_account, ["address", "cutoff"])
        if groups:
            rises = supply_rises(partitions.stored(batch.sparkSession, by_account, groups), "part")
            partitions.replace(rises, _paths(out_dir)[0], groups)

    _run(peaks, out_dir, store)


def read_daily_supply(spark: SparkSession, out_dir: str, cutoffs: DataFrame) -> DataFrame:
    """The current series: every requested date, 0.0 before any snapshot, NULL without a block."""
    rises = spark.createDataFrame([], "cutoff bigint, supply decimal(38,0)")
    if partitions.exists(spark, _paths(out_dir)[0]):
        rises = _result(spark, out_dir).groupBy("cutoff").agg(units.exact_sum("supply").alias("supply"))
    supply = running_totals(cutoffs.select(F.col("block").alias("cutoff")).where(F.col("cutoff").isNotNull()).distinct(), rises, ["supply"])
    return cutoffs.join(supply, F.col("block") == F.col("cutoff"), "left").select("date", "block", units.scaled("supply").alias("hnt"))


# --- silent gateways ------------------------------------------------------------------


def _silences(paid: DataFrame, times: list[int], numbers: list[int], missed: int) -> DataFrame:
    """``gateway, last_paid, reported`` from words of paid epochs; ``numbers`` are those of the epochs at ``times``."""
    at, place = np.array(times), np.zeros(max(numbers) + 1, np.int64)
    place[numbers] = np.arange(len(times))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for words in batch.column(1):
                word, bits = (words.values.field(k).to_numpy() for k in range(2))
                places = np.sort(place[np.flatnonzero(np.unpackbits(bits.view(np.uint8), bitorder="little")) % WORD + np.repeat(word.astype(np.int64) * WORD, np.bitwise_count(bits.view(np.uint64)))])
                following = np.append(places[1:], len(at) + missed)
                found.append(places[(following - places > missed) & (places + missed < len(at))])
            rows, ends = np.repeat(np.arange(len(found)), [len(x) for x in found]), np.concatenate([np.zeros(0, np.int64), *found])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(at[ends]), pa.array(at[np.minimum(ends + missed, len(at) - 1)])], ["gateway", "last_paid", "reported"])

    return paid.groupBy("gateway").agg(F.collect_list(F.struct("part", "bits"))).mapInArrow(run, "gateway string, last_paid long, reported long")


def start_silent_gateways(rewards: DataFrame, out_dir: str, missed: int = 48) -> None:
    """Report gateways that go ``missed`` reward epochs without pay, as soon as the last of them arrives.

    An epoch that a batch brings, new or late, can only change reports on pay in the ``missed``
    epochs up to it, so the days of those are worked out again: a late row withdraws or moves a
    report there. The times of all epochs, which grow with the chain's age alone, pass through the driver.
    """

    def store(spark: SparkSession, number: int, _: list[int]) -> None:
        known = partitions.stored(spark, os.path.join(out_dir, "epochs")).groupBy("time", "epoch").agg(F.max(F.col("part") == number).alias("came")).orderBy("time").collect()
        epochs, numbers = [r["time"] for r in known], [r["epoch"] for r in known]
        days = [dt.date(1970, 1, 1) + dt.timedelta(t // units.DAY_SECONDS) for t in epochs]
        changed = {days[k] for n, r in enumerate(known) if r["came"] for k in range(max(0, n - missed), n + 1)}
        # Pay up to this many epochs after a changed day decides on its reports.
        until = [days[min(k + missed, len(days) - 1)] for k in range(len(days))]
        nearby = {d for day, last in zip(days, until, strict=True) if day in changed for d in units.date_range(day, last)}
        words = {n // WORD for n, day in zip(numbers, days, strict=True) if day in nearby}
        reports = _silences(partitions.stored(spark, os.path.join(out_dir, "paid"), words), epochs, numbers, missed)
        partitions.replace(reports.withColumn("part", common.reward_day("last_paid")).where(F.col("part").isin(list(changed))), _paths(out_dir)[0], changed)

    _run_on_pay(rewards, out_dir, store)


def read_silent_gateways(spark: SparkSession, out_dir: str) -> DataFrame:
    return _result(spark, out_dir).select("gateway", units.instant_of_seconds("last_paid").alias("last_paid"), units.instant_of_seconds("reported").alias("reported"))


# --- folding ----------------------------------------------------------------------------


def folded_gateway_activity(rewards: DataFrame, out_dir: str) -> DataFrame:
    """Gateway activity as upserts of one batch per UTC day, folded into one row per gateway.

    The upserts hold what a stream of daily batches would leave: each gateway paid that
    day, with its totals so far. Returns the folded table with the day of each row's batch.
    """
    upserts, table = os.path.join(out_dir, "upserts"), _paths(out_dir)[0]
    daily = rewards.where(F.col("gateway").isNotNull()).groupBy("gateway", common.reward_day().alias("day")).agg(
        F.count(F.lit(1)).alias("entries"), F.sum(units.exact("amount")).alias("amount"), F.max("block").alias("last_block")
    )
    so_far = Window.partitionBy("gateway").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    batches = daily.select(
        "gateway",
        F.sum("entries").over(so_far).alias("entries"),
        units.scaled(F.sum("amount").over(so_far)).alias("hnt"),
        F.max("last_block").over(so_far).alias("last_block"),
        F.col("day").alias("part"),
    )
    partitions.merge(batches, upserts, ["gateway", "part"])
    if not partitions.exists(rewards.sparkSession, upserts):
        return batches.select("gateway", F.col("part").alias("batch"), "entries", "hnt", "last_block")
    fold_upserts(rewards.sparkSession, upserts, table, ["gateway"])
    return partitions.stored(rewards.sparkSession, table).select("gateway", "batch", "entries", "hnt", "last_block")


def fold_upserts(spark: SparkSession, upserts: str, table: str, keys: list[str]) -> None:
    """Put the latest row of each key among ``upserts``, partitioned by batch, into ``table``.

    Rows that the table has from a later batch stay. The upserts are left as they are:
    once this is done they hold nothing that the table lacks, and folding again changes nothing.
    """
    rows = partitions.stored(spark, upserts).withColumnRenamed("part", "batch")
    if partitions.exists(spark, table):
        rows = rows.unionByName(partitions.stored(spark, table).drop("part"))
    others = [c for c in rows.columns if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), "batch").alias("row")).select(*keys, "row.*")
    partitions.merge(latest.withColumn("part", partitions.key_part(*keys)), table, keys)
