"""Streaming ingestion of the purchase log and daily store sales with corrections.

Both jobs read a folder of Parquet files as a stream in arrival order and keep
their progress in a checkpoint folder, so a stopped job restarts where it left
off. Sinks are written per micro-batch with the batch id; a batch that is
re-run after a failure writes identical rows again, and readers reduce
duplicates away, so no row is lost or applied twice.

* ``start_ingest`` upserts the latest good row per transaction into a
  merge-on-read table (``changes``) and quarantines bad rows.
* ``start_daily_sales`` drops exact resends with a 45-day event-time watermark,
  then, per micro-batch, compares each transaction's newest row with its stored
  version (looked up only in the batch's purchase months) so a correction
  retracts its original's contribution. Per-batch deltas of (day, store) totals
  are appended and summed on read.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bunseki.sources.ingest import PURCHASE_LOG_SCHEMA, latest_per_key, purchase_problems, split_bad

WATERMARK = "45 days"
# Tasks that share the rows of one month when a batch is written.
MONTH_FILES = 16
# Stored changes that one task reduces to current rows.
TASK_ROWS = 250_000


def purchase_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The purchase log as a stream of Parquet files, oldest file first, with the declared schema."""
    return (spark.readStream.schema(PURCHASE_LOG_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
            .option("latestFirst", False).parquet(source_dir))


def _ingest_batch(root: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        good, bad = split_bad(batch, purchase_problems(batch))
        (bad.withColumn("batch_id", F.lit(batch_id)).write.mode("append").partitionBy("batch_id")
         .parquet(f"{root}/quarantine"))
        (latest_per_key(good, ["transaction_id"], "recorded_at").withColumn("batch_id", F.lit(batch_id))
         .write.mode("append").partitionBy("batch_id").parquet(f"{root}/changes"))
    return run


def start_ingest(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Upsert the stream into the curated table under ``root``."""
    writer = stream.writeStream.foreachBatch(_ingest_batch(root)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def curated_table(spark: SparkSession, root: str) -> DataFrame:
    """The current curated table: the latest recorded good row per transaction.

    Each batch stores a transaction once, so no key is frequent and the rows can be dealt out by key before they are
    reduced, to as many tasks as the size of the table asks for.
    """
    changes = spark.read.parquet(f"{root}/changes").drop("batch_id")
    dealt = changes.repartition(max(1, math.ceil(changes.count() / TASK_ROWS)), "transaction_id")
    return latest_per_key(dealt, ["transaction_id"], "recorded_at").select(*PURCHASE_LOG_SCHEMA.fieldNames())


def quarantine_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/quarantine").drop("batch_id").distinct()


def _sales_batch(root: str):
    """Apply one micro-batch: keep newer versions, and append (day, store) deltas of what changed.

    Previous versions are looked up in the month-partitioned ``versions``
    table, pruned to the purchase months present in the batch (a correction
    keeps its original's purchase time), and only versions written by earlier
    batches are read, so re-running a batch reproduces the same rows.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        good = batch.filter(F.col("customer_id").isNotNull() & F.col("total_amount").isNotNull()).drop("event_time")
        latest = (latest_per_key(good, ["transaction_id"], "recorded_at")
                  .withColumn("day", F.col("purchased_at").cast("date"))
                  .withColumn("month", F.trunc(F.col("purchased_at").cast("date"), "MM")).persist())
        latest.count()  # the batch is reduced once, before jobs that run side by side read it
        months = latest.select("month").distinct()
        try:
            stored = spark.read.parquet(f"{root}/versions")
        except Exception:
            stored = None
        if stored is not None:
            earlier = stored.filter(F.col("batch_id") < batch_id).join(F.broadcast(months), "month", "left_semi")
            again = earlier.drop("batch_id").join(latest.select("transaction_id"), "transaction_id", "left_semi")
            prev = latest_per_key(again, ["transaction_id"], "recorded_at")
        else:
            prev = latest.limit(0)
        old = prev.select("transaction_id", F.col("recorded_at").alias("_prev_at"), F.col("day").alias("_prev_day"),
                          F.col("store").alias("_prev_store"), F.col("quantity").alias("_prev_qty"),
                          F.col("total_amount").alias("_prev_sales"))
        cmp = latest.join(old, "transaction_id", "left")
        winners = cmp.filter(F.col("_prev_at").isNull() | (F.col("recorded_at") > F.col("_prev_at"))).persist()
        plus = winners.select("day", "store", F.lit(1).alias("transactions"),
                              F.coalesce("quantity", F.lit(0)).alias("quantity"), F.col("total_amount").alias("sales"))
        minus = winners.filter(F.col("_prev_at").isNotNull()).select(
            F.col("_prev_day").alias("day"), F.col("_prev_store").alias("store"), F.lit(-1).alias("transactions"),
            (-F.coalesce("_prev_qty", F.lit(0))).alias("quantity"), (-F.col("_prev_sales")).alias("sales"))
        deltas = plus.unionByName(minus).groupBy("day", "store").agg(
            F.sum("transactions").alias("transactions"), F.sum("quantity").alias("quantity"),
            F.sum("sales").alias("sales"))
        (deltas.withColumn("batch_id", F.lit(batch_id)).write.mode("append").partitionBy("batch_id")
         .parquet(f"{root}/deltas"))
        (winners.select(*PURCHASE_LOG_SCHEMA.fieldNames(), "day", "month").withColumn("batch_id", F.lit(batch_id))
         .repartition("month", F.pmod(F.xxhash64("transaction_id"), F.lit(MONTH_FILES))).write.mode("append").partitionBy("month").parquet(f"{root}/versions"))
        winners.unpersist()
        latest.unpersist()
    return run


def start_daily_sales(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain (day, store) sales of current transaction versions under ``root``.

    Exact resends are dropped by a streaming deduplication whose state is kept
    for 45 days of event time (the watermark); corrections then replace their
    original's contribution in each micro-batch.
    """
    # Watermarks need a zoned timestamp; the wall-clock purchase time is read in the session zone.
    timed = stream.withColumn("event_time", F.col("purchased_at").cast("timestamp"))
    deduped = (timed.withWatermark("event_time", WATERMARK)
               .dropDuplicatesWithinWatermark(["transaction_id", "recorded_at"]))
    writer = deduped.writeStream.foreachBatch(_sales_batch(root)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def daily_sales_table(spark: SparkSession, root: str) -> DataFrame:
    """(day, store) totals: per-batch deltas with re-run duplicates removed, summed."""
    deltas = spark.read.parquet(f"{root}/deltas").dropDuplicates(["batch_id", "day", "store"])
    totals = deltas.groupBy("day", "store").agg(F.sum("transactions").alias("transactions"),
                                                F.sum("quantity").alias("quantity"), F.sum("sales").alias("sales"))
    return totals.filter(F.col("transactions") > 0)


def daily_sales_batch(curated: DataFrame) -> DataFrame:
    """The same totals computed in batch from a curated purchase table."""
    return (curated.groupBy(F.col("purchased_at").cast("date").alias("day"), "store")
            .agg(F.count(F.lit(1)).alias("transactions"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity"),
                 F.sum("total_amount").alias("sales")))
