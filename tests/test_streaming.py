"""Streaming jobs: arrival-ordered files consumed in two runs with a restart equal the batch results."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from bunseki.plans import ingest as G
from bunseki.streaming import purchases as stream
from tests.oracle import compare


def _arrivals(spark, folder, pieces=4):
    """Copy the purchase log into `pieces` files cut at recorded_at quantiles (input built for the test)."""
    log = spark.read.parquet(f"{folder}/purchase_log.parquet")
    t = F.unix_micros(F.col("recorded_at").cast("timestamp"))
    edges = log.select(F.percentile_approx(t, [i / pieces for i in range(1, pieces)], 10000)).first()[0]
    bounds = [None, *edges, None]
    base = tempfile.mkdtemp(prefix="arrivals-")
    out = []
    for i in range(pieces):
        part = log
        if bounds[i] is not None:
            part = part.filter(t > bounds[i])
        if bounds[i + 1] is not None:
            part = part.filter(t <= bounds[i + 1])
        path = f"{base}/stage/{i}"
        part.coalesce(1).write.parquet(path)
        out.append(path)
    return base, out


def _deliver(paths, inbox):
    os.makedirs(inbox, exist_ok=True)
    for p in paths:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                shutil.copy(os.path.join(p, name), os.path.join(inbox, f"{os.path.basename(p)}-{name}"))


def _two_runs(spark, folder, starter):
    base, pieces = _arrivals(spark, folder)
    inbox, root, ckpt = f"{base}/inbox", f"{base}/sink", f"{base}/ckpt"
    _deliver(pieces[:2], inbox)
    starter(stream.purchase_stream(spark, inbox), root, ckpt).awaitTermination()
    _deliver(pieces[2:], inbox)
    starter(stream.purchase_stream(spark, inbox), root, ckpt).awaitTermination()
    return root


def test_stream_upsert_equals_batch(spark, odd_dir):
    root = _two_runs(spark, odd_dir, stream.start_ingest)
    compare(stream.curated_table(spark, root), G.PURCHASE_LOG_INGEST_SQL, odd_dir)


def test_daily_sales_equal_batch(spark, odd_dir):
    root = _two_runs(spark, odd_dir, stream.start_daily_sales)
    compare(stream.daily_sales_table(spark, root).select("day", "store", "transactions", "quantity", "sales"),
            G.DAILY_STORE_SALES_SQL, odd_dir)


def test_replayed_batch_counts_once(spark):
    # Made-up purchase rows: an original, then its correction delivered in a batch that runs twice.
    root = tempfile.mkdtemp(prefix="sales-")
    cols = ("transaction_id string, customer_id string, purchased_at string, recorded_at string, store string, "
            "product_category string, product_name string, quantity long, unit_price long, total_amount long, "
            "payment_method string")
    rows = [("T1", "C1", "2024-01-01 10:00:00", "2024-01-01 10:05:00", "A", "x", "p", 2, 250, 500, "cash"),
            ("T1", "C1", "2024-01-01 10:00:00", "2024-01-05 09:00:00", "A", "x", "p", 3, 150, 450, "cash")]
    df = spark.createDataFrame(rows, cols).select(
        "transaction_id", "customer_id", F.col("purchased_at").cast("timestamp_ntz").alias("purchased_at"),
        F.col("recorded_at").cast("timestamp_ntz").alias("recorded_at"), "store", "product_category",
        "product_name", "quantity", "unit_price", "total_amount", "payment_method")
    apply = stream._sales_batch(root)
    apply(df.filter("recorded_at < '2024-01-02'"), 0)
    apply(df.filter("recorded_at > '2024-01-02'"), 1)
    apply(df.filter("recorded_at > '2024-01-02'"), 1)
    got = stream.daily_sales_table(spark, root).collect()
    assert [(r["transactions"], r["quantity"], r["sales"]) for r in got] == [(1, 3, 450)]


def test_a_batch_is_read_once(spark):
    # Made-up purchases; the accumulator counts how often their rows are computed.
    root, count = tempfile.mkdtemp(prefix="sales-"), spark.sparkContext.accumulator(0)
    rows = spark.range(40, numPartitions=2).selectExpr(
        "concat('T', id) AS transaction_id", "'C1' AS customer_id", "timestamp_ntz'2024-01-01 10:00:00' + make_dt_interval(id) AS purchased_at",
        "timestamp_ntz'2024-04-01 10:00:00' AS recorded_at", "'A' AS store", "'x' AS product_category", "'p' AS product_name", "1L AS quantity",
        "5L AS unit_price", "5L AS total_amount", "'cash' AS payment_method")

    def counted(batches):
        for batch in batches:
            count.add(batch.num_rows)
            yield batch

    stream._sales_batch(root)(rows.mapInArrow(counted, rows.schema), 0)
    assert count.value == 40 and stream.daily_sales_table(spark, root).agg(F.sum("sales")).first()[0] == 200


def test_tasks_that_reduce_the_changes_keep_their_size(spark, monkeypatch):
    # Made-up purchases; the second batch corrects every one of them.
    monkeypatch.setattr(stream, "TASK_ROWS", 500, raising=False)
    root = tempfile.mkdtemp(prefix="curated-")
    rows = spark.range(10_000).selectExpr(
        "concat('T', id) AS transaction_id", "'C1' AS customer_id", "timestamp_ntz'2024-01-01 10:00:00' AS purchased_at",
        "timestamp_ntz'2024-01-01 10:05:00' AS recorded_at", "'A' AS store", "'x' AS product_category", "'p' AS product_name", "1L AS quantity",
        "5L AS unit_price", "5L AS total_amount", "'cash' AS payment_method")
    apply = stream._ingest_batch(root)
    apply(rows, 0)
    apply(rows.withColumn("recorded_at", F.expr("recorded_at + interval 1 day")).withColumn("total_amount", F.lit(4).cast("long")), 1)
    tasks = stream.curated_table(spark, root).groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.sum("total_amount").alias("sales")).collect()
    assert sum(t["n"] for t in tasks) == 10_000 and sum(t["sales"] for t in tasks) == 40_000
    assert max(t["n"] for t in tasks) < 500
