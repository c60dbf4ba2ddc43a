"""Ingestion of raw tables: declared schemas, quarantine of bad rows, latest version per key, merges.

Curated tables are written to new folders, never appended to or overwritten in
place: a rerun produces a complete new table, and a merge produces a new
version of the table from the old version plus the batch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bunseki.functions.columns import c
from bunseki.session import new_output_dir
from bunseki.sources.files import read_csv
from bunseki.sources.validate import require

PURCHASE_LOG_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("purchased_at", T.TimestampNTZType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
    T.StructField("store", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("unit_price", T.LongType()),
    T.StructField("total_amount", T.LongType()),
    T.StructField("payment_method", T.StringType()),
])

SURVEY_SCHEMA = T.StructType([
    T.StructField("respondent_id", T.LongType()),
    T.StructField("answered_at", T.TimestampNTZType()),
    T.StructField("age", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("q1_satisfaction", T.LongType()),
    T.StructField("q2_quality", T.LongType()),
    T.StructField("q3_price", T.LongType()),
    T.StructField("q4_service", T.LongType()),
    T.StructField("q5_recommendation", T.LongType()),
    T.StructField("nps_score", T.LongType()),
    T.StructField("feedback", T.StringType()),
    T.StructField("customer_id", T.StringType()),
])

LIKERT_ITEMS = ["q1_satisfaction", "q2_quality", "q3_price", "q4_service", "q5_recommendation"]


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with a declared schema, so a drifted file fails instead of retyping columns."""
    return spark.read.schema(schema).parquet(path)


def purchase_problems(df: DataFrame) -> Column:
    """Reason a purchase row is unusable, or null when it is usable."""
    return (F.when(F.col("customer_id").isNull(), "missing customer_id")
            .when(F.col("total_amount").isNull(), "missing total_amount"))


def split_bad(df: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    """(good rows, bad rows with a ``reason`` column)."""
    tagged = df.withColumn("_reason", reason)
    good = tagged.filter(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return good, bad


def latest_per_key(df: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """The row with the greatest ``order`` per key.

    A ``max_by`` aggregate combines partially on each task before the shuffle,
    so repeated keys cost one small state each, however often they repeat.
    Rows tied on (key, order) must be identical copies.
    """
    cols = df.columns
    latest = df.groupBy(*[c(k).alias(f"_k{i}") for i, k in enumerate(key)]).agg(
        F.max_by(F.struct(*[c(n) for n in cols]), c(order)).alias("_row"))
    return latest.select(*[F.col("_row")[n].alias(n) for n in cols])


def curate_purchases(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(curated, quarantine): good rows reduced to the latest recorded row per transaction."""
    good, bad = split_bad(raw, purchase_problems(raw))
    return latest_per_key(good, ["transaction_id"], "recorded_at"), bad


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the table read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def upsert_latest(current: DataFrame, batch: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Merge ``batch`` into ``current``: per key the row with the latest ``order`` wins; nothing is deleted.

    Merging the same batch again yields the same table, since the merge is a
    maximum over the union of identical rows.
    """
    return latest_per_key(current.unionByName(batch.select(*current.columns)), key, order)


def survey_problems(df: DataFrame, items: Sequence[str] = LIKERT_ITEMS, nps: str = "nps_score") -> Column:
    """Reason a response is out of scale (Likert items outside 1–5, NPS outside 0–10), else null."""
    reason = F.lit(None).cast("string")
    for it in reversed(items):
        reason = F.when(c(it).isNotNull() & ~c(it).between(1, 5), F.lit(f"{it} outside 1-5")).otherwise(reason)
    return F.when(c(nps).isNotNull() & ~c(nps).between(0, 10), F.lit(f"{nps} outside 0-10")).otherwise(reason)


def curate_survey(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): identical resubmissions once, out-of-scale responses quarantined."""
    require(raw, required=["respondent_id", *LIKERT_ITEMS, "nps_score"], numeric=[*LIKERT_ITEMS, "nps_score"])
    once = raw.distinct()
    return split_bad(once, survey_problems(once))


def import_archive(spark: SparkSession, sources: Mapping[str, Mapping], schema: T.StructType, path: str | None = None) -> DataFrame:
    """One table from sets of delimited files that differ in encoding and separator.

    ``sources`` maps a file, folder or glob to the options of :func:`bunseki.sources.files.read_csv` for
    it. Fields are matched by name and cast to ``schema``; a value that doesn't fit its type stops the
    import. The table is written to ``path``, by default a new folder under the work folder.
    """
    parts = [read_csv(spark, source, keep_text=schema.names, **options).select(*[c(f.name).cast(f.dataType).alias(f.name) for f in schema])
             for source, options in sources.items()]
    return write_table(reduce(DataFrame.unionByName, parts), path or new_output_dir(spark, "archive"))
