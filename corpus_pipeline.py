"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, with
the columns of the documents table; the last returns the packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bunseki.llm.decontamination import leaks
from bunseki.llm.language_id import UNKNOWN, identify
from bunseki.llm.packing import pack
from bunseki.llm.pii import personal_data
from bunseki.llm.simhash import near_duplicates
from bunseki.plans.common import materialize, table

LEAST_CLEAR = 0.5


def _numbered(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The documents under column names that can't clash with an operator's own, and the new name of each column."""
    names = {name: f"column{i}" for i, name in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose words are of recognisable languages, one or several; the main one fills in a missing ``lang``."""
    rows, at = _numbered(docs)
    rated = identify(rows, F.lit(True), at["doc_id"], at["text"], at["lang"], keep=[x for name, x in at.items() if name != "doc_id"])
    kept = rated.filter((F.col("lang_pred") != UNKNOWN) & (F.col("clarity") >= LEAST_CLEAR))
    return kept.withColumn(at["lang"], F.coalesce(at["lang"], "lang_pred")).select(*at.values()).toDF(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id.

    Rows are told apart by id and text together, so a repeated id protects no copy. A document
    without an id stays only where no other of its group has one.
    """
    rows, at = _numbered(docs)
    rows = rows.withColumn("key", F.xxhash64(at["doc_id"], at["text"]))
    groups = near_duplicates(rows, "key", at["text"], words=4, max_bits=4).select("key", "component_id").distinct()
    ids = rows.select("key", F.col(at["doc_id"]).alias("id"))
    first = F.min_by("key", F.struct(F.col("id").isNull(), "id", "key")).alias("key")
    kept = groups.join(ids, "key").groupBy("component_id").agg(first).select("key")
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select(*at.values()).toDF(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark question, each row judged by its own text."""
    rows, at = _numbered(docs)
    rows = rows.withColumn("key", F.xxhash64(at["doc_id"], at["text"]))
    found = leaks(rows, table(spark, data_dir, "benchmark"), "key", at["text"])
    return rows.join(found, "key", "left_anti").select(*at.values()).toDF(*docs.columns)


def redacted(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, personal data replaced by its kind."""
    rows, at = _numbered(docs)
    others = [x for name, x in at.items() if name not in ("doc_id", "text", "n_chars")]
    clean = personal_data(rows, at["doc_id"], at["text"], keep=others).withColumnRenamed("redacted", at["text"])
    return clean.withColumn(at["n_chars"], F.length(at["text"]).cast("long")).select(*at.values()).toDF(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sequences of 2048 tokens that mix the sources in proportion."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [("language", known_language), ("near duplicates", one_of_each), ("decontamination", without_benchmark),
          ("personal data", redacted), ("packing", packed)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order, each result written to the shared folder before the next stage reads it."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, data_dir)
