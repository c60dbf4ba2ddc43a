"""Text analytics: word and lemma counts, document-term counts, LDA topics, sentiment labels.

Words are found with JVM regular expressions. Only texts that need a lexicon pass
through Python, in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bunseki.functions.columns import c, require_columns, small_frame
from bunseki.functions.model_store import fit_or_load
from bunseki.functions.stopwords import ENGLISH_STOP_WORDS

# Unicode whitespace (Java's White_Space class) plus the separators U+001C–U+001F.
WHITESPACE = r"(?U)[\s\x{1c}-\x{1f}]+"
# Runs of two or more letters, digits (any script) or underscores.
TERM = r"[\p{L}\p{N}_]{2,}"


def words(text: Column) -> Column:
    """Lower-cased tokens split on runs of Unicode whitespace, empty tokens dropped."""
    return F.filter(F.split(F.lower(text), WHITESPACE), lambda t: F.length(t) > 0)


def word_frequency(df: DataFrame, text: str, order_by: Sequence[str], top: int = 50) -> DataFrame:
    """Top words by count, ties by first occurrence (order key, then position), with the token total."""
    require_columns(df, [text, *order_by])
    rows = df.filter(c(text).isNotNull())
    toks = rows.select(F.struct(*[c(o) for o in order_by]).alias("_o"), F.posexplode(words(c(text))).alias("_pos", "word"))
    counts = toks.groupBy("word").agg(F.count(F.lit(1)).alias("count"),
                                       F.min(F.struct("_o", "_pos")).alias("_first"))
    total = toks.agg(F.count(F.lit(1)).alias("total_tokens"))
    best = counts.orderBy(F.col("count").desc(), F.col("_first")).limit(top)
    w = Window.orderBy(F.col("count").desc(), F.col("_first"))
    return (best.withColumn("rank", F.row_number().over(w).cast("int")).crossJoin(F.broadcast(total))
            .select("rank", "word", "count", "total_tokens"))


MAX_LEXICON = 2_000_000


def longest_matches(text: str, surfaces: ahocorasick.Automaton) -> list[str]:
    """Greedy longest-match tokens: scanning left to right, the longest surface starting at each
    position is taken and scanning resumes after it; otherwise one character is skipped."""
    longest: dict[int, int] = {}
    for end, length in surfaces.iter(text):
        start = end - length + 1
        longest[start] = max(length, longest.get(start, 0))
    tokens, free = [], 0
    for start in sorted(longest):
        if start >= free:
            free = start + longest[start]
            tokens.append(text[start:free])
    return tokens


def segmented(df: DataFrame, text: str, lexicon: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """(keep, tokens): every non-null text cut into surfaces of the lexicon.

    The surfaces form one prefix tree, so the time for a text does not grow with their
    number. They are sent to every task, up to ``MAX_LEXICON`` of them.
    """
    found = [r[0] for r in lexicon.select("surface").filter("surface <> ''").distinct().limit(MAX_LEXICON + 1).collect()]
    if len(found) > MAX_LEXICON:
        raise ValueError(f"lexicon has more than {MAX_LEXICON} surfaces")
    shared = df.sparkSession.sparkContext.broadcast(found)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surfaces = ahocorasick.Automaton()
        for surface in shared.value:
            surfaces.add_word(surface, len(surface))
        surfaces.make_automaton()
        for batch in batches:
            tokens = [longest_matches(t, surfaces) if len(surfaces) else [] for t in batch.columns[-1].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(tokens, pa.list_(pa.string()))],
                                             [*batch.schema.names[:-1], "tokens"])

    rows = df.filter(c(text).isNotNull()).select(*[c(k).alias(f"_k{i}") for i, k in enumerate(keep)], c(text).alias("_t"))
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("tokens", T.ArrayType(T.StringType()))])
    return rows.mapInArrow(cut, schema).toDF(*keep, "tokens")


CONTENT = ("名詞", "動詞", "形容詞")


def lemma_frequency(df: DataFrame, text: str, lexicon: DataFrame, top: int = 50, pos: Sequence[str] = CONTENT) -> DataFrame:
    """Top (base_form, pos) pairs of content words, segmenting texts with a lexicon (surface, base_form, pos)."""
    require_columns(lexicon, ["surface", "base_form", "pos"])
    surfaces = segmented(df, text, lexicon).select(F.explode("tokens").alias("surface")).groupBy("surface").count()
    known = lexicon.select("surface", "base_form", "pos").filter(F.col("pos").isin(list(pos)))
    counts = surfaces.join(known, "surface").groupBy("base_form", "pos").agg(F.sum("count").alias("count"))
    best = counts.orderBy(F.col("count").desc(), "base_form", "pos").limit(top)
    w = Window.orderBy(F.col("count").desc(), "base_form", "pos")
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "base_form", "pos", "count")


def base_forms(df: DataFrame, id_col: str, text: str, lexicon: DataFrame, pos: Sequence[str] = CONTENT) -> DataFrame:
    """(id_col, tokens): the base forms of each text's content words; an empty array where it has none.

    ``id_col`` must be unique. A surface with several entries counts for each.
    """
    tokens = segmented(df, text, lexicon, [id_col])
    known = lexicon.filter(F.col("pos").isin(list(pos))).select("surface", "base_form")
    forms = (tokens.select(c(id_col), F.explode("tokens").alias("surface")).join(known, "surface")
             .groupBy(c(id_col)).agg(F.collect_list("base_form").alias("_forms")))
    return tokens.select(c(id_col)).join(forms, id_col, "left").select(c(id_col), F.coalesce("_forms", F.array().cast("array<string>")).alias("tokens"))


def terms(text: Column, stop_words: Sequence[str] | None = None) -> Column:
    """Lower-cased runs of 2+ word characters with stop words removed."""
    stops = sorted(ENGLISH_STOP_WORDS if stop_words is None else stop_words)
    toks = F.regexp_extract_all(F.lower(text), F.lit(TERM), 0)
    if not stops:
        return toks
    stop_arr = F.array(*[F.lit(s) for s in stops])
    return F.filter(toks, lambda t: ~F.array_contains(stop_arr, t))


def vocabulary(tokens: DataFrame, column: str, max_features: int = 100) -> list[str]:
    """The ``max_features`` most frequent terms of the arrays in ``column``, ties by term (a bounded top-k)."""
    toks = tokens.select(F.explode(c(column)).alias("term"))
    top = toks.groupBy("term").count().orderBy(F.col("count").desc(), "term").limit(max_features)
    return [r["term"] for r in top.collect()]


def document_term_counts(df: DataFrame, id_col: str, text: str, max_features: int = 100,
                         stop_words: Sequence[str] | None = None) -> DataFrame:
    """Sparse counts ``(id, term, count)`` of the vocabulary terms present in each document."""
    require_columns(df, [id_col, text])
    vocab = vocabulary(df.select(terms(c(text), stop_words).alias("_t")), "_t", max_features)
    vocab_arr = F.array(*[F.lit(v) for v in vocab]) if vocab else F.array().cast("array<string>")
    rows = df.filter(c(text).isNotNull()).select(c(id_col).alias(id_col), F.explode(terms(c(text), stop_words)).alias("term"))
    return (rows.filter(F.array_contains(vocab_arr, F.col("term"))).groupBy(id_col, "term")
            .agg(F.count(F.lit(1)).alias("count")))


@dataclass
class TopicFit:
    model: object
    vocab: list[str]
    docs: DataFrame  # id column and features
    id_col: str


def lda(docs: DataFrame, id_col: str, tokens: str, n_topics: int = 5, max_features: int = 100, seed: int = 42,
        passes: int = 10, model_path: str | None = None) -> TopicFit:
    """LDA on the counts of the most frequent tokens: online variational Bayes, ``passes`` full passes, priors 1/k.

    ``tokens`` names an array of strings, from :func:`terms`, :func:`base_forms` or any other tokeniser.
    """
    if not 2 <= n_topics <= 20:
        raise ValueError("n_topics must lie between 2 and 20")
    vocab = vocabulary(docs, tokens, max_features)
    rows = docs.filter(c(tokens).isNotNull()).select(c(id_col).alias(id_col), c(tokens).alias("_t"))
    cv = CountVectorizerModel.from_vocabulary(vocab, inputCol="_t", outputCol="features")
    counts = cv.transform(rows).select(id_col, "features").persist()
    if counts.count() < n_topics:
        raise ValueError("need at least as many texts as topics")
    est = LDA(k=n_topics, maxIter=passes, seed=seed, optimizer="online", subsamplingRate=1.0,
              docConcentration=[1.0 / n_topics], topicConcentration=1.0 / n_topics, featuresCol="features")
    model = fit_or_load(docs.sparkSession, model_path, lambda: est.fit(counts), LocalLDAModel)
    return TopicFit(model, vocab, counts, id_col)


def lda_topics(fit: TopicFit, top_terms: int = 10) -> DataFrame:
    """Per topic and rank 1..top_terms: term and weight."""
    spark = fit.docs.sparkSession
    desc = fit.model.describeTopics(top_terms).collect()
    rows = []
    for r in desc:
        for rank, (idx, wgt) in enumerate(zip(r["termIndices"], r["termWeights"]), start=1):
            rows.append((int(r["topic"]), rank, fit.vocab[idx], float(wgt)))
    return small_frame(spark, rows, "topic int, rank int, term string, weight double")


def document_topics(fit: TopicFit) -> DataFrame:
    """Topic mixture and dominant topic (first on ties) per document; both null where it has no term of the vocabulary."""
    counted = F.exists(vector_to_array(F.col("features")), lambda x: x > 0)
    out = fit.model.transform(fit.docs).select(fit.id_col, F.when(counted, vector_to_array(F.col("topicDistribution"))).alias("mixture"))
    return out.withColumn("dominant_topic", (F.array_position("mixture", F.array_max("mixture")) - 1).cast("int"))


def topic_shares(doc_topics: DataFrame) -> DataFrame:
    """Documents per dominant topic and their share (%) of all documents with a topic.

    Documents without a term of the vocabulary are counted apart, under a null topic and without a share.
    """
    per = doc_topics.groupBy(F.col("dominant_topic").alias("topic")).agg(F.count(F.lit(1)).alias("documents"))
    known = F.when(F.col("topic").isNotNull(), F.col("documents"))
    return per.select("topic", "documents", (100.0 * known / F.sum(known).over(Window.partitionBy())).alias("share_pct"))


def sentiment_distribution(df: DataFrame, text: str, label: str) -> DataFrame:
    """Count and share of each existing label among rows with both text and label."""
    rows = df.filter(c(text).isNotNull() & c(label).isNotNull())
    per = rows.groupBy(c(label).alias(label)).agg(F.count(F.lit(1)).alias("count"))
    return per.select(label, "count", (100.0 * F.col("count") / F.sum("count").over(Window.partitionBy()))
                      .alias("share_pct"))


def sentiment_samples(df: DataFrame, text: str, label: str, order_by: Sequence[str], id_col: str,
                      n: int = 5) -> DataFrame:
    """The first ``n`` texts of each label under ``order_by`` (Spark keeps only n per label per task)."""
    rows = df.filter(c(text).isNotNull() & c(label).isNotNull())
    w = Window.partitionBy(c(label)).orderBy(*[c(o) for o in order_by])
    return (rows.withColumn("position", F.row_number().over(w).cast("int")).filter(F.col("position") <= n)
            .select(c(label).alias(label), "position", c(id_col).alias(id_col), c(text).alias(text)))
