"""Review-text jobs: word and lemma frequencies, document-term counts, topics, sentiment labels."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bunseki.functions.model_store import model_path
from bunseki.operators import text
from bunseki.plans.common import materialize, table


def _reviews(spark, data_dir):
    return table(spark, data_dir, "review_texts")


def word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 50 whitespace words of the reviews."""
    return text.word_frequency(_reviews(spark, data_dir), "text", ["review_id"], 50)


def lemma_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 50 content-word base forms, segmenting with the lexicon table."""
    return text.lemma_frequency(_reviews(spark, data_dir), "text", table(spark, data_dir, "lexicon"), 50)


def document_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the 100 most frequent terms per review."""
    return text.document_term_counts(_reviews(spark, data_dir), "review_id", "text", 100)


def _lda(spark, data_dir):
    path = model_path(spark, "review_topics", [f"{data_dir.rstrip('/')}/review_texts.parquet"],
                      {"topics": 5, "features": 100, "seed": 42})
    tokens = _reviews(spark, data_dir).select("review_id", text.terms(F.col("text")).alias("tokens"))
    return text.lda(tokens, "review_id", "tokens", n_topics=5, max_features=100, seed=42, model_path=path)


def lda_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five LDA topics with their ten top terms."""
    return text.lda_topics(_lda(spark, data_dir), 10)


def document_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic mixture and dominant topic per review."""
    return text.document_topics(_lda(spark, data_dir))


def topic_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per dominant topic."""
    return text.topic_shares(text.document_topics(_lda(spark, data_dir)))


def review_topic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics of Japanese reviews from dictionary words, with their terms, reviews and mean rating; each review's topic is written."""
    reviews = _reviews(spark, data_dir)
    tokens = materialize(text.base_forms(reviews, "review_id", "text", table(spark, data_dir, "lexicon")), "review_terms")
    fit = text.lda(tokens, "review_id", "tokens", n_topics=5, max_features=100, seed=42)
    topics = materialize(text.document_topics(fit).select("review_id", F.col("dominant_topic").alias("topic")), "review_topics")
    rated = topics.filter(F.col("topic").isNotNull()).join(reviews.select("review_id", "rating"), "review_id")
    counts = rated.groupBy("topic").agg(F.count("*").alias("reviews"), F.avg("rating").alias("mean_rating"))
    named = text.lda_topics(fit, 10).groupBy("topic").agg(F.array_sort(F.collect_list(F.struct("rank", "term"))).alias("_t"))
    reviews_in = F.coalesce("reviews", F.lit(0))
    return named.join(counts, "topic", "left").select(
        (F.col("topic") + 1).alias("topic"), F.concat_ws(", ", F.col("_t.term")).alias("terms"), reviews_in.alias("reviews"),
        F.try_divide(100.0 * reviews_in, F.sum(reviews_in).over(Window.partitionBy())).alias("share_pct"), "mean_rating",
        F.lit(math.exp(fit.model.logPerplexity(fit.docs))).alias("perplexity"))


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of the existing sentiment labels."""
    return text.sentiment_distribution(_reviews(spark, data_dir), "text", "sentiment")


def sentiment_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five reviews of each sentiment label by posting time."""
    return text.sentiment_samples(_reviews(spark, data_dir), "text", "sentiment", ["posted_at", "review_id"],
                                  "review_id", 5)


# DuckDB statements of the same results.

# Unicode whitespace (the White_Space property) plus U+001C–U+001F, written out for RE2.
_WS = r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

WORD_FREQUENCY_SQL = f"""
WITH t AS (SELECT review_id, regexp_split_to_array(lower(text), '{_WS}') AS toks FROM review_texts
           WHERE text IS NOT NULL),
w AS (SELECT review_id, unnest(toks) AS word, generate_subscripts(toks, 1) AS pos FROM t),
k AS (SELECT * FROM w WHERE length(word) > 0),
c AS (SELECT word, count(*) AS cnt, min([review_id, pos]) AS first FROM k GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, first) AS INTEGER) AS rank, word, cnt AS "count",
       (SELECT count(*) FROM k) AS total_tokens
FROM c ORDER BY cnt DESC, first LIMIT 50
"""

LEMMA_FREQUENCY_SQL = """
WITH p AS (SELECT string_agg(regexp_escape(surface), '|' ORDER BY length(surface) DESC, surface) AS pat
           FROM (SELECT DISTINCT surface FROM lexicon)),
t AS (SELECT unnest(regexp_extract_all(r.text, p.pat)) AS surface FROM review_texts r, p WHERE r.text IS NOT NULL),
c AS (SELECT l.base_form, l.pos, count(*) AS cnt FROM t JOIN lexicon l USING (surface)
      WHERE l.pos IN ('名詞', '動詞', '形容詞') GROUP BY l.base_form, l.pos)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, base_form, pos) AS INTEGER) AS rank, base_form, pos, cnt AS "count"
FROM c ORDER BY cnt DESC, base_form, pos LIMIT 50
"""


def _stop_values() -> str:
    from bunseki.functions.stopwords import ENGLISH_STOP_WORDS

    return ", ".join(f"('{w}')" for w in sorted(ENGLISH_STOP_WORDS))


DOCUMENT_TERM_COUNTS_SQL = f"""
WITH stop AS (SELECT * FROM (VALUES {_stop_values()}) s(term)),
t AS (SELECT review_id, unnest(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]{{2,}}')) AS term
      FROM review_texts WHERE text IS NOT NULL),
k AS (SELECT * FROM t WHERE term NOT IN (SELECT term FROM stop)),
v AS (SELECT term FROM k GROUP BY term ORDER BY count(*) DESC, term LIMIT 100)
SELECT review_id, term, count(*) AS "count" FROM k WHERE term IN (SELECT term FROM v) GROUP BY review_id, term
"""

SENTIMENT_DISTRIBUTION_SQL = """
SELECT sentiment, count(*) AS "count", 100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM review_texts WHERE text IS NOT NULL AND sentiment IS NOT NULL GROUP BY sentiment
"""

SENTIMENT_SAMPLES_SQL = """
SELECT sentiment, position, review_id, text FROM (
    SELECT sentiment, CAST(row_number() OVER (PARTITION BY sentiment ORDER BY posted_at, review_id) AS INTEGER)
               AS position, review_id, text
    FROM review_texts WHERE text IS NOT NULL AND sentiment IS NOT NULL)
WHERE position <= 5
"""
