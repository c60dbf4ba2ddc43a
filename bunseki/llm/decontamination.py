"""Documents that hold benchmark questions, also with other numbers, names or units filled in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bunseki.functions.columns import c
from bunseki.functions.joins import broadcast_if_small
from bunseki.llm.common import checkpoint
from bunseki.plans.common import table

NUMBER, UNIT, NAME = "<number>", "<unit>", "<name>"
UNITS = ("km", "m", "cm", "mm", "kg", "g", "mg", "l", "ml", "s", "min", "h", "percent", "dollars", "euros", "meters", "miles", "hours",
         "minutes", "seconds", "days", "years", "degrees")


def template(text: Column) -> Column:
    """A text with single blanks, with typed placeholders for numbers, units after numbers, and names within sentences.

    Words are lower-cased and lose their punctuation; a lone mark stays as an empty word, so that word n of the
    template is word n of the text. A name is a capitalised word after a lower-case letter or a comma.
    """
    text = F.regexp_replace(text, r"\p{Lu}(?<=[\p{Ll},] .)\p{Ll}+", NAME)
    text = F.regexp_replace(text, rf"([0-9] ?)(?:{'|'.join(UNITS)})(?![\p{{L}}0-9])", f"$1{UNIT}")
    text = F.regexp_replace(text, r"[0-9]+(?:[.,:/][0-9]+)*", NUMBER)
    return F.regexp_replace(F.lower(text), r"[^\p{L}<> ]+", "")


def _spaced(text: Column) -> Column:
    """The text with single blanks as its only white space."""
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def _windows(text: Column, size: int) -> Column:
    """Every run of ``size`` words, one for each word that starts one. One pass over the text, whatever its length."""
    word = "[^ ]*+ "
    return F.regexp_extract_all(F.concat(text, F.lit(" ")), F.lit(f"(?=({word * size})){word}"), F.lit(1))


def leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
          item_text_col: str = "text", size: int = 8, similarity: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item it holds: (id_col, item_col, share, filled_anew).

    All windows of template words of the items are hash-joined with all those of the
    documents. If ``similarity`` of an item's words stand in a text, the others part them
    into runs, of which the longest has a certain length at least. That is the item's
    window, or ``size`` words if it is longer, so that no such text is missed.

    The alignments found are then checked word by word, each for itself and with those
    less than the item's length away, as words may be put in or left out. A pair is
    reported if under one of them at least ``similarity`` of the item's template words
    stand in the document in place and its slots are filled consistently: one value of the item always
    becomes the same value of the document. ``filled_anew`` tells that some values differ.
    A window without any word besides placeholders is looked up as it is written, since its
    template stands in every row of numbers. Null and empty texts and items match nothing.
    Repeated rows are reported once.
    """
    items = (benchmark.select(c(item_col).alias("item"), _spaced(c(item_text_col)).alias("said")).filter("said != ''")
             .select("item", template(F.col("said")).alias("item_text"), F.split("said", " ").alias("item_said"))
             .withColumn("item_words", F.split("item_text", " ")))
    # With so many words of an item changed, the longest run between them has at least ``run`` words.
    n = F.size("item_words")
    changed = F.floor(n * (1 - similarity) + 1e-9)
    run = F.least(F.ceil((n - changed) / (changed + 1)), F.lit(size)).cast("int")
    literal = lambda words: F.exists(words, lambda w: ~w.isin("", NUMBER, UNIT, NAME))
    keys = (items.select("item", n.alias("n"), run.alias("run"), "item_words", F.transform("item_said", F.lower).alias("written"),
                         F.explode(F.sequence(F.lit(0), n - run)).alias("j"))
            .withColumn("window", F.slice("item_words", F.col("j") + 1, F.col("run"))).withColumn("as_written", ~literal("window"))
            .withColumn("window", F.when(F.col("as_written"), F.slice("written", F.col("j") + 1, F.col("run"))).otherwise(F.col("window"))))
    forms = sorted(map(tuple, keys.select("as_written", "run").distinct().collect())) or [(False, size)]
    keys = keys.select("item", "n", "j", F.xxhash64(F.concat(F.array_join("window", " "), F.lit(" "))).alias("key"))

    texts = docs.select(c(id_col).alias("id"), _spaced(c(text_col)).alias("said")).filter("said != ''")
    windows = texts.select("id", template(F.col("said")).alias("template"), F.lower("said").alias("written"))
    windows = windows.select("id", F.explode(F.array(*[_windows(F.col("written" if w else "template"), k) for w, k in forms])).alias("windows"))
    windows = windows.select("id", F.posexplode("windows").alias("i", "window"))
    shift = F.col("i") - F.col("j")
    # Alignments less than an item's length apart always share one of these overlapping stretches.
    stretches = F.array(F.floor(shift / F.col("n")), F.floor(shift / F.col("n")) + 1)
    met = (windows.select("id", "i", F.xxhash64("window").alias("key")).join(broadcast_if_small(keys), "key")
           .select("id", "item", "n", shift.alias("shift"), F.explode(stretches).alias("stretch"))
           .groupBy("id", "item", "n", "stretch").agg(F.array_sort(F.collect_set("shift")).alias("shifts"))
           .groupBy("id").agg(F.collect_set(F.struct("item", "n", "shifts")).alias("met")))
    met = checkpoint(met)

    # Only the words around the alignments go on, written before the check, which reads them many times.
    found = texts.join(broadcast_if_small(met), "id").select(
        "id", "met", F.split(template(F.col("said")), " ").alias("words"), F.split("said", " ").alias("said"))
    found = found.select("id", "words", "said", F.explode("met").alias("met")).select("id", "words", "said", "met.*")
    first = F.greatest(F.element_at("shifts", 1), F.lit(0))
    around = lambda words: F.slice(words, first + 1, F.element_at("shifts", -1) - first + F.col("n")).alias(words)
    found = checkpoint(found.select("id", "item", F.transform("shifts", lambda s: s - first).alias("near"), around("words"), around("said")))
    # Each alignment is judged by itself, and with those around it filling in what it lacks, the nearest first.
    nearest = lambda s: F.transform(F.array_sort(F.transform("near", lambda t: F.struct(F.abs(t - s).alias("far"), t.alias("shift")))),
                                    lambda x: x["shift"])
    trials = lambda shifts, whole: F.transform("near", lambda s: F.struct(F.lit(whole).alias("whole"), shifts(s).alias("shifts")))
    trials = F.array_distinct(F.concat(trials(F.array, True), trials(F.array, False), trials(nearest, False)))
    found = found.select("id", "item", "words", "said", F.explode(trials).alias("trial")).select("id", "item", "words", "said", "trial.*")
    found = found.join(broadcast_if_small(items.select("item", "item_words", "item_said")), "item")
    places = F.sequence(F.lit(1), F.size("item_words"))
    # For each word of the item, where the document has it under the first alignment that fits, or null. Unless the
    # alignment is taken as a whole, a neighbour must stand there too, as words beyond a shift agree by chance.
    same = lambda q, p: F.coalesce(F.get("words", q - 1) == F.get("item_words", p - 1), F.lit(False))
    at = lambda p: F.get(F.filter(F.transform("shifts", lambda s: s + p), lambda q: same(q, p) & (
        F.col("whole") | same(q - 1, p - 1) | same(q + 1, p + 1))), F.lit(0))
    pairs = F.transform(places, lambda p: F.struct(F.element_at("item_words", p).alias("kind"), F.element_at("item_said", p).alias("old"),
                                                   F.get("said", at(p) - 1).alias("new")))
    slots = F.array_distinct(F.filter("pairs", lambda x: x["new"].isNotNull() & x["kind"].contains("<")))
    found = found.withColumn("pairs", pairs).withColumn("slots", slots)
    # Any row of numbers has the template of an item without words, so there only equal values count.
    share = F.size(F.filter("pairs", lambda x: x["new"].isNotNull() & (literal("item_words") | (x["new"] == x["old"])))) / F.size("pairs")
    consistent = F.size("slots") == F.size(F.array_distinct(F.transform("slots", lambda x: x["old"])))
    return (found.filter((share >= similarity) & consistent)
            .groupBy(F.col("id").alias(id_col), F.col("item").alias(item_col))
            .agg(F.max(share).alias("share"), F.min(F.exists("slots", lambda x: x["old"] != x["new"])).alias("filled_anew")))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
