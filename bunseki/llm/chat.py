"""Chat transcripts as marked-up training text that parses back to exactly the same turns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bunseki.functions.columns import c

START, END = "<|im_start|>", "<|im_end|>"

# Inside a text, "<" and "|" are kept apart by backslashes: writing adds one, reading takes one away.
ADD_MARK = (r"<(\\*)\|", r"<\\$1|")
DROP_MARK = (r"<\\(\\*)\|", r"<$1|")


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, *ADD_MARK)


def unescape(text: Column) -> Column:
    """The source text of a stretch of formatted text."""
    return F.regexp_replace(text, *DROP_MARK)


def _role(role: Column) -> Column:
    """A role on one line: percent signs and line breaks are written as in URLs."""
    return _escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _render(turn: Column, text: Column) -> Column:
    return F.concat(F.lit(START), _role(turn["role"]), F.lit("\n"), text, F.lit(END + "\n"))


def _bodies(formatted: Column) -> Column:
    """What stands between the start and end marks of each turn, still escaped."""
    pieces = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))),
                       lambda p: F.split(p, r"<\|im_end\|>")[0])


def _head(body: Column) -> Column:
    return F.substring_index(body, "\n", 1)


def _rest(body: Column) -> Column:
    return F.substring(body, F.length(_head(body)) + F.lit(2), F.length(body))


def parse_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    role = lambda b: F.replace(F.replace(unescape(_head(b)), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
    return F.transform(_bodies(formatted), lambda b: F.struct(role(b).alias("role"), unescape(_rest(b)).alias("text")))


def loss_spans(formatted: Column, role: str = "assistant") -> Column:
    """(start, length) in code points of each text the loss is taken over: the texts of ``role``, without marks."""
    bodies = _bodies(formatted)
    first = F.struct(F.lit(0).cast("long").alias("at"), F.expr("cast(array() as array<struct<start: long, length: long>>)").alias("spans"))
    marks, tail = len(START), len(END) + 1

    def step(state: Column, body: Column) -> Column:
        text = F.length(_rest(body)).cast("long")
        start = state["at"] + marks + F.length(_head(body)) + 1
        span = F.struct(start.cast("long").alias("start"), text.alias("length"))
        spans = F.when(_head(body) == role, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct((start + text + tail).cast("long").alias("at"), spans.alias("spans"))

    return F.aggregate(bodies, first, step, lambda s: s["spans"])


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One row (conv_col, formatted, loss) per conversation, in the order of ``turn_col``, then role and text.

    Each turn is rendered plainly and parsed back; a turn that does not come back
    as it was gets its text escaped. The whole conversation is then parsed again and
    must equal its source, else the query fails. ``loss`` lists where the
    assistant's texts lie in ``formatted``. Null roles and texts count as empty, rows
    with a null turn come first, repeated rows are kept, and a null conversation id
    is a conversation of its own.
    """
    turn = F.struct(F.coalesce(c(role_col), F.lit("")).alias("role"), F.coalesce(c(text_col), F.lit("")).alias("text"))
    whole = (turns.select(c(conv_col).alias("conv"), F.struct(c(turn_col).alias("turn"), turn.alias("said")).alias("row"))
             .groupBy("conv").agg(F.transform(F.sort_array(F.collect_list("row")), lambda r: r["said"]).alias("source")))

    def written(said: Column) -> Column:
        plain = _render(said, said["text"])
        return F.when(parse_turns(plain) == F.array(said), plain).otherwise(_render(said, _escape(said["text"])))

    made = whole.select("conv", "source", F.array_join(F.transform("source", written), "").alias("formatted"))
    same = parse_turns(F.col("formatted")) == F.col("source")
    sure = F.when(same, F.col("formatted")).otherwise(F.raise_error(F.lit("a conversation does not parse back to its source")))
    return made.select(F.col("conv").alias(conv_col), sure.alias("formatted")).withColumn("loss", loss_spans(F.col("formatted")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, sizes and digests of the turns and of the loss texts, all read back from the formatted text."""
    made = format_conversations(turns)
    said = F.transform(parse_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.transform("loss", lambda s: unescape(F.substring("formatted", s["start"] + 1, s["length"])))
    read = made.select("conv_id", "formatted", said.alias("said"), F.array_join(loss, "").alias("learned"))
    return read.select("conv_id", F.size("said").cast("long").alias("n_turns"), F.sha2(F.array_join("said", ""), 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
