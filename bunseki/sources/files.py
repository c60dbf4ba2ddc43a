"""File sources and sinks: CSV and JSON with pandas-like typing, extension dispatch, CSV export."""

from __future__ import annotations

import codecs
import itertools
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bunseki.functions.columns import c, q
from bunseki.session import new_output_dir

# Text that a CSV reader treats as a missing value, besides the empty field.
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "null", "NULL", "None", "#N/A", "<NA>"]


def infer_text_types(df: DataFrame, keep_text: Sequence[str] = ()) -> DataFrame:
    """Type string columns from their values in one aggregate.

    A column whose values all parse as integers becomes bigint when it has no
    null, else double (a gap forces floating point); all numbers gives double;
    anything else stays string. Columns in ``keep_text`` stay string.
    """
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in keep_text]
    if not names:
        return df
    aggs = []
    for i, n in enumerate(names):
        col = c(n)
        aggs += [
            F.count_if(col.isNull()).alias(f"n{i}"),
            F.count_if(col.isNotNull() & F.expr(f"try_cast({q(n)} as bigint)").isNull()).alias(f"i{i}"),
            F.count_if(col.isNotNull() & F.expr(f"try_cast({q(n)} as double)").isNull()).alias(f"d{i}"),
        ]
    stats = df.agg(*aggs).first()
    out = []
    for f in df.schema.fields:
        if f.name not in names:
            out.append(c(f.name))
            continue
        i = names.index(f.name)
        if stats[f"i{i}"] == 0 and stats[f"n{i}"] == 0:
            out.append(F.expr(f"try_cast({q(f.name)} as bigint)").alias(f.name))
        elif stats[f"d{i}"] == 0:
            out.append(F.expr(f"try_cast({q(f.name)} as double)").alias(f.name))
        else:
            out.append(c(f.name))
    return df.select(*out)


def null_tokens(df: DataFrame, tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Turn every string cell equal to a missing-value token into null."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            out.append(F.when(c(f.name).isin(list(tokens)), F.lit(None).cast("string")).otherwise(c(f.name)).alias(f.name))
        else:
            out.append(c(f.name))
    return df.select(*out)


# Character sets that Spark's own reader decodes.
SPARK_CHARSETS = ("utf-8", "us-ascii", "iso-8859-1", "utf-16", "utf-16be", "utf-16le", "utf-32")


def all_ascii(column: pa.Array) -> bool:
    return pc.all(pc.string_is_ascii(column), min_count=0).as_py()


def each_text(change: Callable[[str | None], str | None], column: pa.Array) -> pa.Array:
    """``change`` applied to a column of text, once for each distinct one."""
    found = column.dictionary_encode()
    return pa.array(map(change, found.dictionary.to_pylist()), pa.string()).take(found.indices)


# Encodings that write other characters as ASCII bytes.
SEVEN_BIT = ("iso2022", "hz", "utf-7")


def redecoded(df: DataFrame, encoding: str) -> DataFrame:
    """Text that was read byte by byte, as ISO-8859-1, decoded from its real encoding; column names too."""
    real = lambda text: None if text is None else text.encode("iso-8859-1").decode(encoding)
    every = bytes(range(128))
    ascii_kept = not codecs.lookup(encoding).name.startswith(SEVEN_BIT) and every.decode(encoding, "replace") == every.decode("ascii")

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([column if ascii_kept and all_ascii(column) else each_text(real, column) for column in batch.columns],
                                             batch.schema.names)

    numbered = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    return numbered.mapInArrow(decoded, numbered.schema).toDF(*map(real, df.columns))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None, multi_line: bool = True,
             keep_text: Sequence[str] = (), encoding: str = "UTF-8", separator: str = ",",
             missing: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Read delimited files (a file, a folder or a glob) with a header row.

    Fields are quoted with doubled inner quotes and may span lines. With no ``schema``,
    every field is read as text, the ``missing`` tokens become null, and column types are
    inferred from the values (see :func:`infer_text_types`). Other text is kept exactly,
    spaces included. ``encoding`` is any character set that Python knows and in which ASCII
    characters are single bytes (or a UTF), such as ``cp932`` for Japanese Windows files; a
    ``schema`` needs one of Spark's own. ``multi_line`` may be switched off for files without quoted
    newlines, which lets Spark split large files; otherwise each file is streamed through one task.
    """
    own = encoding.lower() in SPARK_CHARSETS
    reader = (spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line).option("sep", separator)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("encoding", encoding if own else "ISO-8859-1").option("mode", "FAILFAST"))
    if schema is not None:
        if not own:
            raise ValueError(f"a schema needs one of the encodings {SPARK_CHARSETS}")
        return reader.schema(schema).csv(path)
    raw = reader.option("inferSchema", False).csv(path)
    return infer_text_types(null_tokens(raw if own else redecoded(raw, encoding), missing), keep_text)


def _json_types(df: DataFrame) -> DataFrame:
    """Integer columns with gaps become double; columns named ``*_at`` become timestamps."""
    longs = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.LongType, T.IntegerType))]
    gaps = {}
    if longs:
        r = df.agg(*[F.count_if(c(n).isNull()).alias(n) for n in longs]).first()
        gaps = {n: r[n] for n in longs}
    out = []
    for f in df.schema.fields:
        col = c(f.name)
        if f.name.endswith("_at") and isinstance(f.dataType, T.StringType):
            col = F.to_timestamp_ntz(col)
        elif gaps.get(f.name):
            col = col.cast("double")
        out.append(col.alias(f.name))
    return df.select(*out)


# More bytes than a file has.
WHOLE_FILE = 1 << 42

MEMBER = re.compile(r'\s*("(?:[^"\\]|\\.)*")\s*:\s*(.*)', re.DOTALL)


def json_members(pieces: Iterable[str], level: int) -> Iterator[tuple[int, str]]:
    """The members of a JSON text at nesting depth ``level``, each with the depth at which it starts.

    ``pieces`` are the text cut at every comma. Only one member is held at a time. A
    member still has the opening brackets before it and the closing ones after it.
    """
    parts, inside, depth, start = [], False, 0, 0
    for piece in pieces:
        parts.append(piece)
        quoted = re.sub(r"\\.", "", piece, flags=re.DOTALL).split('"')
        plain = "".join(quoted[inside::2])
        inside ^= len(quoted) % 2 == 0
        depth += sum(map(plain.count, "[{")) - sum(map(plain.count, "]}"))
        if not inside and depth <= level:
            yield start, ",".join(parts)
            parts, start = [], depth


def _first_value(text: str) -> str:
    return text[:json.JSONDecoder().raw_decode(text)[1]]


def json_records(pieces: Iterable[str]) -> Iterator[str]:
    """The records of an array, one line each."""
    for start, text in json_members(pieces, 1):
        text = text.strip()[start == 0:].replace("\n", " ").replace("\r", " ").lstrip()
        if text.startswith("{"):
            yield _first_value(text)


def json_cells(pieces: Iterable[str]) -> Iterator[tuple[int, str, str, str]]:
    """(place of the column, column name, row index, value) of ``{column: {row_index: value}}``; names and values stay JSON."""
    place, column = -1, ""
    for start, text in json_members(pieces, 2):
        text = text.strip()[start == 0:]
        if start < 2:
            if not (opened := MEMBER.match(text)):
                continue
            place, column, text = place + 1, opened[1], opened[2][1:]
        if cell := MEMBER.match(text):
            yield place, column, json.loads(cell[1]), _first_value(cell[2])


def _json_lines(spark: SparkSession, path: str, orient: str) -> DataFrame:
    """Each record as one line of JSON.

    A file is read by one task, in pieces that are cut at commas and parsed as they come, so
    that it may be larger than any value or task memory. Files are read side by side.
    """
    whole = spark.newSession()  # with settings of its own: each file is one partition, so its pieces come in order
    whole.conf.set("spark.sql.files.maxPartitionBytes", WHOLE_FILE)
    whole.conf.set("spark.sql.files.openCostInBytes", WHOLE_FILE)
    pieces = whole.read.option("lineSep", ",").text(path).select(F.col("_metadata.file_path").alias("file"), "value")

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((file, text) for batch in batches for file, text in zip(*(column.to_pylist() for column in batch.columns)))
        for file, group in itertools.groupby(rows, key=lambda row: row[0]):
            texts = (text for _, text in group)
            found = ((0, "", "", record) for record in json_records(texts)) if orient == "records" else json_cells(texts)
            numbered = ((file, i, *row) for i, row in enumerate(found))
            while some := list(itertools.islice(numbered, 10_000)):
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*some)], ["file", "i", "place", "column", "row", "value"])

    found = pieces.mapInArrow(parsed, "file string, i long, place long, column string, row string, value string")
    if orient == "records":
        return found.select("value")
    cells = F.array_sort(F.collect_list(F.struct("place", F.concat("column", F.lit(":"), "value").alias("cell"))))
    rows = found.repartition("file", "row").groupBy("file", "row").agg(F.min("i").alias("i"), cells.alias("cells")).orderBy("file", "i")
    return rows.select(F.concat(F.lit("{"), F.concat_ws(",", F.col("cells.cell")), F.lit("}")).alias("value"))


def read_json(spark: SparkSession, path: str, orient: str | None = None) -> DataFrame:
    """Read JSON as an array of records or as ``{column: {row_index: value}}``, from a file, a folder or a glob.

    ``orient`` is ``"records"``, ``"columns"``, ``"lines"`` (one record per line) or ``None``
    to tell the first two apart by the first character. The first two are rewritten as lines in
    the work folder, which Spark then reads in parallel. Every file has rows of its own, even
    where row indexes repeat. Columns keep the order of the first record, later ones follow.
    Text stays text, digits included; integers are bigint unless the column has a gap (then
    double); ``*_at`` columns are parsed as timestamps.
    """
    if orient is None:
        first = spark.read.option("lineSep", ",").text(path).first()
        orient = "columns" if first and first[0].lstrip("\ufeff \t\r\n").startswith("{") else "records"
    if orient not in ("records", "columns", "lines"):
        raise ValueError(f"unknown JSON orient: {orient}")
    if orient != "lines":
        lines = new_output_dir(spark, "json_lines")
        _json_lines(spark, path, orient).write.text(lines)
        path = lines
    df = spark.read.json(path)
    first = spark.read.text(path).filter(F.trim("value") != "").select(F.json_object_keys("value")).first()
    known = [k for k in (first[0] if first else []) if k in df.columns]
    return _json_types(df.select(*[c(k) for k in [*known, *(k for k in df.columns if k not in known)]]))


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """Open a file, folder or glob by its lower-cased extension: csv, json or parquet."""
    ext = os.path.splitext(path.rstrip("/"))[1].lower().lstrip(".")
    readers = {"csv": read_csv, "json": read_json, "parquet": lambda s, p: s.read.parquet(p)}
    if ext not in readers:
        raise ValueError(f"unsupported file extension: '{ext}' in {path}")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not any(ch in path for ch in "*?[") and not fs.exists(hpath):
        raise FileNotFoundError(path)
    return readers[ext](spark, path)


def load_report(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Try :func:`load_table` on each path and report ``(file, outcome, rows, columns)``.

    One job per file counts its rows; the report has one row per path.
    """
    rows = []
    for p in paths:
        try:
            df = load_table(spark, p)
            rows.append((os.path.basename(p.rstrip("/")), "loaded", df.count(), len(df.columns)))
        except Exception:
            rows.append((os.path.basename(p.rstrip("/")), "error", None, None))
    return spark.createDataFrame(rows, "file string, outcome string, rows bigint, columns int")


def write_csv(df: DataFrame, path: str, columns: Sequence[str] | None = None) -> None:
    """Write CSV part files with a header row to a new folder ``path``.

    UTF-8, comma separated; fields with commas, quotes, newlines or edge spaces
    are quoted with doubled inner quotes; null is an empty field and an empty
    string is ``""``. Spaces are kept, and so are microseconds. The folder must not exist yet.
    """
    out = df.select(*[c(n) for n in columns]) if columns else df
    (out.write.mode("errorifexists").option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]").option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
     .option("encoding", "UTF-8").csv(path))


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read back CSV written by :func:`write_csv` with every column as text."""
    return (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
