"""Readers of delimited and JSON files against the same files read by Python. All contents are made up."""

import json
import random

import pyarrow as pa
from pyspark.sql import functions as F

from bunseki.sources import files

ODD = ['a,b', 'say "hi"', "back\\slash", 'x}],{"y":1', "", " spaced ", "日本\n語", "007", "😀", '\\"', "tab\t"]


def records(n, seed):
    rng = random.Random(seed)
    return [{"id": i, "code": f"{i:03d}", "text": rng.choice([*ODD, None]), "x": rng.choice([1.5, 2.25, None]), "gap": rng.choice([3, None]),
             "seen_at": "2024-05-01T10:00:00"} for i in range(n)]


def rows_of(df):
    return sorted((r.asDict() | {"seen_at": str(r.seen_at)} for r in df.collect()), key=lambda r: (r["id"], str(r)))


def expected(rows):
    return sorted(({**r, "gap": r["gap"] and float(r["gap"]), "seen_at": "2024-05-01 10:00:00"} for r in rows), key=lambda r: (r["id"], str(r)))


def test_json_arrays_and_column_keyed_objects(spark, tmp_path):
    one, two = records(300, 1), records(200, 2)
    for name, form in [("records", lambda rows: rows), ("columns", lambda rows: {k: {str(i): r[k] for i, r in enumerate(rows)} for k in rows[0]})]:
        for indent in (None, 2):
            folder = tmp_path / f"{name}{indent}"
            folder.mkdir()
            for i, rows in enumerate((one, two)):
                (folder / f"{i}.json").write_text(json.dumps(form(rows), indent=indent, ensure_ascii=i == 0), encoding="utf-8")
            df = files.read_json(spark, str(folder))
            assert df.columns == list(one[0]) and dict(df.dtypes)["code"] == "string" and dict(df.dtypes)["id"] == "bigint"
            assert dict(df.dtypes)["gap"] == "double" and rows_of(df) == expected(one + two)


def test_json_file_is_never_one_value(spark, tmp_path):
    text = json.dumps(records(2000, 3))
    pieces = [p for _, p in files.json_members(text.split(","), 1)]
    assert len(pieces) == 2000 and ",".join(pieces) == text
    assert list(files.json_records(["[]"])) == [] and list(files.json_cells(["{}"])) == [] and list(files.json_cells(['{"a":{}}'])) == []
    assert list(files.json_cells('{"a":{"0":[1,{"b":2}],"1":{"c":{}}},"d":{"0":null}}'.split(","))) == [
        (0, '"a"', "0", '[1,{"b":2}]'), (0, '"a"', "1", '{"c":{}}'), (1, '"d"', "0", "null")]
    assert list(files.json_records('[{"a":[1,[2]]} , {"b":"]"}]'.split(","))) == ['{"a":[1,[2]]}', '{"b":"]"}']


def test_only_listed_tokens_are_missing(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,b\n#NA,1\n-nan,2\n1.#IND,3\nN/A,4\n", encoding="utf-8")
    assert [r.a for r in files.read_csv(spark, str(tmp_path / "a.csv")).collect()] == ["#NA", "-nan", "1.#IND", None]


def test_japanese_windows_files(spark, tmp_path):
    lines = ['番号\t商品\t表', '1\t"能力ソー\n""表""①"\t 　x', "2\tNA\t~\\"]
    (tmp_path / "till.tsv").write_bytes("\n".join(lines).encode("cp932"))
    df = files.read_csv(spark, str(tmp_path / "till.tsv"), encoding="cp932", separator="\t")
    assert df.columns == ["番号", "商品", "表"]
    assert sorted(map(tuple, df.collect())) == [(1, '能力ソー\n"表"①', " 　x"), (2, None, "~\\")]


def test_large_json_files_are_read_in_order_without_a_sort(spark, tmp_path):
    # Made-up records in files that Spark would cut into many splits.
    (tmp_path / "in").mkdir()
    for i in range(3):
        (tmp_path / "in" / f"{i}.json").write_text(json.dumps(records(400, i)), encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 5000)
    try:
        lines = files._json_lines(spark, str(tmp_path / "in"), "records")
        plan = lines._jdf.queryExecution().executedPlan().toString()
        assert lines.rdd.getNumPartitions() == 3 and "Sort" not in plan and "Exchange" not in plan
        assert rows_of(files.read_json(spark, str(tmp_path / "in"))) == expected([r for i in range(3) for r in records(400, i)])
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_each_distinct_text_is_decoded_once():
    seen = []
    column = pa.array(["ア", None, "b", "ア", "ア"])
    assert files.each_text(lambda x: seen.append(x) or (x and x + "!"), column).to_pylist() == ["ア!", None, "b!", "ア!", "ア!"]
    assert sorted(x for x in seen if x) == ["b", "ア"]
    assert files.all_ascii(pa.array(["a", None])) and files.all_ascii(pa.array([], pa.string())) and not files.all_ascii(column)


def test_encodings_whose_ascii_bytes_mean_other_characters(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes("x\n能力\nabc\n".encode("iso2022_jp"))
    assert sorted(r.x for r in files.read_csv(spark, str(tmp_path / "a.csv"), encoding="iso2022_jp").collect()) == ["abc", "能力"]
