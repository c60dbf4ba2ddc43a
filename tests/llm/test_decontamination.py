"""Benchmark questions in documents, word for word or with other values. All questions are made up."""

from bunseki.llm.decontamination import leaks

ITEM = "In the old town of Lisbon a baker sells 12 rolls for 30 euros, and then 12 more. How many rolls does Maria buy, if each one weighs 80 g today?"
FILL = "some words of a text that nobody would ever put to the test , "


def test_verbatim_refilled_and_clean_documents(spark):
    anew = ITEM.replace("12", "7").replace("30", "45").replace("Lisbon", "Porto").replace("80 g", "2 kg")
    rows = [(1, FILL * 30 + ITEM + "\n" + FILL), (2, FILL + anew + " " + FILL * 900), (3, FILL + anew.replace("7 more", "9 more")), (4, FILL * 50),
            (5, ITEM.upper()), (6, " ".join(ITEM.split()[:12])), (7, None), (8, ""), (9, "12 30 12 80 " * 40), (1, FILL * 30 + ITEM + "\n" + FILL),
            (10, FILL + ITEM.replace(" more.", " rolls more.")), (11, "short one")]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, item string, words int")
    items = spark.createDataFrame([(70, ITEM), (71, None), (72, ""), (73, "1 2 3 4 5 6 7 8 9 10"), (74, "Short one!")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.filled_anew for r in leaks(docs, items).collect()}
    assert got == {(1, 70): False, (2, 70): True, (5, 70): False, (10, 70): False, (11, 74): False}
    assert leaks(docs.limit(0), items).count() == 0
    assert leaks(docs, items.limit(0)).count() == 0


def test_a_similar_passage_does_not_hide_a_question(spark):
    item = "A farmer has 12 cows and buys 12 goats at the market in spring, so how many animals live on the farm now?"
    like = "The farmer has 7 cows and buys 9 goats at the market in autumn."
    docs = spark.createDataFrame([(1, f"{FILL}{like} {FILL * 9}{item}"), (2, f"{like} {item} {like}"), (3, f"{like} {FILL} {like}")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert {(r.doc_id, r.share, r.filled_anew) for r in leaks(docs, items).collect()} == {(1, 1.0, False), (2, 1.0, False)}


def test_questions_with_a_fifth_of_the_words_changed_are_found_at_any_place(spark):
    long = "why did the old sailor never tell his young wife where he had hidden the silver coins".split()
    cases = {17: (long, [8]), 15: (long[:15], [7]), 16: (long[:16], [3, 7, 11]), 10: (long[:10], [3, 6])}
    rows = []
    for n, (said, places) in cases.items():
        changed = " ".join("other" if p in places else w for p, w in enumerate(said))
        rows += [(10 * n + k, "so " * k + changed + " and so on") for k in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(n, " ".join(said)) for n, (said, _) in cases.items()], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in leaks(docs, items).collect()}
    assert {(10 * n + k, n) for n in cases for k in range(4)} <= got


def test_short_questions_and_rows_of_numbers_within_a_page(spark):
    said = {1: "What is the capital of France?", 2: "Compute 12 + 30 * 8 - 4 = ?", 3: "3 1 4 1 5 9 2 6", 4: "Who wrote the opera about the barber?"}
    rows = [(10 * i + k, "so " * k + t + " " + FILL) for i, t in said.items() for k in range(4)] + [(1, "3 1 4 7 5 8 2 0 " * 9), (2, FILL * 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame(list(said.items()), "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in leaks(docs, items).collect()} == {(10 * i + k, i) for i in said for k in range(4)}
