"""Every corpus operator gives a defined result for odd rows.  All texts are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logloom.llm import (decision_list, decontaminate, licences, mixing, near_duplicates, page_text, quality_model,
                         repeated_text, sharding, warc)
from logloom.llm.labelled_pages import labelled_pages

LONG = " ".join(f"w{i % 977}x{i % 1009}" for i in range(60_000))
TEXTS = [None, "", "   \n\t", "one", "two words", LONG, LONG, "same text " * 30, "same text " * 30, "é ß 漢字 " * 20]
#: Extra columns carry names that the operators use inside.
DOCS = ("doc_id long, text string, lang string, source string, n_chars long, "
        "size long, shard int, sign string, runs string, arc int, block int, cluster long")


def documents(spark, rows):
    return spark.createDataFrame([(i, t, None, s, None, 1, 7, "x", "x", 1, 1, 1) for i, t, s in rows], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, None if i % 3 == 0 else f"s{i % 2}") for i, t in enumerate(TEXTS)]
    return documents(spark, [*rows, rows[7], (None, "no id at all", "s1")])


@pytest.fixture(scope="module")
def empty(spark):
    return documents(spark, [])


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 0, 0), (5, 1, 0), (7, 0, None), (9, 1, 1), (6, None, 0), (None, 1, 0), (4, 1, 0)],
                                 "doc_id long, quality int, toxic int")


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, None), (2, ""), (3, "w5x5 w6x6 w7x7 w8x8 w9x9 w10x10 w11x11 w12x12"), (3, "too short")],
                                 "item_id long, text string")


OPERATORS = {
    "licences": lambda d, la, b: licences.find_licences(d),
    "repeats": lambda d, la, b: repeated_text.remove_repeats(d),
    "rules": lambda d, la, b: decision_list.judge_documents(d, la),
    "leaks": lambda d, la, b: decontaminate.find_items(d, b),
    "shards": lambda d, la, b: sharding.shard_documents(d),
    "mix": lambda d, la, b: mixing.words_taken(d),
    "scores": lambda d, la, b: quality_model.score_documents(d, la),
    "groups": lambda d, la, b: near_duplicates.group_documents(d),
}
FILTERS = {
    "keep_good": lambda d, la, b: quality_model.keep_good(d, la),
    "near_duplicates": lambda d, la, b: near_duplicates.drop_near_duplicates(d),
    "contaminated": lambda d, la, b: decontaminate.drop_contaminated(d, b),
    "mixed": lambda d, la, b: mixing.mixed_documents(d),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_answer_for_every_row(name, odd, empty, labels, benchmark):
    rows = OPERATORS[name](odd, labels, benchmark).collect()
    if name == "leaks":
        assert {(r["doc_id"], r["item_id"]) for r in rows} == {(5, 3), (6, 3)}
    elif name == "licences":
        assert rows == []
    else:
        assert sorted(str(r["doc_id"]) for r in rows) == sorted(str(r["doc_id"]) for r in odd.select("doc_id").collect())
    assert OPERATORS[name](empty, labels.limit(0), benchmark.limit(0)).collect() == []


@pytest.mark.parametrize("name", FILTERS)
def test_filters_keep_the_columns(name, odd, empty, labels, benchmark):
    left = FILTERS[name](odd, labels, benchmark)
    assert left.columns == odd.columns
    ids = {r["doc_id"] for r in left.collect()}
    assert ids <= {r["doc_id"] for r in odd.select("doc_id").collect()}
    if name == "near_duplicates":
        assert ids == {None, 0, 1, 2, 3, 4, 5, 7, 9}
    if name == "contaminated":
        assert ids == {None, 0, 1, 2, 3, 4, 7, 8, 9}
    assert FILTERS[name](empty, labels.limit(0), benchmark.limit(0)).collect() == []


def test_sharding_replaces_a_shard_column(odd, empty):
    placed = sharding.with_shard(odd, 4)
    assert set(placed.columns) == set(odd.columns)
    assert placed.count() == odd.count() and sharding.with_shard(empty).count() == 0


def test_pages(spark):
    pages = spark.createDataFrame([(1, None, None, 1), (2, "http://a/\nb", "", 1), (3, "u", "<p>x" * 200, 1), (4, None, "<p>x" * 200, 1),
                                   (4, None, "<p>x" * 200, 1), (None, "u", "<p>x" * 200, 1)],
                                  "page_id long, url string, html string, digest int")
    stored = sorted((str(r["page_id"]), r["record_type"], r["refers_to"], r["intact"]) for r in warc.archive_pages(pages).collect())
    assert stored == [("1", "response", None, True), ("2", "response", None, True), ("3", "response", None, True),
                      ("4", "revisit", 3, True), ("4", "revisit", 3, True), ("None", "response", None, True)]
    assert warc.archive_pages(pages.limit(0)).count() == 0
    labeller = page_text.fit(labelled_pages(20), rounds=20)
    texts = {r["page_id"]: r["text"] for r in page_text.extract_text(pages, labeller).collect()}
    assert texts[1] == texts[2] == "" and page_text.extract_text(pages.limit(0), labeller).count() == 0


#: Beyond what a double can hold exactly.
BIG = (1 << 60) + 1


def test_large_ids_stay_exact_beside_nulls(spark):
    same = "the same payload over and over " * 9
    pages = spark.createDataFrame([(BIG, "u", f"<p>{same}"), (BIG + 1, "u", f"<p>{same}"), (None, "u", "x")],
                                  "page_id long, url string, html string").coalesce(1)
    got = {r["page_id"]: r["refers_to"] for r in warc.archive_pages(pages).collect()}
    assert got == {BIG: None, BIG + 1: BIG, None: None}
    texts = page_text.extract_text(pages, page_text.fit(labelled_pages(20), rounds=20))
    assert {r["page_id"] for r in texts.collect()} == {BIG, BIG + 1, None}
    docs = spark.createDataFrame([(BIG, same), (BIG + 1, same), (None, same), (BIG + 2, None)], "doc_id long, text string").coalesce(1)
    got = {r["doc_id"]: (r["component_id"], r["kept"]) for r in near_duplicates.group_documents(docs).collect()}
    assert got == {BIG: (BIG, True), BIG + 1: (BIG, False), None: (None, True), BIG + 2: (BIG + 2, True)}


def test_rows_that_share_an_id_but_not_their_text_stay(spark):
    other = " ".join(f"other{i}" for i in range(50))
    docs = spark.createDataFrame([(1, LONG, "a"), (1, other, "b"), (2, other + " x", "c"), (None, LONG, "d"), (None, "no id", "e"),
                                  (3, "", "f"), (4, "", "g")], "doc_id long, text string, _row string")
    assert {r["_row"] for r in near_duplicates.drop_near_duplicates(docs.drop("_row").withColumn("n", F.col("doc_id"))).withColumn(
        "_row", F.concat_ws(":", "doc_id", F.substring("text", 1, 6))).collect()} == {"1:w0x0 w", "1:other0", "no id", "3:", "4:"}


@pytest.mark.parametrize("quality", [None, 0, 1])
def test_labels_without_both_classes_are_an_error(odd, empty, quality):
    labels = odd.sparkSession.createDataFrame([(i, quality) for i in range(10)], "doc_id long, quality int")
    with pytest.raises(ValueError, match="good"):
        quality_model.keep_good(odd, labels)
    assert quality_model.keep_good(empty, labels).count() == 0


def test_mixed_texts_keep_their_line_breaks(spark):
    text = "\n\n".join(f"word{i} and\tmore" for i in range(400))
    docs = spark.createDataFrame([(i, text.replace("word", f"w{i}x"), f"s{i}") for i in range(4)], "doc_id long, text string, source string")
    rows = mixing.mixed_documents(docs, block=64).collect()
    parts = [r["text"] for r in rows if r["text"].count("and") < 400]
    assert parts and all("\n\n" in p and "and\tmore" in p and p == p.strip() for p in parts)


def test_short_benchmark_items_are_found_word_for_word(spark):
    docs = spark.createDataFrame([(1, "So: what IS it, then?"), (2, "what it is"), (None, "what is it")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "What is it?"), (8, "then"), (9, None)], "item_id long, text string")
    assert {tuple(r) for r in decontaminate.find_items(docs, items).collect()} == {(1, 7, 1.0, 1), (1, 8, 1.0, 4)}
    assert decontaminate.drop_contaminated(docs, items).count() == 3
    assert decontaminate.drop_contaminated(docs, items, min_words=3).count() == 1


def test_all_stages_of_the_corpus(spark, tmp_path):
    """Made-up documents: prose in two sources, symbol soup marked poor, copies, and one with a benchmark item."""
    import random

    import corpus_pipeline

    rng = random.Random(4)
    prose = lambda n: " ".join("".join(rng.choice("aeioubdlmnrst") for _ in range(rng.randint(2, 8))) for _ in range(n)) + "."
    junk = lambda: " ".join(rng.choice(["###", "$$$ 99", "AAA", "%%%"]) for _ in range(80))
    item = prose(30)
    texts = [prose(120) if i % 3 else junk() for i in range(240)]
    texts[1] = texts[2] = texts[4]
    texts[5] += " " + item
    docs = [(i, t, "en", f"s{i % 2}", len(t)) for i, t in enumerate(texts)]
    tables = {"documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
              "labels": ([(i, int(i % 3 > 0), 0) for i in range(240)], "doc_id long, quality int, toxic int"),
              "benchmark": ([(1, item)], "item_id long, text string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    left = {r["doc_id"] for r in out}
    clean = {i for i in range(240) if i % 3} - {2, 4, 5}
    assert left <= clean and len(left) >= 0.95 * len(clean) and 1 in left
    assert {r["shard"] for r in out} <= set(range(16)) and len({r["source"] for r in out}) == 2
