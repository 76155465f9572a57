"""The corpus operators as Spark jobs on small made-up tables with odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from trafficrank.llm.host_quality import judge_documents
from trafficrank.llm.line_alignment import without_shared_lines
from trafficrank.llm.near_duplicates import near_duplicate_groups
from trafficrank.llm.repeated_passages import without_repeated_passages

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string"


def words(start: int, n: int) -> str:
    return " ".join(f"w{i}" for i in range(start, start + n))


@pytest.fixture(scope="module")
def docs(spark):
    passage = words(1000, 60)
    texts = [
        (1, words(0, 200)), (2, words(0, 200)), (3, words(0, 190) + " x y"), (4, f"{words(300, 30)}\n{passage}\n{words(400, 30)}"),
        (5, f"{words(500, 30)}\n{passage}\n{words(600, 30)}"), (6, None), (7, ""), (8, " \n\t"), (None, words(0, 200)), (9, "w " * 3000), (9, "w " * 3000),
    ]
    return spark.createDataFrame([(i, t, None, None if i == 4 else "host", None, "own") for i, t in texts], DOCS)


def test_near_duplicates(docs):
    got = {(r.doc_id, r.component_id, r.kept) for r in near_duplicate_groups(docs).collect()}
    assert got == {(1, 1, True), (2, 1, False), (3, 1, False), *((i, i, True) for i in (4, 5, 6, 7, 8, 9)), (None, None, True)}


def test_near_duplicates_equal_an_exhaustive_comparison(spark):
    """Variants of one text on both sides of the threshold, some linked only through each other."""
    dice, texts = random.Random(3), {}
    for i in range(250):
        text = [f"w{k}" for k in range(150)]
        for k in dice.sample(range(0, 150, 3), dice.randrange(4, 26)):
            text[k] = f"v{k}" if i % 2 else f"own{i}x{k}"
        texts[i] = text
    sets = {i: set(zip(t, t[1:])) for i, t in texts.items()}
    group = {i: i for i in texts}
    linked = [(a, b) for a in texts for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(table, shingle_words=2).collect()}
    assert 1 < len(set(group.values())) < len(texts)
    assert got == group


def test_equal_rows_without_an_id_are_kept(spark):
    rows = [(None, "same"), (None, "same"), (None, None), (None, None), (1, "same"), (1, "same")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, table, "").collect()]
    assert sorted(got, key=str) == sorted(rows[:5], key=str)


def test_repeated_passages(docs):
    got = {(r.row.doc_id, r.n_words, r.n_removed) for r in without_repeated_passages(docs).collect()}
    assert got == {(1, 200, 0), (2, 200, 200), (3, 192, 190), (4, 120, 0), (5, 120, 60), (6, 0, 0), (7, 0, 0), (8, 0, 0), (None, 200, 0), (9, 3000, 0)}


def test_repeated_passages_equal_a_plain_search_of_all_windows(spark):
    """Texts that copy parts of each other, with ids too large for a float and rows without an id among them."""
    dice, base = random.Random(6), 2**60
    stock = [[f"p{k}w{i % 61}" for i in range(dice.randrange(45, 140))] for k in range(12)]
    texts: list[list[str]] = []
    for i in range(150):
        text: list[str] = []
        for _ in range(dice.randrange(1, 5)):
            source = dice.choice([*stock, *texts[-20:]])
            begin = dice.randrange(max(1, len(source) - 60))
            text += source[begin : begin + dice.randrange(30, 130)] + [f"own{i}x{dice.random()}"] * dice.randrange(3)
        texts.append(text)
    first: dict[tuple, int] = {}
    for i, text in enumerate(texts):
        for k in range(len(text) - 49):
            first.setdefault(tuple(text[k : k + 50]), i)
    left = {}
    for i, text in enumerate(texts):
        gone = {j for k in range(len(text) - 49) if first[tuple(text[k : k + 50])] < i for j in range(k, k + 50)}
        left[base + i] = (len(gone), [w for j, w in enumerate(text) if j not in gone])
    rows = [(base + i, " ".join(t)) for i, t in enumerate(texts)] + [(None, " ".join(stock[0])), (None, None)]
    dice.shuffle(rows)
    got = without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)).collect()
    assert {r.row.doc_id: (r.n_removed, r.text.split()) for r in got if r.row.doc_id is not None} == left
    assert sum(n for n, _ in left.values()) > 5000
    assert [r.n_removed for r in got if r.row.doc_id is None] == [0, 0]


def test_shared_lines(docs):
    got = {(r.row.doc_id, r.n_lines, r.n_removed) for r in without_shared_lines(docs).collect()}
    assert got == {(1, 1, 0), (2, 1, 1), (3, 1, 0), (4, 3, 0), (5, 3, 1), (6, 0, 0), (7, 1, 0), (8, 2, 0), (None, 1, 0), (9, 1, 0)}


def test_documents_that_share_only_short_lines(spark):
    verse = "\n".join(f"short {i}" for i in range(8))
    texts = {1: verse, 2: verse, 3: f"own start\n\nshort 2\n\nshort 3\nshort 4\nshort 5\nshort 6\nshort 7\nown end", 4: "short 1\nshort 2\nshort 3\nelse"}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(1)
    got = {r.row.doc_id: r.text for r in without_shared_lines(table).collect()}
    assert got == {1: verse, 2: "", 3: "own start\n\nshort 2\n\nown end", 4: texts[4]}


def test_host_quality(docs):
    got = {(r.doc_id, r.n_words, r.n_repeat_words, r.base_failed) for r in judge_documents(docs).collect()}
    assert {(1, 200, 0, False), (6, 0, 0, True), (8, 0, 0, True), (9, 3000, 3000, True), (5, 120, 0, False)} <= got


@pytest.mark.parametrize("empty", [False, True])
def test_every_stage_takes_odd_and_empty_tables(spark, docs, scratch, empty):
    spark.createDataFrame([(1, 0), (4, 1), (4, None), (None, 1)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    table = docs.limit(0) if empty else docs
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, table, scratch)
        rows = out.collect()
        assert bool(rows) != empty, name
        assert name == "packing" or out.columns == docs.columns
