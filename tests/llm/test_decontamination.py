"""Benchmark passages: the FM-index search against a plain scan of every window."""

import re

import numpy as np
import pytest

from tillroll.llm.decontamination import find_passages
from tillroll.llm.fm_index import FMIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def by_scan(text, items, window=10):
    own = words(text)
    hit, found = set(), set()
    for item, body in items:
        w = words(body)
        for at in range(max(len(w) - window, 0) + 1 if w else 0):
            phrase = w[at : at + window]
            for k in range(len(own) - len(phrase) + 1):
                if own[k : k + len(phrase)] == phrase:
                    hit.update(range(k, k + len(phrase)))
                    found.add(item)
    return len(own), sorted(hit), sorted(str(x) for x in found)


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(5)
    parts = [rng.integers(1, 4, n) for n in (1, 2, 30, 200)] + [np.ones(40, int)] * 3
    text = np.concatenate([np.append(p, 0) for p in parts])
    index = FMIndex(text, 3)
    phrases = [rng.integers(1, 4, n) for n in (1, 2, 3, 5) for _ in range(10)] + [np.ones(6, int)]
    rows = np.array([np.concatenate([np.zeros(6 - len(p), int), p]) for p in phrases])
    which, at = index.locate(*index.search(rows))
    expected = {(k, i) for k, p in enumerate(phrases) for i in range(len(text) - len(p) + 1)
                if (text[i : i + len(p)] == p).all()}
    assert len(which) == len(expected)
    assert set(zip(which.tolist(), at.tolist(), strict=True)) == expected


@pytest.fixture
def tables(spark):
    rng = np.random.default_rng(1)
    vocabulary = ["the", "Of", "été", "x9", "run", "way"]
    say = lambda n: " ".join(rng.choice(vocabulary, n))
    long = say(25)
    items = [(1, long), (2, "ONE two, three"), (3, ""), (4, None), (10, long.upper()), (None, "quiet little item"), (2, "ONE two, three")]
    texts = [None, "", "?!", "one-TWO\nthree one two three", f"{say(9)} {long[:80]} {say(5)}", long, long, say(400),
             f"zz {long.replace(' ', ' ... ')} zz " * 30, "a quiet little item", "two three one", "one two"]
    docs = spark.createDataFrame([(i if i != 3 else None, t, i, "x") for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, n_words int, items string")
    return docs, spark.createDataFrame(items, "item_id int, text string"), texts, items


def test_marks_match_a_plain_scan(tables):
    docs, benchmark, texts, items = tables
    rows = sorted(find_passages(docs, benchmark).collect(), key=lambda r: r.doc_id if r.doc_id is not None else 3)
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts, strict=True):
        n, hit, found = by_scan(text, items)
        assert row.n_words == n
        assert [k for s in row.spans for k in range(s.start, s.end)] == hit
        assert row["items"] == sorted({f for f in found if f != "None"})


def test_blocks_of_a_large_benchmark_give_the_same(tables, monkeypatch):
    docs, benchmark, _, _ = tables
    whole = sorted(map(str, find_passages(docs, benchmark).collect()))
    monkeypatch.setattr("tillroll.llm.decontamination.BLOCK_BYTES", 60)
    assert sorted(map(str, find_passages(docs, benchmark).collect())) == whole


def test_cut_removes_passages_and_keeps_the_rest(tables, spark):
    docs, benchmark, texts, items = tables
    cut = find_passages(docs, benchmark, cut=True)
    assert cut.schema == docs.schema
    left = {r.n_words: r.text for r in cut.collect()}
    for i, text in enumerate(texts):
        _, hit, _ = by_scan(text, items)
        assert words(left[i]) == [w for k, w in enumerate(words(text)) if k not in set(hit)]
        assert hit or left[i] == text
    assert find_passages(docs.limit(0), benchmark, cut=True).count() == 0
    assert find_passages(docs, benchmark.limit(0)).where("size(spans) > 0").count() == 0


def test_blocks_cut_items_that_share_words_whole(spark, monkeypatch):
    said = [f"w{k}" for k in range(18)]
    items = [(1, " ".join(said[:14])), (2, " ".join(said[4:]))]
    docs = spark.createDataFrame([(1, f"before {' '.join(said)} after")], "doc_id int, text string")
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    monkeypatch.setattr("tillroll.llm.decontamination.BLOCK_BYTES", 20)
    assert find_passages(docs, benchmark, cut=True).first().text == "before after"
