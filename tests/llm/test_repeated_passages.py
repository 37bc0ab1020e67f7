"""Repeated passages against a count of every window in plain Python."""

import re
from collections import Counter

import numpy as np
import pytest

from tillroll.llm.repeated_passages import remove_repeated


def by_count(texts, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    for w in words:
        gone = {k for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for k in range(i, i + window)}
        yield len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)


def corpus():
    rng = np.random.default_rng(9)
    say = lambda n, v=4000: " ".join(f"w{k}" for k in rng.integers(0, v, n))
    passage, other = say(60), say(36)
    texts = [None, "", " \n\t", "one", say(34), say(35), say(200)]
    texts += [f"{say(20)}\n{passage} {say(15)}", f"{passage} x", passage, f"{say(3)} {other} {say(50)} {other}", other[3:]]
    texts += [texts[6], texts[6], texts[6] + " end", "Été " * 80, "a b " * 40, say(300, 2), say(300, 2)]
    words = texts[6].split()
    texts += [" ".join(words[:k] + ["new"] + words[k:]) for k in (10, 60, 61, 97, 190)]
    return texts


@pytest.mark.parametrize("window", [12, 35])
def test_matches_a_count_of_all_windows(spark, window):
    texts = corpus()
    rows = [(i if i % 5 else None, t, 0, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, row int, marks string").repartition(5)
    got = remove_repeated(docs, window).collect()
    want = [(r[0], *w) for r, w in zip(rows, by_count(texts, window), strict=True)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_repeated_rows_repeat_each_other_and_empty_tables_stay_empty(spark):
    text = " ".join(map(str, range(40)))
    docs = spark.createDataFrame([(1, text), (1, text), (2, "alone")], "doc_id int, text string")
    assert sorted(r.n_removed for r in remove_repeated(docs).collect()) == [0, 40, 40]
    assert remove_repeated(docs.limit(0)).count() == 0
