"""Document statistics against plain Python; trees by accuracy and monotonicity."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa

from tillroll.llm.boosting import fit_trees
from tillroll.llm.quality_rules import COUNTS, judge_quality, text_counts

TEXTS = [None, "", "\n\n \n", "one", "a b\na b\n a b\na b", "Été |x| <y> 50% &amp; #1 $2 *", "x " * 30, "a b c d e f g h " * 3,
         "l\n\nl\n \n \nl\r\nl\r", "w1 w2 w3 w4 w5 w6 w7 w8 w9 q w1 w2 w3 w4 w5 w6 w7 w8 z", "x\x0by\x1cz", "IDIOT! idiot, fine"]


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    seen = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {k for i in range(len(words) - 7) if seen[tuple(words[i : i + 8])] > 1 for k in range(i, i + 8)}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)]


def test_statistics_match_their_definitions():
    got = text_counts(pa.array(TEXTS, pa.string()))
    assert got[:, :5].tolist() == [by_hand(t) for t in TEXTS]
    assert got[-1, COUNTS.index("n_insults")] == 2
    assert text_counts(pa.array([], pa.string())).shape == (0, len(COUNTS))


def test_trees_learn_and_keep_their_directions():
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(4000, 3))
    good = (rows[:, 0] - rows[:, 1] ** 2 + 0.3 * rng.normal(size=4000) > -0.5).astype(float)
    trees = fit_trees(rows[:3000], good[:3000], np.array([1, 0, -1]))
    assert np.mean((trees.score(rows[3000:]) > 0) == good[3000:]) > 0.88
    steps = np.linspace(-3, 3, 50)
    for feature, way in ((0, 1), (2, -1)):
        for row in rows[:40]:
            line = np.repeat(row[None], 50, axis=0)
            line[:, feature] = steps
            assert (way * np.diff(trees.score(line)) >= -1e-9).all()


def test_verdicts(spark):
    rng = np.random.default_rng(3)
    say = lambda mark: " ".join(f"w{k}{mark}" for k in rng.integers(0, 999, 40))
    rows = [(i, say("#" if i % 3 == 0 else ""), "x") for i in range(600)] + [(None, t, "x") for t in TEXTS]
    docs = spark.createDataFrame(rows, "doc_id int, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(0, 600, 2)], "doc_id int, quality int, toxic int")
    got = judge_quality(docs, labels).collect()
    assert len(got) == len(rows)
    assert np.mean([r.kept == bool(r.doc_id % 3) for r in got if r.doc_id is not None and r.doc_id % 2]) > 0.98
    assert all(r.base_failed and not r.kept for r in got if r.n_words < 20)
    assert all(r.kept != r.base_failed for r in judge_quality(docs, labels.limit(0)).collect())
    assert judge_quality(docs.limit(0), labels).count() == 0
