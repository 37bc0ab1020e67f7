"""Importance resampling: held-out accuracy, exact selection, odd rows."""

import numpy as np
import pytest

from tillroll.llm.importance import importance_sample
from tillroll.llm.tables import kth_largest


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts: good ones of common words, bad ones with signs or insults."""
    rng = np.random.default_rng(4)
    words = [f"w{i}" for i in range(300)]
    rows, labels = [], []
    for i in range(1200):
        own = rng.choice(words, rng.integers(15, 120))
        bad = i % 4 == 0
        if bad and i % 8:
            own = [w + "***" for w in own]
        elif bad:
            own[:: 10] = "dolt"
        rows.append((i, " ".join(own), i, 0.5))
        if i % 3 == 0:
            labels.append((i, int(not (bad and i % 8)), int(bad and i % 8 == 0)))
    rows += [(None, None, 0, 0.1), (5000, "", 0, 0.1), (5, rows[5][1], 5, 0.5), (5001, "w1", 1, 0.1)]
    labels += [(3, 0, 0), (3, 1, 0), (None, 0, 0), (9, None, 1)]
    return (spark.createDataFrame(rows, "doc_id int, text string, n_grams int, importance double"),
            spark.createDataFrame(labels, "doc_id int, quality int, toxic int"), rows)


def test_unlabelled_documents_are_told_apart(corpus):
    docs, labels, rows = corpus
    model = importance_sample(docs, labels)
    report = model.report().collect()
    assert len(report) == len(rows)
    kept = {r.doc_id: r.kept for r in report}
    held_out = [i for i in range(1200) if i % 3]
    assert np.mean([kept[i] == bool(i % 4) for i in held_out]) > 0.97
    assert kept[None] and kept[5000]
    chosen = model.keep(docs)
    assert chosen.schema == docs.schema
    assert sorted(map(str, (r.doc_id for r in chosen.collect()))) == sorted(str(r.doc_id) for r in report if r.kept)


def test_rare_insults_are_told_from_few_labels(spark):
    """Made-up texts of common words; one in eight has a few insults, and 300 of 900 are labelled."""
    rng = np.random.default_rng(8)
    words, insults = [f"w{i}" for i in range(300)], "dolt oaf twit clod dunce lout boor cad".split()
    rows = []
    for i in range(900):
        own = rng.choice(words, rng.integers(30, 200)).tolist()
        if i % 8 == 0:
            own[::40] = rng.choice(insults, len(own[::40])).tolist()
        rows.append((i, " ".join(own)))
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 8 == 0)) for i in range(0, 900, 3)], "doc_id int, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in importance_sample(docs, labels).report().collect()}
    held_out = [i for i in range(900) if i % 3]
    assert np.mean([kept[i] for i in held_out if i % 8 == 0]) < 0.1
    assert np.mean([kept[i] for i in held_out if i % 8]) > 0.95


def test_without_labels_or_rows(corpus):
    docs, labels, rows = corpus
    assert importance_sample(docs, labels.limit(0)).report().where("kept").count() == len(rows)
    assert importance_sample(docs.limit(0), labels).report().count() == 0


def test_kth_largest_is_exact(spark):
    values = [*np.random.default_rng(1).normal(size=3000).tolist(), *[0.25] * 500, 1e9, -1e9]
    frame = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 2, 700, 1500, len(values)):
        assert kth_largest(frame, "v", k) == sorted(values, reverse=True)[k - 1]


def test_word_order_tells_texts_apart(spark):
    """Made-up texts of the same words; the bad ones have two of them the other way round."""
    rng = np.random.default_rng(6)
    words, rows = [f"w{i}" for i in range(200)], []
    for i in range(1500):
        own = rng.choice(words, rng.integers(20, 60)).tolist()
        rows.append((i, " ".join([*own, *(("left", "right") if i % 3 else ("right", "left")), *own[:5]])))
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(0, 1500, 2)], "doc_id int, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in importance_sample(docs, labels).report().collect()}
    assert np.mean([kept[i] == (i % 3 > 0) for i in range(1, 1500, 2)]) > 0.95


def test_chance_decides_near_the_cut(spark):
    """Made-up texts whose share of bad words changes smoothly: seeds agree but for the documents in the middle."""
    rng = np.random.default_rng(7)
    good, bad = [f"g{i}" for i in range(50)], [f"b{i}" for i in range(50)]
    rows = [(i, " ".join(rng.choice(bad if x < i / 2000 else good) for x in rng.random(400))) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    labels = spark.createDataFrame([(i, int(i < 1000), 0) for i in range(0, 2000, 4)], "doc_id int, quality int, toxic int")
    first, second = ({r.doc_id for r in importance_sample(docs, labels, seed=s).report().where("kept").collect()} for s in (1, 2))
    assert first != second
    assert abs(len(first) - len(second)) < 20
    assert len(first ^ second) < 0.1 * len(first)


def test_reports_after_keeping_rows_with_clashing_columns(corpus):
    docs, labels, rows = corpus
    model = importance_sample(docs.select("doc_id", "text"), labels)
    assert model.keep(docs).columns == docs.columns
    assert model.report().count() == len(rows)
