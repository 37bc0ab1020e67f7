"""The language model: counts by hand, probabilities that sum to one, better held-out scores."""

import math
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import language_model
from tillroll.llm.suffix_tree import SuffixTree, longer


def tokens(text):
    low = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", low) + [None]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts in which a word often decides the next one or two."""
    rng = np.random.default_rng(8)
    out = [None, "", " \n", "One ONE one", "É é"]
    for _ in range(600):
        words = []
        while len(words) < 40:
            words += [["new", "york", "city"], ["san", "jose"], ["york", "ham"], [f"w{rng.integers(50)}"]][rng.integers(4)]
        out.append(" ".join(words))
    return out


def test_base_score_and_gain_on_held_out_texts(spark, texts):
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "doc_id int, text string, score double")
    got = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") % 4 == 1).collect()}
    counts = Counter(t for i, text in enumerate(texts) if i % 4 != 1 for t in tokens(text))
    total, different = sum(counts.values()), len(counts)
    for i, text in enumerate(texts):
        own = tokens(text)
        assert (got[i].held_out, got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (
            i % 4 == 1, len(own), sum(t in counts for t in own), total)
        assert math.isclose(got[i].base_score, sum(math.log10((counts[t] + 1) / (total + different + 1)) for t in own), abs_tol=1e-6)
    held = [r for r in got.values() if r.held_out and r.n_tokens > 5]
    assert sum(r.score for r in held) > 0.85 * sum(r.base_score for r in held)
    assert language_model.score_texts(docs.limit(0), F.lit(False)).count() == 0


def test_probabilities_after_any_history_sum_to_one():
    rng = np.random.default_rng(3)
    size, end = 9, 8
    train = []
    for _ in range(3000):
        word = int(rng.integers(8))
        train += [word, (word * 3 + 1) % 8, int(rng.integers(8))] + [end] * int(rng.random() < 0.2)
    train = np.array([*train, end], dtype=np.uint64)
    counts = np.bincount(train.astype(int), minlength=size)
    frequent = np.array([0, 1, 2, 3, 4, 5, end], dtype=np.uint64)
    tree = SuffixTree(frequent, counts[frequent.astype(int)], len(train), size)
    for _ in range(3):
        found = tree.strings(train, train == end)
        pairs = longer(found[-1], len(tree.levels[-1].keys), train == end if len(found) == 1 else None)
        keys, n = np.unique(pairs[pairs >= 0], return_counts=True)
        tree.add_level(keys[n >= 20], n[n >= 20], 3.0, 2.0)
    assert tree.contexts > 5
    root = (counts + 1) / (len(train) + size + 1)
    unknown = 1 / (len(train) + size + 1)
    for history in ([], [3], [1, 4], [4, 1, 4], [7, 2], [0, 1, 4, 5], [end], [2, end]):
        total = 0.0
        for word in [*range(size), 99]:
            line = np.array([*history, word], dtype=np.uint64)
            total += (root[word] if word < size else unknown) * math.exp(tree.gains(line, line == end)[-1])
        assert math.isclose(total, 1.0, abs_tol=1e-9), history


def test_tables_score_like_one_tree_in_memory(spark, texts, monkeypatch):
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 20_000)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") % 4 == 1).collect()}
    own = [tokens(t) for t in texts]
    number = {w: k for k, w in enumerate(dict.fromkeys(w for text in own for w in text))}
    lines = [np.array([number[w] for w in text], dtype=np.uint64) for text in own]
    train = np.concatenate([line for i, line in enumerate(lines) if i % 4 != 1])
    keys, n = np.unique(train, return_counts=True)
    tree = SuffixTree(keys[n >= 8], n[n >= 8], len(train), len(keys))
    for _ in range(3):
        found = tree.strings(train, train == number[None])
        pairs = longer(found[-1], len(tree.levels[-1].keys), train == number[None] if len(found) == 1 else None)
        pairs, n = np.unique(pairs[pairs >= 0], return_counts=True)
        tree.add_level(pairs[n >= 8], n[n >= 8], 3.0, 2.0)
    assert tree.contexts > 5
    for i, line in enumerate(lines):
        gain = tree.gains(line, line == number[None]).sum() / math.log(10)
        assert math.isclose(got[i].score - got[i].base_score, gain, abs_tol=1e-6), i


def test_rare_contexts_are_kept_in_a_large_corpus(spark):
    texts = [("filler " * 1000)] * 1500 + ["seldom seen"] * 10 + ["seldom seen"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    scored = language_model.score_texts(docs, F.col("doc_id") == len(texts) - 1).where("held_out").first()
    assert scored.score > scored.base_score + 5


def test_shuffled_files_do_not_outlive_their_step(spark, texts):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        return set(re.findall(r"shuffle_\d+", disk.getAllBlocks().mkString(" ")))

    before = shuffled()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    scored = language_model.score_texts(docs, F.col("doc_id") % 4 == 1)
    ends = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < ends:
        time.sleep(0.2)
    assert not shuffled() - before
    assert scored.count() == len(texts)
