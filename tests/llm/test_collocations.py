"""Phrases against counts by hand over every language, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tillroll.llm import collocations
from tillroll.llm.collocations import collocations as mined


def by_hand(rows, least, most):
    totals, counts = Counter(), defaultdict(Counter)
    for lang, text in rows:
        lang = "und" if lang is None else lang
        low = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                for at in range(len(words) - size + 1):
                    counts[lang][tuple(words[at : at + size])] += 1
    out = []
    for lang, seen in counts.items():
        frequent = {p: n for p, n in seen.items() if len(p) > 1 and n >= least}
        longer = Counter()
        for p, n in frequent.items():
            for size in range(2, len(p)):
                for at in range(len(p) - size + 1):
                    longer[p[at : at + size]] = max(longer[p[at : at + size]], n)
        found = []
        for p, a in frequent.items():
            if 100 * longer[p] >= 80 * a:
                continue
            score, _, left, right = min((2_000_000 * a // (seen[p[:k]] + seen[p[k:]]), k, seen[p[:k]], seen[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with fixed phrases, repeats, odd spaces and every kind of phrase end."""
    rng = random.Random(4)
    parts = ["in the long run of things to come", "new york city", "New York", "na na na na na", "é à la carte", "well", "the", "of", "city hall", "\x00 \xa0x"]
    signs = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r", "!", " ? ", ";"]
    out = [("en", None), (None, ""), (None, " . ")]
    for k in range(900):
        text = "".join(rng.choice(parts) + rng.choice(signs) for _ in range(rng.randint(1, 30)))
        out.append((rng.choice(["en", "en", "en", "de", None, "und"]), text))
    return out


@pytest.mark.parametrize(("least", "most"), [(30, 2000), (5, 7)])
def test_phrases_match_counts_by_hand(spark, rows, monkeypatch, least, most):
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 50_000)
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, word int").repartition(3)
    got = mined(docs, least_count=least, most=most)
    assert sorted(tuple(r)[:8] for r in got.collect()) == by_hand(rows, least, most)


def test_passages_join_unbranched_edges(spark):
    text = "once upon a time there was a king. "
    docs = spark.createDataFrame([("en", text * 40), ("en", "there was a queen. " * 5)], "lang string, text string")
    got = {r.phrase: r.passage for r in mined(docs).collect()}
    assert got["once upon a time"] == "once upon a time there was a"
    assert got["there was a king"] == "there was a king"


def test_empty_table(spark):
    assert mined(spark.createDataFrame([], "lang string, text string")).count() == 0
