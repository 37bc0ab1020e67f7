"""Fingerprints against the hash library, components against all pairs."""

import re
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from tillroll.llm import near_duplicates
from tillroll.llm.components import connected_components
from tillroll.llm.near_duplicates import drop_near_duplicates, link_fingerprints, near_duplicate_groups
from tillroll.llm.simhash import fingerprints


def by_hand(text, n=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def roots(nodes, pairs):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


TEXTS = [None, "", " \n", "One", "one two", "a b\tc  d\n", "É É É É", "x\0y z\x1c w", "word " * 700, "A" * 300 + " b c", "a b c d"]


def test_fingerprints_match_the_definition():
    got = fingerprints(pa.array(TEXTS, pa.string()), 3)
    assert [int(x) for x in got] == [by_hand(t) for t in TEXTS]
    assert len(fingerprints(pa.array([], pa.string()), 3)) == 0


def test_links_connect_all_near_pairs(spark, monkeypatch):
    rng = np.random.default_rng(3)
    seeds = rng.integers(0, 1 << 63, 40)
    prints = {int(s) for s in seeds}
    for s in [*seeds] + [int(seeds[0])] * 200:
        for _ in range(3):
            s = int(s)
            for bit in rng.integers(0, 63, rng.integers(1, 4)):
                s ^= 1 << int(bit)
            prints.add(s)
    ordered = sorted(prints)
    near = [(a, b) for i, a in enumerate(ordered) for b in ordered[:i] if (a ^ b).bit_count() <= 3]
    rows = spark.createDataFrame([(p,) for p in ordered], "fingerprint bigint")
    for large, block in ((16384, 128), (16384, 5), (4, 5)):
        monkeypatch.setattr(near_duplicates, "LARGE_BUCKET", large)
        monkeypatch.setattr(near_duplicates, "BLOCK", block)
        links = [(r.a, r.b) for r in link_fingerprints(rows).collect()]
        assert all((a in prints) and (b in prints) for a, b in links)
        assert roots(ordered, links) == roots(ordered, near)


def test_a_hundred_thousand_near_fingerprints_are_one_group(spark):
    bits = [1 << k for k in range(63)]
    near = [0, *bits, *(a | b | c for a, b, c in combinations(bits, 3)), *(a | b | c | d for a, b, c, d in combinations(bits[:40], 4))]
    prints = spark.createDataFrame(pd.DataFrame({"fingerprint": near[:100_000]}))
    roots = connected_components(link_fingerprints(prints))
    assert roots.groupBy("root").count().collect() == [(0, 100_000)]


def test_components_of_chains_stars_and_odd_links(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "x bigint, y bigint")).collect()}
    assert got == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 140)}, 200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "x bigint, y bigint")).count() == 0


def test_groups_and_kept_documents(spark):
    long = " ".join(f"w{i}" for i in range(400))
    texts = [*TEXTS, long, long + " end", long, long]
    rows = [(i if i != 3 else None, t, i % 2) for i, t in enumerate(texts)] + [(14, long, 0), (50, "alone here now", 1), (50, "alone here now", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint int")
    prints = [by_hand(t) for _, t, _ in rows]
    numbers = range(len(rows))
    root = roots(numbers, [(i, j) for i in numbers for j in numbers if (prints[i] ^ prints[j]).bit_count() <= 3])
    smallest = {k: min((rows[i][0] for i in numbers if root[i] == k and rows[i][0] is not None), default=None) for k in root.values()}
    want = sorted((str(rows[i][0]), prints[i], str(smallest[root[i]])) for i in numbers)
    got = near_duplicate_groups(docs).collect()
    assert sorted((str(r.doc_id), r.fingerprint % (1 << 64), str(r.component_id)) for r in got) == want
    kept = drop_near_duplicates(docs)
    assert kept.schema == docs.schema
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(map(str, smallest.values()))
    assert drop_near_duplicates(docs.limit(0)).count() == 0
