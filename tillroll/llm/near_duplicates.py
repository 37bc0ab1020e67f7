"""Groups of near-identical documents by the bit distance of their fingerprints.

Equal fingerprints become one row first.  Two fingerprints that differ in few
bits agree on some blocks of bits, which brings them together; in such a
bucket a table of distances to reference fingerprints discards pairs whose
coordinates differ by more than the allowed distance, and the survivors are
compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.simhash import with_fingerprints
from tillroll.llm.tables import checkpointed, join_counted, table

SHINGLE_WORDS = 3
MAX_BITS = 3

# Reference fingerprints of the distance table: fixed, spread at random.
PIVOTS = np.random.default_rng(64).integers(0, 1 << 64, 16, dtype=np.uint64)
# Groups beyond this size are compared one by one, in blocks of as many rows.
BLOCK = 128
# Fingerprints are cut into this many blocks of bits, first few, then more while buckets stay large.
BLOCKS = (5, 8, 16)
# Buckets beyond this size are divided by longer agreeing bit patterns, before they are dealt to tasks.
# With 16 blocks and 3 bits, fingerprints of a bucket differ in 12 places only, so none is larger than 4096.
LARGE_BUCKET = 16384


def block_masks(blocks: int, max_bits: int) -> list[int]:
    """Masks of ``blocks - max_bits`` out of ``blocks`` bit blocks; near pairs agree on one of them."""
    edges = [64 * k // blocks for k in range(blocks + 1)]
    return [sum((1 << edges[k + 1]) - (1 << edges[k]) for k in kept)
            for kept in combinations(range(blocks), blocks - max_bits)]


def distance_table(prints: np.ndarray) -> np.ndarray:
    """Bit distances of each fingerprint to the reference fingerprints."""
    return np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int8)


def near_pairs(group: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one group within ``max_bits``; rows of a group lie together."""
    distances = distance_table(prints)
    left, right = [], []
    rows = np.arange(len(prints))
    for step in range(1, len(prints)):
        rows = rows[rows < len(prints) - step]
        rows = rows[group[rows] == group[rows + step]]
        if not len(rows):
            break
        alive = rows
        for pivot in range(0, len(PIVOTS), 4):
            columns = slice(pivot, pivot + 4)
            apart = np.abs(distances[alive, columns] - distances[alive + step, columns]).max(axis=1)
            alive = alive[apart <= max_bits]
        alive = alive[np.bitwise_count(prints[alive] ^ prints[alive + step]) <= max_bits]
        left.append(alive)
        right.append(alive + step)
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _merge(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest row that each row reaches, given that reached before and further pairs."""
    while len(left):
        apart = root[left] != root[right]
        left, right = left[apart], right[apart]
        low = np.minimum(root[left], root[right])
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        while (root != root[root]).any():
            root = root[root]
    return root


def _merge_large(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """The smallest row that each row of one group reaches over near pairs.

    Rows are sorted by their distance to the first reference fingerprint, so
    a block of rows meets only those whose distance is as near.
    """
    distances = distance_table(prints)
    order = np.argsort(distances[:, 0], kind="stable")
    prints, distances = prints[order], np.ascontiguousarray(distances[order].T)
    root = np.arange(len(prints))
    for start in range(0, len(prints), BLOCK):
        end = min(start + BLOCK, len(prints))
        last = np.searchsorted(distances[0], distances[0, end - 1] + max_bits, side="right")
        near = np.ones((end - start, last - start), dtype=bool)
        for row in distances:
            near &= np.abs(row[start:end, None] - row[None, start:last]) <= max_bits
        left, right = np.nonzero(near)
        left, right = left + start, right + start
        apart = root[left] != root[right]
        left, right = left[apart], right[apart]
        close = np.bitwise_count(prints[left] ^ prints[right]) <= max_bits
        root = _merge(root, left[close], right[close])
    smallest = np.full(len(prints), len(prints))
    np.minimum.at(smallest, root, order)
    reached = np.empty_like(root)
    reached[order] = smallest[root]
    return reached


def _links_of(group: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join every near pair's group members, one fewer than members at most."""
    _, first, sizes = np.unique(group, return_index=True, return_counts=True)
    small = np.flatnonzero(np.repeat(sizes <= BLOCK, sizes))
    left, right = near_pairs(group[small], prints[small], max_bits)
    root = _merge(np.arange(len(prints)), small[left], small[right])
    for start, size in zip(first[sizes > BLOCK], sizes[sizes > BLOCK], strict=True):
        root[start : start + size] = start + _merge_large(prints[start : start + size], max_bits)
    linked = np.flatnonzero(root != np.arange(len(prints)))
    return prints[linked], prints[root[linked]]


def _bucket_links(max_bits: int):
    """Reads rows sorted by bucket; a bucket that goes on in the next batch is kept back."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, dtype=np.int64)
        band, key, prints = none, none, none
        for batch in chain(batches, [None]):
            if batch is not None:
                new = [batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(3)]
                band, key, prints = (np.concatenate(x) for x in zip((band, key, prints), new, strict=True))
            if not len(band):
                continue
            change = np.concatenate(([True], (band[1:] != band[:-1]) | (key[1:] != key[:-1])))
            done = len(band) if batch is None else int(np.flatnonzero(change)[-1])
            if done:
                a, b = _links_of(np.cumsum(change[:done]), prints[:done].view(np.uint64), max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])
            band, key, prints = band[done:], key[done:], prints[done:]

    return link


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, name: str = "fingerprint") -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``max_bits`` of each other.

    Within a bucket of m fingerprints at most m - 1 links are given, which
    connect the same groups as all its near pairs would.
    """
    prints = prints.select(F.col(name).alias("p")).distinct()
    links = []
    for blocks in BLOCKS:
        masks = F.array(*(F.struct(F.lit(k).alias("band"), F.col("p").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)).alias("key"))
                          for k, m in enumerate(block_masks(max(blocks, max_bits + 2), max_bits))))
        buckets = prints.select(F.explode(masks).alias("at"), "p").select("at.band", "at.key", "p")
        sizes = checkpointed(buckets.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1"))
        large = sizes.where(F.col("n") > LARGE_BUCKET) if blocks != BLOCKS[-1] else sizes.limit(0)
        shared = join_counted(buckets, sizes, ["band", "key"], "n")
        whole = shared.where(F.col("n") <= LARGE_BUCKET) if large.head(1) else shared
        dealt = whole.select("band", "key", "p").repartition("band", "key").sortWithinPartitions("band", "key", "p")
        links.append(dealt.mapInArrow(_bucket_links(max_bits), "a bigint, b bigint"))
        if whole is shared:
            break
        prints = checkpointed(shared.where(F.col("n") > LARGE_BUCKET).select("p").distinct())
    return reduce(DataFrame.union, links)


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``fingerprint`` and ``component_id`` of every input row.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest id reachable over
    links.  Null, empty and blank texts have the fingerprint 0 and are linked
    like any other; null ids are never the smallest; repeated rows are kept.
    """
    prints = checkpointed(with_fingerprints(docs.select(id_col, text_col), shingle, text_col))
    smallest = prints.groupBy("fingerprint").agg(F.min(id_col).alias("lowest"))
    roots = connected_components(link_fingerprints(prints, max_bits))
    rooted = smallest.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "lowest", F.coalesce("root", "fingerprint").alias("root"))
    components = rooted.groupBy("root").agg(F.min("lowest").alias("component_id"))
    of_print = rooted.join(components, "root").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of every group of near-duplicates, whole and unchanged: the one with the smallest id.

    Among rows with that id any one stays; if all ids of a group are null,
    one of its rows stays.
    """
    row = F.xxhash64(*(F.col(f"`{c}`") for c in docs.columns))
    keyed = docs.select(F.struct(F.col(id_col).alias("id"), row.alias("row")).alias("key"), F.col(text_col).alias("text"))
    grouped = checkpointed(near_duplicate_groups(keyed, shingle, max_bits, "key", "text"))
    chosen = grouped.groupBy("component_id").agg(
        F.min(F.struct(F.col("key.id").isNull().alias("unnamed"), "key")).alias("first"))
    chosen = checkpointed(chosen.select(F.col("first.key.id").alias("kept_id"), F.col("first.key.row").alias("kept_row")))
    kept = docs.join(chosen, docs[id_col].eqNullSafe(chosen.kept_id) & (row == chosen.kept_row), "left_semi")
    repeated = grouped.groupBy("key").count().where("count > 1").select("key.*")
    repeated = repeated.join(chosen, repeated.id.eqNullSafe(chosen.kept_id) & (repeated.row == chosen.kept_row), "left_semi")
    return kept.dropDuplicates() if repeated.head(1) else kept


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint (16 hex digits) and the smallest ``doc_id`` of its near-duplicate group."""
    groups = near_duplicate_groups(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
