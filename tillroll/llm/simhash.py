"""SimHash fingerprints of word shingles, hashed with XXH64 in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.words import SPACED_LOWER, eight_at, pieces, split_words

SEED = 42

# The five primes of the XXH64 definition.
_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261))

# Each bit of a byte as a byte of its own.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view("<u8").reshape(-1)


def _turn(x: np.ndarray, by: int) -> np.ndarray:
    return (x << np.uint64(by)) | (x >> np.uint64(64 - by))


def _round(total: np.ndarray, lane: np.ndarray) -> np.ndarray:
    return _turn(total + lane * _P2, 31) * _P1


def _same_length(eight: np.ndarray, at: np.ndarray, length: int, seed: int) -> np.ndarray:
    """XXH64 of ``length`` bytes from each position."""
    with np.errstate(over="ignore"):
        start, done = np.uint64(seed), 0
        if length >= 32:
            lanes = [np.full(len(at), v) for v in (start + _P1 + _P2, start + _P2, start, start - _P1)]
            while length - done >= 32:
                lanes = [_round(v, eight[at + done + 8 * k]) for k, v in enumerate(lanes)]
                done += 32
            h = sum(_turn(v, r) for v, r in zip(lanes, (1, 7, 12, 18), strict=True))
            for v in lanes:
                h = (h ^ _round(np.zeros_like(v), v)) * _P1 + _P4
        else:
            h = np.full(len(at), start + _P5)
        h += np.uint64(length)
        while length - done >= 8:
            h = _turn(h ^ _round(np.zeros_like(h), eight[at + done]), 27) * _P1 + _P4
            done += 8
        if length - done >= 4:
            h = _turn(h ^ ((eight[at + done] & np.uint64(0xFFFFFFFF)) * _P1), 23) * _P2 + _P3
            done += 4
        while done < length:
            h = _turn(h ^ ((eight[at + done] & np.uint64(0xFF)) * _P5), 11) * _P1
            done += 1
        h = (h ^ (h >> np.uint64(33))) * _P2
        h = (h ^ (h >> np.uint64(29))) * _P3
        return h ^ (h >> np.uint64(32))


def xxh64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = SEED) -> np.ndarray:
    """XXH64 of ``data[start:end]`` for each span; spans of one length are hashed together."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    length = ends - starts
    order = np.argsort(length, kind="stable")
    sizes, begins = np.unique(length[order], return_index=True)
    eight, out = eight_at(data), np.empty(len(starts), dtype=np.uint64)
    for size, rows in zip(sizes, np.split(order, begins[1:]), strict=True):
        out[rows] = _same_length(eight, starts[rows], int(size), seed)
    return out


def fingerprints(column: pa.Array, shingle: int) -> np.ndarray:
    """The 64-bit SimHash of each text: a bit is set if over half the shingles' hashes set it.

    Shingles are ``shingle`` words joined by single spaces, repeats included;
    fewer words make one shingle, none the fingerprint 0.
    """
    words = split_words(column, SPACED_LOWER)
    size = words.ends - words.starts
    ends = np.cumsum(size + 1) - 1
    starts = ends - size
    joined = np.full(int((size + 1).sum()), 0x20, dtype=np.uint8)
    inside = np.ones(len(joined), dtype=bool)
    inside[ends] = False
    joined[inside] = words.folded[np.repeat(words.starts - starts, size + 1)[inside] + np.flatnonzero(inside)]
    counts = words.counts
    n = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    first = np.cumsum(n) - n
    begin = np.arange(int(n.sum())) + np.repeat(words.first[:-1] - first, n)
    end = np.minimum(begin + shingle, np.repeat(words.first[1:], n)) - 1
    hashes = xxh64(joined, starts[begin], ends[end])
    result = np.zeros(len(counts), dtype=np.uint64)
    some = np.flatnonzero(n)
    if len(some):
        over = 2 * _bit_counts(hashes, n[some]) > n[some, None]
        result[some] = np.packbits(over, axis=1, bitorder="little").view("<u8").reshape(-1)
    return result


def _bit_counts(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many hashes set each bit, for consecutive groups of ``sizes`` (each over 0).

    A byte's bits are spread over the eight bytes of a number, so one addition
    counts eight bits; no more than 255 hashes are added before unpacking.
    """
    parts = -(-sizes // 255)
    first_part = np.cumsum(parts) - parts
    begin = np.repeat(np.cumsum(sizes) - sizes, parts) + 255 * (np.arange(int(parts.sum())) - np.repeat(first_part, parts))
    octets = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    sums = np.stack([np.add.reduceat(_SPREAD[octets[:, k]], begin) for k in range(8)], axis=1)
    return np.add.reduceat(sums.astype("<u8").view(np.uint8).reshape(-1, 64), first_part, axis=0, dtype=np.int32)


def with_fingerprints(docs: DataFrame, shingle: int, text_col: str = "text", name: str = "fingerprint") -> DataFrame:
    """The documents' other columns with ``name``, the fingerprint as a signed 64-bit number."""
    kept = [f for f in docs.schema.fields if f.name != text_col]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), f"`{name}` bigint"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, text_col):
                prints = pa.array(fingerprints(piece.column(text_col), shingle).view(np.int64))
                columns = [piece.column(f.name) for f in kept]
                yield pa.RecordBatch.from_arrays([*columns, prints], [*(f.name for f in kept), name])

    return docs.mapInArrow(add, schema)
