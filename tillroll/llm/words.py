"""Vectorised words of Arrow text columns: positions, 64-bit hashes and n-gram hashes.

Everything works on the UTF-8 bytes of whole texts, a bounded piece of a
record batch at a time, so a task's memory follows one piece (or the longest
single text), not its partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_KEEP = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


GAP = 0x20


def _byte_table(is_word, lower: bool) -> np.ndarray:
    """For each byte a space if it separates words, else the byte itself (A-Z lower-cased on request)."""
    table = np.array([b if is_word(b) else GAP for b in range(256)], dtype=np.uint8)
    for b in range(0x41, 0x5B):
        table[b] = b + 0x20 if lower else table[b]
    return table


# Letters, digits and everything beyond ASCII, case folded for A-Z.
ALPHANUMERIC = _byte_table(lambda b: chr(b).isalnum() or b >= 0x80, lower=True)
# Everything but ASCII white space, with and without folding A-Z.
SPACED = _byte_table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D, lower=False)
SPACED_LOWER = _byte_table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D, lower=True)
# As before, but words also end at punctuation that ends a phrase; line ends do so too.
PHRASE_ENDS = b".,;:!?\n\v\f\r"
PHRASED_LOWER = _byte_table(lambda b: b not in b" \t" + PHRASE_ENDS, lower=True)

# 1 for the bytes of alphanumeric words, 0 for signs and white space.
WORD_KIND = (ALPHANUMERIC != GAP).astype(np.uint8)


class _Powers:
    """Powers of an odd step modulo 2**64 and their inverses, grown to the longest piece seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            for name, step in (("up", _STEP), ("down", _STEP_INVERSE)):
                factors = np.full(size, step, dtype=np.uint64)
                factors[0] = 1
                setattr(self, name, np.multiply.accumulate(factors))
        return self.up, self.down


_powers = _Powers()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each span, independent of where the span lies."""
    up, down = _powers.to(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def eight_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one little-endian number (zeros follow the end)."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``data[start:end]`` for each span."""
    eight, length = eight_at(data), ends - starts
    h = mix((eight[starts] & _KEEP[np.minimum(length, 8)]) + length.astype(np.uint64) * _STEP)
    left, done = np.flatnonzero(length > 8), 8
    while len(left):
        part = eight[starts[left] + done] & _KEEP[np.minimum(length[left] - done, 8)]
        h[left] = mix(h[left] * _STEP + part)
        done += 8
        left = left[length[left] > done]
    return h


@dataclass
class Words:
    """Words of consecutive texts.

    ``data`` holds the texts' bytes end to end, text ``i`` at
    ``offsets[i]:offsets[i+1]``; its words are numbers ``first[i]`` to
    ``first[i+1]``; ``starts`` and ``ends`` are byte positions in ``data``.
    """

    data: np.ndarray
    folded: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's (folded) bytes, taken eight at a time."""
        return byte_hashes(self.folded, self.starts, self.ends)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column end to end and the offsets of its texts; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, at, body = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(at, dtype=kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(body, dtype=np.uint8)[offsets[0] : offsets[-1]] if body else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def split_words(column: pa.Array, table: np.ndarray, kinds: np.ndarray | None = None) -> Words:
    """Words of each text: maximal runs of bytes that ``table`` does not map to a space.

    With ``kinds``, a number for each byte, a word also ends where the kind changes.
    """
    data, offsets = text_bytes(column)
    folded = table[data]
    inside = folded != GAP
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    if kinds is not None:
        kind = kinds[data]
        edge[1:-1] |= kind[1:] != kind[:-1]
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(data, folded, offsets, starts, ends, np.searchsorted(starts, offsets))


def pieces(batch: pa.RecordBatch, text_col: str, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in row ranges of at most ``most`` text bytes each (a longer text stands alone)."""
    if not batch.num_rows:
        return
    _, offsets = text_bytes(batch.column(text_col))
    at = 0
    while at < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1
        end = min(max(end, at + 1), batch.num_rows)
        yield batch.slice(at, end - at)
        at = end


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive values; shorter inputs give none."""
    if len(hashes) < n:
        return np.zeros(0, dtype=np.uint64)
    at = np.arange(len(hashes) - n + 1)
    return span_hashes(hashes, at, at + n)


def window_starts(first: np.ndarray, n: int) -> np.ndarray:
    """Numbers of the words at which ``n`` words of one text begin."""
    counts = np.diff(first)
    inside = np.maximum(counts - n + 1, 0)
    skip = np.repeat(first[:-1] - np.concatenate(([0], np.cumsum(inside)[:-1])), inside)
    return np.arange(int(inside.sum())) + skip


def cover(n: int, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """Which of ``n`` positions lie in any of the runs of ``length`` from ``starts``."""
    steps = np.bincount(starts, minlength=n + 1) - np.bincount(starts + length, minlength=n + 1)
    return np.cumsum(steps[:n]) > 0


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], mask.astype(np.int8), [0]))))
    return edges[::2], edges[1::2]


def per_text_sum(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the words' values for each text."""
    sums = np.zeros(len(values) + 1, dtype=np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]


def join_words(words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's kept words, unchanged and joined by single spaces."""
    chosen = np.flatnonzero(keep)
    first = np.searchsorted(chosen, words.first)
    size = words.ends[chosen] - words.starts[chosen] + 1
    last = first[1:][np.diff(first) > 0] - 1
    size[last] -= 1
    begin = np.cumsum(size) - size
    at = np.repeat(words.starts[chosen] - begin, size) + np.arange(int(size.sum()))
    joined = words.data[np.minimum(at, max(len(words.data) - 1, 0))]
    spaced = np.ones(len(chosen), dtype=bool)
    spaced[last] = False
    joined[(begin + size - 1)[spaced]] = GAP
    offsets = np.concatenate((begin, [len(joined)]))[first]
    return pa.LargeStringArray.from_buffers(len(first) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(joined))
