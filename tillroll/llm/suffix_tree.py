"""Word n-grams of a probabilistic suffix tree, level by level, and scoring with it.

Strings of one length are numbered.  A longer string is the pair of its
beginning and its end, so every level needs one lookup of pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Level:
    """Frequent strings of one length: sorted ``keys`` (a word's hash, or a pair of numbers of the level below).

    ``stored`` is the log-ratio of a string's last word, given the words before
    it, to the root's probability; ``step`` is what a word that is not stored
    after the string gains over the string without its first word.
    """

    keys: np.ndarray
    counts: np.ndarray
    stored: np.ndarray
    step: np.ndarray


def find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Places of the wanted values in sorted keys, else -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.searchsorted(keys, wanted)
    np.minimum(at, len(keys) - 1, out=at)
    at[keys[at] != wanted] = -1
    return at


def longer(numbers: np.ndarray, size: int, ends: np.ndarray | None) -> np.ndarray:
    """Pair keys of the strings one word longer that start at each place, else -1."""
    pair = np.full(len(numbers), -1)
    good = (numbers[:-1] >= 0) & (numbers[1:] >= 0)
    if ends is not None:
        good &= ~ends[:-1]
    pair[:-1][good] = numbers[:-1][good] * size + numbers[1:][good]
    return pair


class SuffixTree:
    """Contexts of up to ``depth`` words; the root gives each word ``(count + 1) / (total + words + 1)``."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, total: int, different: int) -> None:
        order = np.argsort(words)
        zeros = np.zeros(len(words))
        self.levels = [Level(words[order], counts[order], zeros, zeros.copy())]
        self.contexts = 0
        self.root = np.log((counts[order] + 1) / (total + different + 1))

    def strings(self, words: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
        """For every level the number of the string that starts at each place, else -1."""
        found = [find(self.levels[0].keys, words)]
        for below, level in zip(self.levels, self.levels[1:], strict=False):
            found.append(find(level.keys, longer(found[-1], len(below.keys), ends if len(found) == 1 else None)))
        return found

    def add_level(self, keys: np.ndarray, counts: np.ndarray, least_gain: float, prior: float) -> None:
        """Decide on the contexts of the highest level, given the strings one word longer.

        A context is retained if its next words diverge from those of its parent
        (the context without the first word) by at least ``least_gain`` for each stored
        word, in units of log-likelihood of the training text.
        """
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order].astype(float)
        top, n = self.levels[-1], len(self.levels[-1].keys)
        context, end = keys // max(n, 1), keys % max(n, 1)
        last = end
        for level, below in zip(self.levels[:0:-1], self.levels[-2::-1], strict=True):
            last = level.keys[last] % len(below.keys)
        before = np.exp(top.stored[end] + self.root[last])
        seen = top.counts.astype(float)
        own = (counts + prior * before) / (seen[context] + prior)
        rest = 1 - np.bincount(context, own, n)
        rest_before = np.maximum(1 - np.bincount(context, before, n), 1e-12)
        rest = np.maximum(rest, prior * rest_before / (seen + prior))
        missing = np.maximum(seen - np.bincount(context, counts, n), 0)
        gain = np.bincount(context, counts * np.log(own / before), n) + missing * np.log(rest / rest_before)
        kept = gain >= least_gain * (np.bincount(context, minlength=n) + 1)
        top.step = np.where(kept, np.log(rest / rest_before), 0.0)
        stored = np.where(kept[context], np.log(own) - self.root[last], top.stored[end])
        self.levels.append(Level(keys, counts, stored, np.zeros(len(keys))))
        self.contexts += int(kept.sum())

    def gains(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log-ratio of each word's probability after its longest context to the root's."""
        found = self.strings(words, ends)
        gain = np.zeros(len(words))
        for length in range(1, len(self.levels)):
            context, string = found[length - 1][:-length], found[length][:-length]
            known = (context >= 0) & ~ends[length - 1 : -1]
            part = gain[length:]
            step = self.levels[length - 1].step[context]
            stored = self.levels[length].stored[string] if len(self.levels[length].keys) else np.zeros(len(string))
            gain[length:] = np.where(string >= 0, stored, np.where(known, part + step, part))
        return gain
