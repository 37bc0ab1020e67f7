"""Judge documents by their statistics: fixed floors first, then boosted trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.boosting import fit_trees
from tillroll.llm.tables import checkpointed, label_sample, table
from tillroll.llm.words import (
    ALPHANUMERIC, SPACED, byte_hashes, cover, mix, ngram_hashes, per_text_sum, pieces, span_hashes, split_words,
    window_starts,
)

REPEAT_WINDOW = 8
MAX_LABELS = 20_000
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30

# Insults whose share of a text is one of its statistics.
INSULTS = ("idiot", "idiots", "moron", "morons", "stupid", "loser", "losers", "scum", "trash", "pathetic",
           "worthless", "disgusting", "clown", "dumb", "imbecile", "jerk", "retard", "bastard", "bitch", "asshole")

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_digits", "n_lines",
          "n_stops", "n_different", "n_insults")
# Statistics the trees see, and whether more of it may only raise (1) or only lower (-1) the verdict.
FEATURES = {"log_words": 0, "word_length": 0, "symbols": -1, "dup_lines": -1, "repeat_words": -1, "capitals": 0,
            "digits": 0, "line_words": 0, "stops": 0, "different": 0, "insults": -1}

_CONTINUED = np.arange(256) & 0xC0 == 0x80
_SYMBOL, _CAPITAL, _DIGIT, _STOP = (np.isin(np.arange(256), [*chars]) for chars in (
    b"#*$%&|<>", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".!?"))


def _distinct(values: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """How many different values each text has."""
    _, first = np.unique(mix(values + mix(text.astype(np.uint64))), return_index=True)
    return np.bincount(text[first], minlength=texts)


def text_counts(column: pa.Array) -> np.ndarray:
    """The numbers named in ``COUNTS``, one column each, for every text; null counts as empty."""
    words = split_words(column, SPACED)
    data, text, texts = words.data, words.text_of, len(column)
    within = lambda table: per_text_sum(table[data], words.offsets)
    letters = np.concatenate(([0], np.cumsum(~_CONTINUED[data])))
    hashes = words.hashes()

    # Lines end at line breaks and with their text; those without a word do not count.
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[words.offsets] = True
    edge[1:] |= data == 0x0A
    ends = np.flatnonzero(edge)
    starts = np.concatenate(([0], ends[:-1]))
    worded = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[worded], ends[worded]
    of = np.searchsorted(words.offsets, starts, side="right") - 1
    ends = ends - (data[ends - 1] == 0x0A) if len(ends) else ends
    lines = np.bincount(of, minlength=texts)
    same_lines = lines - _distinct(span_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends), of, texts)

    windows = window_starts(words.first, REPEAT_WINDOW)
    repeated = np.zeros(len(hashes), dtype=bool)
    if len(windows):
        own = mix(ngram_hashes(hashes, REPEAT_WINDOW)[windows] + text[windows].astype(np.uint64))
        order = np.argsort(own)
        same = own[order][1:] == own[order][:-1]
        twice = np.zeros(len(own), dtype=bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        repeated = cover(len(hashes), windows[twice], REPEAT_WINDOW)

    plain = split_words(column, ALPHANUMERIC)
    insults = np.frombuffer("".join(INSULTS).encode(), np.uint8)
    at = np.cumsum([0, *map(len, INSULTS)])
    insulting = np.isin(plain.hashes(), byte_hashes(insults, at[:-1], at[1:]))
    return np.stack([
        words.counts, per_text_sum(letters[words.ends] - letters[words.starts], words.first), within(_SYMBOL), same_lines,
        per_text_sum(repeated, words.first), within(_CAPITAL), within(_DIGIT), lines, within(_STOP),
        _distinct(hashes, text, texts), per_text_sum(insulting, plain.first)], axis=1).astype(np.int64)


def features(counts: np.ndarray) -> np.ndarray:
    """The columns named in ``FEATURES``."""
    n, chars, symbols, dup, repeat, capitals, digits, lines, stops, different, insults = counts.T.astype(np.float64)
    some, letters = np.maximum(n, 1), np.maximum(chars, 1)
    return np.stack([np.log1p(n), chars / some, symbols / letters, dup / np.maximum(lines, 1), repeat / some, capitals / letters,
                     digits / letters, some / np.maximum(lines, 1), stops / some, different / some, insults / some], axis=1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            counted = text_counts(piece.column("text"))
            yield pa.RecordBatch.from_arrays([piece.column("id"), *map(pa.array, counted.T)], ["id", *COUNTS])


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics and verdict of every document.

    Gives the id, the statistics in ``COUNTS``, ``base_failed`` (fewer than 20
    words, or over 30 % of the words in 8-word runs that the text repeats),
    ``score`` (the trees' probability of a good document) and ``kept``.  The
    trees are fitted to at most ``MAX_LABELS`` labelled documents; without both good and
    bad ones only the floors decide.  Null and empty texts have no words and
    fail; repeated rows are kept apart.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counted = checkpointed(source.mapInArrow(_count, f"id {kind}, " + ", ".join(f"{c} bigint" for c in COUNTS)))
    known = counted.join(F.broadcast(label_sample(labels, MAX_LABELS)), "id").select(*COUNTS, "good").toPandas()
    good = known.good.to_numpy(dtype=np.float64)
    trees = None
    if 0 < good.sum() < len(good):
        trees = fit_trees(features(known[[*COUNTS]].to_numpy()), good, np.array([*FEATURES.values()]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.stack([batch.column(c).to_numpy() for c in COUNTS], axis=1)
            odds = trees.score(features(counts)) if trees and len(counts) else np.full(len(counts), np.inf)
            yield batch.append_column("score", pa.array(1 / (1 + np.exp(-odds))))

    judged = counted.mapInArrow(score, f"{counted.schema.simpleString()[7:-1].replace(':', ' ')}, score double")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return judged.select(F.col("id").alias(id_col), *COUNTS, failed.alias("base_failed"), "score",
                         (~failed & (F.col("score") >= 0.5)).alias("kept"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Length, symbols, repetition and the resulting verdict for every document."""
    judged = judge_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return judged.select("doc_id", *COUNTS[:5], "base_failed", "kept", "score")
