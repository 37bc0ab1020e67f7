"""Phrases whose words keep together, counted on a weighted de Bruijn graph of words.

Sentences fall into pieces at punctuation.  Only words that are frequent in
their language can stand in a phrase, so they are numbered first and the others
end a piece as punctuation does.  Four words in a row are an edge from their
first three to their last three; a piece that ends earlier gives an edge to its
end.  Edges are counted; how often three or two words stand together is what
flows out of them.  Where a node has one way in and one way out, and both carry
all of its flow, the edges join to one long passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import checkpointed, table
from tillroll.llm.words import PHRASE_ENDS, PHRASED_LOWER, pieces, split_words
from tillroll.operators.ranking import rank_rows

LONGEST = 4
LEAST_COUNT = 30
MOST_PER_LANGUAGE = 2000
UNKNOWN_LANGUAGE = "und"
# A phrase is dropped if a longer one holds at least so many hundredths of its places.
COVERED_PCT = 80
SCORE_SCALE = 2_000_000

CHUNK_BYTES = 32 << 20
ENDS_PHRASE = np.isin(np.arange(256), np.frombuffer(PHRASE_ENDS, np.uint8))


def _pack(values: np.ndarray) -> bytes:
    """Compressed 32-bit numbers, all first bytes before all second ones."""
    return pa.compress(np.ascontiguousarray(values.astype("<i4").view(np.uint8).reshape(-1, 4).T).tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes, size: int) -> np.ndarray:
    if not size:
        return np.zeros(0, np.int32)
    planes = np.frombuffer(pa.decompress(packed, size * 4, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, size).T).view("<i4").reshape(-1)


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for the texts of one language in a chunk: its different words with their counts, and all words by number.

    Words have numbers from 1; 0 stands between pieces.
    """
    made = 0
    for batch in batches:
        for chunk in pieces(batch, "text", CHUNK_BYTES):
            for lang in chunk.column("lang").unique().to_pylist():
                words = split_words(chunk.filter(pa.compute.equal(chunk.column("lang"), lang)).column("text"), PHRASED_LOWER)
                if not len(words.starts):
                    continue
                _, example, codes, counts = np.unique(words.hashes(), return_index=True, return_inverse=True, return_counts=True)
                ends = np.concatenate(([0], np.cumsum(ENDS_PHRASE[words.data])))[words.starts]
                breaks = np.flatnonzero((np.diff(ends) > 0) | (np.diff(words.text_of) > 0)) + 1
                codes = np.insert(codes.astype(np.int32) + 1, breaks, 0)
                offsets = np.concatenate(([0], np.cumsum(words.ends[example] - words.starts[example])))
                at = np.repeat(words.starts[example] - offsets[:-1], np.diff(offsets)) + np.arange(offsets[-1])
                texts = pa.LargeStringArray.from_buffers(len(example), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(words.folded[at]))
                made += 1
                number = (TaskContext.get().partitionId() << 32) + made
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.array([lang]), pa.array([len(codes)]), pa.array([_pack(codes)], pa.binary()),
                     pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts.cast(pa.string())),
                     pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), pa.array(counts))],
                    ["chunk", "lang", "size", "codes", "words", "counts"])


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different runs of two to four frequent words of each chunk; a run ends early only where its piece does."""
    for batch in batches:
        for row in batch.to_pylist():
            names = np.zeros(row["different"] + 1, np.int64)
            names[[k["code"] for k in row["known"]]] = [k["word"] for k in row["known"]]
            words = names[_unpack(row["codes"], row["size"])]
            words = np.concatenate((words, np.zeros(LONGEST - 1, np.int64)))
            runs = [words[: len(words) - LONGEST + 1]]
            for k in range(1, LONGEST):
                runs.append(np.where(runs[-1] > 0, words[k : len(words) - LONGEST + 1 + k], 0))
            first, second = runs[0] << 32 | runs[1], runs[2] << 32 | runs[3]
            long = runs[1] > 0
            first, second = first[long], second[long]
            order = np.lexsort((second, first))
            first, second = first[order], second[order]
            new = np.flatnonzero(np.concatenate(([True], (np.diff(first) != 0) | (np.diff(second) != 0)))) if len(first) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(first[new]), pa.array((second[new] >> 32).astype(np.int32)), pa.array(second[new].astype(np.int32)),
                 pa.array(np.diff(np.append(new, len(first))).astype(np.int32))], ["pair", "third", "fourth", "n"])


def _numbered_words(chunks: DataFrame, least_count: int) -> DataFrame:
    """Words that are frequent in their language, with a number from 1 (``word``), ``text`` and ``n``."""
    told = chunks.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("w"))
    counted = told.groupBy("lang", F.col("w.words").alias("text")).agg(F.sum("w.counts").alias("n")).where(F.col("n") >= least_count)
    return checkpointed(rank_rows(counted, [F.col("n").desc(), "lang", "text"], rank_col="word"))


def _phrase_counts(chunks: DataFrame, words: DataFrame, least_count: int) -> DataFrame:
    """Frequent phrases (``words``: their words' numbers) of one to four words with their counts ``n``."""
    seen = chunks.select("chunk", "lang", F.posexplode("words").alias("code", "text"))
    known = seen.join(words.select("lang", "text", "word"), ["lang", "text"]).groupBy("chunk").agg(
        F.collect_list(F.struct((F.col("code") + 1).alias("code"), "word")).alias("known"))
    encoded = chunks.select("chunk", "size", "codes", F.size("words").alias("different")).join(known, "chunk")
    edges = encoded.mapInArrow(_edges, "pair bigint, third int, fourth int, n int").repartition("pair", "third")
    # All counts start from the same rows, so that these are made and dealt out once.
    four = edges.groupBy("pair", "third", "fourth").agg(F.sum("n").alias("n"))
    three = four.groupBy("pair", "third").agg(F.sum("n").alias("n"))
    two = three.groupBy("pair").agg(F.sum("n").alias("n"))
    first, second = F.shiftright("pair", 32).cast("int"), F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int")
    every = four.select(F.array(first, second, "third", "fourth").alias("words"), "n")
    every = every.union(three.select(F.array(first, second, "third").alias("words"), "n"))
    every = every.union(two.select(F.array(first, second).alias("words"), "n"))
    every = every.where(F.col("n") >= least_count).union(words.select(F.array(F.col("word").cast("int")).alias("words"), "n"))
    # Few are left of many, and they are read often: one part each instead of one for each kind of count.
    return checkpointed(every.repartition("words")).where(~F.array_contains("words", 0))


def _passages(counts: DataFrame) -> DataFrame:
    """For each edge the words of the unbranched path on which it lies (``words``, ``passage``).

    A path is followed by doubling: each round, an edge that knows the edge some
    steps before it asks that one for its own.  Paths cannot be circles, as every
    text enters somewhere, and there a node's flow exceeds that of its edge.
    """
    edges = counts.where(F.size("words") == LONGEST)
    nodes = counts.where(F.size("words") == LONGEST - 1).select(F.col("words").alias("node"), F.col("n").alias("flow"))
    ins = edges.select(F.slice("words", 2, LONGEST - 1).alias("node"), F.col("words").alias("before"), F.col("n").alias("flow"))
    outs = edges.select(F.slice("words", 1, LONGEST - 1).alias("node"), "words", F.col("n").alias("flow"))
    links = nodes.join(ins, ["node", "flow"]).join(outs, ["node", "flow"]).select("words", "before")
    known = edges.select("words").join(links, "words", "left").select(
        "words", F.coalesce("before", "words").alias("head"), F.when(F.col("before").isNull(), 0).otherwise(1).alias("steps"))
    known, total = checkpointed(known), -1
    while (now := known.agg(F.sum("steps")).first()[0]) != total:
        total = now
        ahead = known.select(F.col("words").alias("head"), F.col("head").alias("further"), F.col("steps").alias("more"))
        known = checkpointed(known.join(ahead, "head").select("words", F.col("further").alias("head"), (F.col("steps") + F.col("more")).alias("steps")))
    last = F.transform(F.sort_array(F.collect_list(F.struct("steps", F.element_at("words", -1).alias("word")))), lambda s: s["word"])
    paths = known.groupBy("head").agg(last.alias("ends"))
    return known.join(paths, "head").select("words", F.concat(F.slice("head", 1, LONGEST - 1), "ends").alias("passage"))


def _spelled(phrases: DataFrame, words: DataFrame, column: str, name: str) -> DataFrame:
    """Each phrase's text, its words joined by spaces."""
    told = phrases.select("words", F.posexplode(column).alias("at", "word")).join(words.select("word", "text"), "word")
    inorder = F.transform(F.sort_array(F.collect_list(F.struct("at", "text"))), lambda s: s["text"])
    return told.groupBy("words").agg(F.array_join(inorder, " ").alias(name))


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least_count: int = LEAST_COUNT,
                 most: int = MOST_PER_LANGUAGE) -> DataFrame:
    """The phrases of two to four words that keep together best, ``most`` for each language.

    A phrase (A-Z lower-cased) needs ``least_count`` places.  It is cut where its
    parts keep together least: ``a`` is how often it occurs, ``l`` and ``r`` how
    often its first and second part do, and ``score`` is 2,000,000 a / (l + r),
    rounded down (the first such cut counts).  A phrase is dropped if it lies in
    a longer frequent one with at least 80 % of its places.  ``n`` is the number
    of words of the language, and ``passage`` the longest fixed wording around a
    phrase of four words (null for shorter phrases).

    Null texts are empty, a null language is ``und``, repeated rows count each time.
    """
    source = docs.select(F.coalesce(lang_col, F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text_col).alias("text"))
    chunks = checkpointed(source.mapInArrow(_encode, "chunk bigint, lang string, size bigint, codes binary, words array<string>, counts array<bigint>"))
    words = _numbered_words(chunks, least_count)
    counts = _phrase_counts(chunks, words, least_count)
    phrases = counts.where(F.size("words") > 1)

    size = F.size("words")
    cuts = phrases.select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("words", "a", "k", F.slice("words", F.lit(1), F.col("k")).alias("left"), F.slice("words", F.col("k") + 1, size - F.col("k")).alias("right"))
    cuts = cuts.join(counts.select(F.col("words").alias("left"), F.col("n").alias("l")), "left")
    cuts = cuts.join(counts.select(F.col("words").alias("right"), F.col("n").alias("r")), "right")
    score = F.expr(f"cast({SCORE_SCALE} * cast(a as decimal(20, 0)) div cast(l + r as decimal(20, 0)) as bigint)")
    best = cuts.groupBy("words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("words", "a", "cut.*")

    spans = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda length: F.transform(
        F.sequence(F.lit(1), size - length + 1), lambda at: F.slice("words", at, length))))
    inside = phrases.where(size > 2).select(F.explode(spans).alias("words"), "n").groupBy("words").agg(F.max("n").alias("longer"))
    kept = best.join(inside, "words", "left").where(F.coalesce(100 * F.col("longer") < COVERED_PCT * F.col("a"), F.lit(True)))

    passages = _passages(counts)
    kept = kept.join(_spelled(kept, words, "words", "phrase"), "words").withColumn("word", F.element_at("words", 1).cast("bigint"))
    kept = kept.join(words.select("word", "lang"), "word")
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    top = checkpointed(kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most))
    around = _spelled(passages.join(top, "words", "left_semi"), words, "passage", "passage")
    totals = chunks.select("lang", F.aggregate("counts", F.lit(0).cast("bigint"), lambda s, c: s + c).alias("n")).groupBy("lang").agg(F.sum("n").alias("n"))
    return top.join(totals, "lang").join(around, "words", "left").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score", "passage")


def ranked_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases that keep together best in each language of the documents."""
    return collocations(table(spark, folder, "documents"))
