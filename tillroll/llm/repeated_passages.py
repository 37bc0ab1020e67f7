"""Remove passages that occur more than once in a corpus, by a compacted De Bruijn graph.

Every run of ``window`` words is an edge of the graph.  Consecutive edges of
a text whose smallest inner word group is the same one form a path, which is
handled as one row.  A path that occurs again elsewhere is repeated as a
whole; where different paths share that word group the graph branches, and
only there the paths are opened into single edges and compared one by one.
Repeated paths and edges keep their source coordinates, which lead back to the
words to remove.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import checkpointed, join_counted, table
from tillroll.llm.words import (
    SPACED, cover, join_words, ngram_hashes, per_text_sum, pieces, span_hashes, split_words, window_starts,
)

WINDOW = 35
# Words of the inner group that a path's edges have in common.
GRAIN = 14

_PLACE = np.uint64((1 << 32) - 1)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :])


def _paths(window: int, grain: int):
    """For each text the paths of its edges: word group, hash of all words, first edge and edge count."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                words = split_words(piece.column("text"), SPACED)
                edges = window_starts(words.first, window)
                if not len(edges):
                    continue
                hashes = words.hashes()
                groups = ngram_hashes(hashes, grain)
                ranked = (groups & ~_PLACE) | np.arange(len(groups), dtype=np.uint64)
                group = (_sliding_min(ranked, window - grain + 1)[edges] & _PLACE).astype(np.int64)
                first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
                count = np.diff(np.append(first, len(edges)))
                start = edges[first]
                text = np.searchsorted(words.first, start, side="right") - 1
                columns = {
                    "grp": groups[group[first]].view(np.int64),
                    "path": span_hashes(hashes, start, start + count + window - 1).view(np.int64),
                    "row": piece.column("row").to_numpy()[text],
                    "at": (start - words.first[text]).astype(np.int32),
                    "n": count.astype(np.int32),
                }
                yield pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in columns.items()})

    return find


def _marks(column: pa.Array) -> tuple[np.ndarray, ...]:
    """The text number, first edge, edge count and verdicts of every path in a list column."""
    flat = column.flatten()
    text = np.repeat(np.arange(len(column)), np.diff(column.offsets.to_numpy()))
    return text, *(flat.field(k).to_numpy(zero_copy_only=False) for k in ("at", "n", "whole", "opened"))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compresses texts, which halves what the join with their marks moves and stores."""
    for batch in batches:
        for piece in pieces(batch, "text"):
            packed = [zlib.compress(t.as_buffer() if t.is_valid else b"", 1) for t in piece.column("text")]
            yield pa.RecordBatch.from_arrays([piece.column("id"), piece.column("row"), pa.array(packed, pa.binary())], ["id", "row", "packed"])


def _cut(window: int):
    """Removes a text's repeated paths; gives the edges of opened ones, and the text if any is undecided."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "packed"):
                texts = [zlib.decompress(t.as_buffer()) for t in piece.column("packed")]
                words = split_words(pa.array(texts, pa.binary()), SPACED)
                text, at, n, whole, opened = _marks(piece.column("marks"))
                whole, opened = whole.astype(bool), opened.astype(bool)
                start = words.first[text] + at
                removed = cover(len(words.starts), start[whole], n[whole] + window - 1)
                undecided = np.zeros(piece.num_rows, dtype=bool)
                undecided[text[~whole]] = True

                count = n[opened].astype(np.int64)
                owner = np.repeat(text[opened], count)
                edge = np.arange(len(owner)) + np.repeat(start[opened] - (np.cumsum(count) - count), count)
                hashes = span_hashes(words.hashes(), edge, edge + window) if len(edge) else np.zeros(0, np.uint64)
                edges = pa.StructArray.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array((edge - words.first[owner]).astype(np.int32))], ["edge", "at"])
                ends = pa.array(np.searchsorted(owner, np.arange(piece.num_rows + 1)).astype(np.int32))

                passed_on = pa.array(np.arange(piece.num_rows), mask=~undecided)
                yield pa.RecordBatch.from_pydict({
                    "id": piece.column("id"), "row": piece.column("row"), "marks": piece.column("marks"),
                    "n_words": pa.array(words.counts, pa.int64()),
                    "n_removed": pa.array(per_text_sum(removed, words.first), pa.int64()),
                    "kept": join_words(words, ~removed).cast(pa.string()),
                    "edges": pa.ListArray.from_arrays(ends, edges),
                    "packed": piece.column("packed").take(passed_on)})

    return cut


_MARKS = "array<struct<at:int,n:int,whole:boolean,opened:boolean>>"


def remove_repeated(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text",
                    result: Callable[[Column], Column] = lambda kept: kept) -> DataFrame:
    """Drop every word covered by ``window`` words that also start at another place of the corpus.

    Words are runs of anything but ASCII white space and are compared as they
    are.  The other place may be in the same text and may overlap.  Every
    occurrence is removed, the first one too; all texts are judged on the
    input.  Gives for each row the id, ``n_words``, ``n_removed`` and
    ``kept``: ``result`` of the kept words joined by single spaces (by default
    that text itself).

    Null and empty texts have no words and keep an empty text; texts shorter
    than ``window`` lose nothing; repeated rows repeat each other.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = texts.withColumn("row", F.xxhash64("id", "text"))
    paths = texts.select("row", "text").mapInArrow(_paths(window, min(GRAIN, window)), "grp bigint, path bigint, row bigint, at int, n int")

    # Most word groups occur once in the corpus and cannot be part of a repeated passage.
    common = checkpointed(paths.groupBy("grp").agg(F.count("*").alias("places")).where("places > 1"))
    paths = checkpointed(join_counted(paths, common, ["grp"], "places").drop("places"))
    # One row per different path; a word group with several of them is a branch of the graph.
    different = paths.groupBy("grp", "path").agg(F.count("*").alias("copies"), F.min("row").alias("sample"))
    branches = different.groupBy("grp").agg(F.count("*").alias("ways")).where("ways > 1")
    told = checkpointed(different.join(branches, "grp", "left"))
    verdicts = join_counted(paths, told, ["grp", "path"], "copies").select(
        "row", F.struct("at", "n", (F.col("copies") > 1).alias("whole"),
                        (F.col("ways").isNotNull() & (F.col("row") == F.col("sample"))).alias("opened")).alias("mark"))
    marks = verdicts.groupBy("row").agg(F.collect_list("mark").alias("marks"))

    columns = f"id {kind}, row bigint, marks {_MARKS}, n_words bigint, n_removed bigint, kept string, " \
              "edges array<struct<edge:bigint,at:int>>, packed binary"
    packed = texts.select("id", "row", "text").mapInArrow(_pack, f"id {kind}, row bigint, packed binary")
    marked = packed.join(marks, "row", "left").withColumn("marks", F.coalesce("marks", F.array().cast(_MARKS)))
    first = checkpointed(_finished(marked.select("id", "row", "packed", "marks").mapInArrow(_cut(window), columns), result))

    # Single edges of branching paths: repeated ones lead back to the texts that were left undecided.
    edges = first.select("row", F.col("packed").isNotNull().alias("open"), F.explode("edges").alias("e")).select("row", "open", "e.*")
    repeated = edges.groupBy("edge").agg(F.count("*").alias("places")).where("places > 1").drop("places")
    found = edges.where("open").join(repeated, "edge").groupBy("row").agg(F.collect_set(F.struct(
        "at", F.lit(1).alias("n"), F.lit(True).alias("whole"), F.lit(False).alias("opened"))).alias("found"))
    rest = first.where("packed is not null").join(found, "row", "left").select(
        "id", "row", "packed", F.concat(F.filter("marks", lambda m: m["whole"]), F.coalesce("found", F.array().cast(_MARKS)))
        .cast(_MARKS).alias("marks"))
    rest = _finished(rest.mapInArrow(_cut(window), columns), result)
    done = first.where("packed is null").unionByName(rest)
    return done.select(F.col("id").alias(id_col), "n_words", "n_removed", "kept")


def _finished(cut: DataFrame, result: Callable[[Column], Column]) -> DataFrame:
    return cut.withColumn("kept", result(F.col("kept")))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages of 35 words that occur again anywhere are gone.

    One row per document: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept_sha256``, the hex digest of the kept words joined by single spaces.
    """
    left = remove_repeated(table(spark, folder, "documents"), result=lambda kept: F.sha2(kept, 256))
    return left.withColumnRenamed("kept", "kept_sha256")
