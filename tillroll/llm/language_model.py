"""Score texts with a probabilistic suffix tree over words, learned from part of them.

The tree lies in Spark tables, so it grows with the training texts.  Texts are
encoded in chunks.  Each chunk sends its different strings, by ranges of their
hashes, to where all chunks' counts meet, and gets back those that are frequent.
One chunk for each frequent string tells of which shorter ones it consists; from
these rows the tree decides which contexts to retain.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.suffix_tree import find
from tillroll.llm.tables import checkpointed, configured, stored_by, table
from tillroll.llm.words import SPACED_LOWER, mix, per_text_sum, pieces, split_words

DEPTH = 3
# Strings with fewer occurrences in training texts are not stored.
LEAST_COUNT = 8
LEAST_GAIN = 3.0
PRIOR = 2.0
CHUNK_BYTES = 6 << 20
# Chunks lie in parts of about so many bytes of text, each read by one task.
PART_BYTES = 32 << 20
# Tokens whose strings of one length are counted together.
RANGE_TOKENS = 4 << 20
# Slices of such a range, sorted one after the other.
SLICES = 16
# Shares of the chunks that are scored one after the other.
TURNS = 3

END = mix(np.array([0xE0D], dtype=np.uint64))[0]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _pack(values: np.ndarray) -> bytes:
    """Compressed bytes, all first ones before all second ones, as sorted values share them."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T if len(values) else values
    return pa.compress(np.ascontiguousarray(planes).tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes, kind: type, size: int) -> np.ndarray:
    if not size:
        return np.zeros(0, kind)
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(packed, size * width, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind).reshape(-1)


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per chunk of texts: its different words, and all tokens as their numbers."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for chunk in pieces(batch, "text", CHUNK_BYTES):
            number += 1
            parts, sizes = [], []
            for piece in pieces(chunk, "text"):
                words = split_words(piece.column("text"), SPACED_LOWER)
                parts.append(np.insert(words.hashes(), words.first[1:], END))
                sizes.append(words.counts + 1)
            sizes = np.concatenate(sizes)
            words, codes, counts = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
            # Small numbers for common words: these compress well.
            order = np.argsort(-counts)
            place = np.empty(len(words), np.int32)
            place[order] = np.arange(len(words), dtype=np.int32)
            words, codes = words[order], place[codes]
            row = {"chunk": number, "ids": chunk.column("id").to_pylist(),
                   "held_out": chunk.column("held_out").to_pylist(), "sizes": sizes.tolist(), "tokens": len(codes),
                   "different": len(words), "words": _pack(words), "codes": _pack(codes)}
            kinds = [pa.int64(), pa.list_(chunk.column("id").type), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.int64(), pa.int64(),
                     pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds, strict=True)], [*row])


class _Chunk:
    """A chunk's tokens, and what it was told about its strings."""

    def __init__(self, row: dict) -> None:
        self.sizes, self.told = np.array(row["sizes"]), sorted([*(row.get("known") or ()), *(row.get("told") or ())], key=lambda t: t["range"])
        self.words = _unpack(row["words"], np.uint64, row["different"])
        codes = _unpack(row["codes"], np.int32, row["tokens"])
        self.tokens = self.words[codes]
        self.trained = np.repeat(~np.array(row["held_out"], dtype=bool), self.sizes)
        known, counts = self.answers(1, "counts", np.int64)
        at = find(known, self.words)
        self.counts = np.where(at >= 0, np.append(counts, 0)[at], 0)[codes]

    def answers(self, length: int, *columns) -> list[np.ndarray]:
        """The sorted strings of one length that it was told of, and the given pairs of column and type."""
        own = [t for t in self.told if t["length"] == length]
        wanted = [("strings", np.uint64), *zip(columns[::2], columns[1::2], strict=True)]
        return [np.concatenate([np.zeros(0, kind), *(_unpack(t[name], kind, t["size"]) for t in own)]) for name, kind in wanted]

    def strings(self, most: int, told: int = 1, sign: int = 1) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray | None]]:
        """For each length the hash of the string from every token, and whether it can be frequent and lies in one text.

        A string can be frequent if both strings one word shorter are; those of two to ``told`` words are known.
        For these the last array has their places in the answers on ``sign`` times their length, else -1.
        """
        n, frequent, ends = len(self.tokens), self.counts >= LEAST_COUNT, self.tokens == END
        keys, good = self.tokens, frequent
        yield 1, keys, good, None
        for length in range(2, most + 1):
            m = max(n - length + 1, 0)
            longer, fits = np.zeros(n, np.uint64), np.zeros(n, dtype=bool)
            longer[:m] = mix(keys[:m] * _STEP + self.tokens[n - m :])
            fits[:m] = good[:m] & good[1 : m + 1] & ~ends[n - m - 1 : n - 1]
            at = None
            if length <= told:
                # A search costs more than all else here, and few long strings have frequent parts.
                places, at = np.flatnonzero(fits), np.full(n, -1)
                at[places] = find(self.answers(sign * length)[0], longer[places])
                fits = at >= 0
            keys, good = longer, fits
            yield length, keys, good, at


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, _Chunk]]:
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1)
            yield row, _Chunk(row.drop_columns(["ids"]).to_pylist()[0])


_ASKED = {"range": pa.int64(), "length": pa.int32(), "chunk": pa.int64(), "size": pa.int64(), "strings": pa.binary(), "counts": pa.binary()}
_COUNTED = _ASKED | {"first": pa.binary(), "n_first": pa.int64(), "total": pa.int64()}
_VALUED = {k: _ASKED[k] for k in ("range", "length", "chunk", "size", "strings")} | {"stored": pa.binary(), "step": pa.binary()}
_PARTS = {"length": pa.int32(), "string": pa.int64(), "n": pa.int64(), "context": pa.int64(), "seen": pa.int64(), "end": pa.int64(),
          "last": pa.int64()}


def _sql(columns: dict[str, pa.DataType]) -> str:
    names = {pa.int64(): "bigint", pa.int32(): "int", pa.binary(): "binary"}
    return ", ".join(f"`{name}` {names[kind]}" for name, kind in columns.items())


def _ask(shortest: int, longest: int, bits: int):
    """Every chunk's different strings and their number in training texts, one row per range of hashes."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, chunk in _chunks(batches):
            for length, keys, good, _ in chunk.strings(longest, shortest - 1):
                if length < shortest:
                    continue
                good = good | (length == 1)
                trained, seen = np.unique(keys[good & chunk.trained], return_counts=True)
                strings = np.union1d(trained, np.unique(keys[good & ~chunk.trained]))
                counts = np.zeros(len(strings), np.int64)
                counts[np.searchsorted(strings, trained)] = seen
                edges = np.searchsorted(strings >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
                rows = [((length << bits) + k, length, row.column("chunk")[0].as_py(), b - a, _pack(strings[a:b]), _pack(counts[a:b]))
                        for k, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)) if a < b]
                yield pa.RecordBatch.from_pylist([dict(zip(_ASKED, r, strict=True)) for r in rows], pa.schema(_ASKED))

    return ask


def _count(least: int):
    """Tells each chunk which of its strings in a range are frequent, how often they occur, and for which it comes first."""

    def count(asked: pa.Table) -> pa.Table:
        rows = asked.to_pylist()
        strings = [_unpack(r["strings"], np.uint64, r["size"]) for r in rows]
        counts = [_unpack(r["counts"], np.int64, r["size"]) for r in rows]
        low, high = min(s[0] for s in strings), max(s[-1] for s in strings)
        cuts = low + (high - low) // np.uint64(SLICES) * np.arange(1, SLICES, dtype=np.uint64)
        edges = [[0, *np.searchsorted(s, cuts).tolist(), len(s)] for s in strings]
        own = [[] for _ in rows]
        # Sorting takes several times the memory of what is sorted, so a slice of the range is counted at a time.
        for k in range(SLICES):
            parts = [slice(e[k], e[k + 1]) for e in edges]
            every = np.concatenate([s[part] for s, part in zip(strings, parts, strict=True)])
            _, place, which = np.unique(every, return_index=True, return_inverse=True)
            total = np.bincount(which, np.concatenate([c[part] for c, part in zip(counts, parts, strict=True)]), len(place)).astype(np.int64)[which]
            first = np.zeros(len(every), dtype=bool)
            first[place] = True
            at = 0
            for found, part in zip(own, parts, strict=True):
                here = at + np.flatnonzero(total[at : at + part.stop - part.start] >= least)
                at += part.stop - part.start
                found.append((every[here], total[here], first[here]))
        told = []
        for row, found in zip(rows, own, strict=True):
            every, total, first = map(np.concatenate, zip(*found, strict=True))
            if len(every):
                told.append(row | {"size": len(every), "strings": _pack(every), "counts": _pack(total), "first": _pack(first),
                                   "n_first": int(first.sum()), "total": int(total[first].sum())})
        return pa.Table.from_pylist(told, pa.schema(_COUNTED))

    return count


def _frequent_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answers on single words without the rare ones, which are no contexts."""
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            words, counts = _unpack(row["strings"], np.uint64, row["size"]), _unpack(row["counts"], np.int64, row["size"])
            kept = counts >= LEAST_COUNT
            row |= {"size": int(kept.sum()), "strings": _pack(words[kept]), "counts": _pack(counts[kept])}
        yield pa.RecordBatch.from_pylist(rows, pa.schema(_ASKED))


def _parts(longest: int):
    """One row for each frequent string of two words or more, from the first chunk that has it."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunk in _chunks(batches):
            before, seen = chunk.tokens, chunk.counts
            for length, keys, good, at in chunk.strings(longest, longest):
                if length == 1:
                    continue
                strings, counts, first = chunk.answers(length, "counts", np.int64, "first", np.bool_)
                places = np.flatnonzero(good)
                place = np.zeros(len(strings), np.int64)
                place[at[places]] = places
                own = place[first]
                columns = [np.full(len(own), length, np.int32), strings[first].view(np.int64), counts[first], before[own].view(np.int64),
                           seen[own], before[own + 1].view(np.int64), chunk.counts[own + length - 1]]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], schema=pa.schema(_PARTS))
                before, seen = keys, np.append(counts, 0)[at]

    return parts


def _decide(strings: DataFrame, shorter: DataFrame | None, size: int) -> tuple[DataFrame, DataFrame]:
    """The log-ratio ``stored`` of each string's last word to the root, and the ``step`` of each retained context.

    A context is retained if its next words diverge from those of its parent
    (the context without the first word) by at least ``LEAST_GAIN`` for each stored
    word, in units of log-likelihood of the training text.  ``step`` is what a word
    that is not stored after the context gains over the parent.
    """
    inherited = F.lit(0.0) if shorter is None else F.col("inherited")
    if shorter is not None:
        strings = strings.join(shorter.select(F.col("string").alias("end"), F.col("stored").alias("inherited")), "end")
    root = F.log((F.col("last") + 1) / F.lit(float(size)))
    told = strings.select("string", "context", "n", "seen", inherited.alias("inherited"), root.alias("root"))
    told = told.withColumn("before", F.exp(F.col("inherited") + F.col("root")))
    told = told.withColumn("own", (F.col("n") + PRIOR * F.col("before")) / (F.col("seen") + PRIOR))
    sums = told.groupBy("context").agg(
        F.max("seen").alias("seen"), F.count("*").alias("words"), F.sum("n").alias("n"), (1 - F.sum("own")).alias("rest"),
        F.greatest(1 - F.sum("before"), F.lit(1e-12)).alias("rest_before"), F.sum(F.col("n") * F.log(F.col("own") / F.col("before"))).alias("gain"))
    rest = F.greatest("rest", PRIOR * F.col("rest_before") / (F.col("seen") + PRIOR))
    sums = sums.withColumn("step", F.log(rest / F.col("rest_before")))
    gain = F.col("gain") + F.greatest(F.col("seen") - F.col("n"), F.lit(0)) * F.col("step")
    contexts = checkpointed(sums.where(gain >= LEAST_GAIN * (F.col("words") + 1)).select("context", "step"))
    stored = F.when(F.col("step").isNotNull(), F.log("own") - F.col("root")).otherwise(F.col("inherited"))
    return checkpointed(told.join(contexts, "context", "left").select("string", stored.alias("stored"))), contexts


def _value(counted: pa.Table, values: pa.Table) -> pa.Table:
    """Tells each chunk what its frequent strings in a range are worth."""
    string, value = values.column("string").to_numpy().view(np.uint64), values.column("value").to_numpy()
    is_step = values.column("is_step").to_numpy().astype(bool)
    found = {}
    for name, own in (("stored", ~is_step), ("step", is_step)):
        order = np.argsort(string[own])
        found[name] = string[own][order], np.append(value[own][order], 0.0)
    told = []
    for row in counted.to_pylist():
        strings = _unpack(row["strings"], np.uint64, row["size"])
        worth = {name: known[find(keys, strings)] for name, (keys, known) in found.items()}
        # Single words are worth nothing but as contexts.
        kept = (worth["step"] != 0) | (row["length"] > 1)
        told.append({k: row[k] for k in ("range", "length", "chunk")} | {"size": int(kept.sum()), "strings": _pack(strings[kept])}
                    | {name: _pack(values[kept]) for name, values in worth.items()})
    return pa.Table.from_pylist(told, pa.schema(_VALUED))


def _score(longest: int, total: int, different: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, chunk in _chunks(batches):
            gain = np.zeros(len(chunk.tokens))
            for length, keys, good, at in chunk.strings(longest, longest, -1):
                strings, stored, step = chunk.answers(-length, "stored", np.float64, "step", np.float64)
                if length == 1:
                    at = np.where(good, find(strings, keys), -1)
                else:
                    part, m = gain[length - 1 :], max(len(gain) - length + 1, 0)
                    gain[length - 1 :] = np.where(at[:m] >= 0, np.append(stored, 0.0)[at[:m]], part + steps[:m])
                steps = np.append(step, 0.0)[at]
            first = np.concatenate(([0], np.cumsum(chunk.sizes)))
            base = per_text_sum(np.log10((chunk.counts + 1) / (total + different + 1)), first)
            yield pa.RecordBatch.from_arrays(
                [row.column("ids").flatten(), row.column("held_out").flatten(), pa.array(np.diff(first)),
                 pa.array(per_text_sum(chunk.counts > 0, first)), pa.array(base), pa.array(base + per_text_sum(gain, first) / np.log(10))],
                ["id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    return score


def _tell(chunks: DataFrame, *answers: DataFrame) -> DataFrame:
    """The chunks with all answers to them in the column ``told``."""
    every = answers[0]
    for more in answers[1:]:
        every = every.unionByName(more, allowMissingColumns=True)
    told = every.groupBy("chunk").agg(F.collect_list(F.struct(*(c for c in every.columns if c != "chunk"))).alias("told"))
    return chunks.join(told, "chunk", "left")


def _range_bits(chunks: DataFrame) -> int:
    """How many leading bits of a string's hash name its range."""
    tokens = chunks.agg(F.sum("tokens")).first()[0] or 0
    return max(6, ceil(log2(max(tokens / RANGE_TOKENS, 1))))


def _count_words(chunks: DataFrame, bits: int) -> DataFrame:
    return chunks.mapInArrow(_ask(1, 1, bits), _sql(_ASKED)).groupBy("range").applyInArrow(_count(1), _sql(_COUNTED))


def _score_chunks(chunks: DataFrame, words: DataFrame, bits: int, kind: str, depth: int) -> DataFrame:
    """Grows the tree from the training texts of all chunks and scores every text.

    ``words`` are the answers on single words; they lie beside the chunks.
    """
    longest = depth + 1
    total, different = words.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("total", "n_first"))).first()
    known = words.select("range", "length", "chunk", "size", "strings", "counts")
    chunks = _tell(chunks, known).withColumnRenamed("told", "known")

    def frequent(shortest: int, longest: int, *told: DataFrame) -> DataFrame:
        asked = (_tell(chunks, *told) if told else chunks).mapInArrow(_ask(shortest, longest, bits), _sql(_ASKED))
        return checkpointed(asked.groupBy("range").applyInArrow(_count(LEAST_COUNT), _sql(_COUNTED)).drop("n_first", "total"))

    # Most pairs are rare, and longer strings are only asked for where their pairs are not.
    pairs = frequent(2, 2)
    strings = pairs.union(frequent(3, longest, pairs.drop("counts", "first"))) if longest > 2 else pairs
    parts = checkpointed(_tell(chunks, strings).mapInArrow(_parts(longest), _sql(_PARTS)))

    stored, values = None, []
    for length in range(2, longest + 1):
        stored, contexts = _decide(parts.where(F.col("length") == length), stored, total + different + 1)
        values += [stored.select(F.lit(length).alias("length"), "string", F.col("stored").alias("value"), F.lit(0).alias("is_step")),
                   contexts.select(F.lit(length - 1).alias("length"), F.col("context").alias("string"), F.col("step").alias("value"),
                                   F.lit(1).alias("is_step"))]
    every = values[0]
    for more in values[1:]:
        every = every.unionByName(more)
    place = F.shiftleft(F.col("length").cast("bigint"), bits) + F.shiftrightunsigned("string", 64 - bits)
    every, scored = every.withColumn("range", place), []
    # What strings are worth takes more room than the texts, so it is told to some chunks at a time.
    for turn in range(TURNS):
        own = F.pmod(F.xxhash64("chunk"), F.lit(TURNS)) == turn
        asked = known.where(own).mapInArrow(_frequent_words, _sql(_ASKED)).unionByName(strings.where(own).drop("first")).drop("counts")
        worth = asked.groupBy("range").cogroup(every.groupBy("range")).applyInArrow(_value, _sql(_VALUED))
        # Negative lengths keep what strings are worth apart from the counts of words.
        scored.append(checkpointed(_tell(chunks.where(own), worth.withColumn("length", -F.col("length"))).mapInArrow(
            _score(longest, total, different),
            f"id {kind}, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double")))
    return reduce(DataFrame.unionByName, scored).select(
        "id", "held_out", "n_tokens", "n_known", F.lit(total).cast("bigint").alias("train_tokens"), "base_score", "score")


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", depth: int = DEPTH) -> DataFrame:
    """Log10 probability of every text under a model of the texts that are not held out.

    Tokens are runs of anything but ASCII white space, A-Z lower-cased, and
    one end per text.  Gives for each row the id, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens that occur in training texts), ``train_tokens``,
    ``base_score`` (single tokens only, one added to each count and to an unknown token's)
    and ``score`` (each token after its longest retained context).

    Null and empty texts consist of their end; a null ``held_out`` means no; repeated
    rows are kept and count each time.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).alias("text"))
    chunks = source.mapInArrow(
        _encode, f"chunk bigint, ids array<{kind}>, held_out array<boolean>, sizes array<int>, tokens bigint, different bigint, "
                 "words binary, codes binary")
    parts = ceil((source.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / PART_BYTES)
    spark = docs.sparkSession
    # Shuffled files go as soon as their step ends, and a worker gets one chunk at a time.
    with (configured(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"),
          stored_by(chunks, "chunk", parts) as stored,
          configured(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "1m")):
        bits = _range_bits(stored)
        with stored_by(_count_words(stored, bits), "chunk", parts) as words:
            return _score_chunks(stored, words, bits, kind, depth).withColumnRenamed("id", id_col)


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a model that learned from about six in seven of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(table(spark, folder, "documents"), held_out)
