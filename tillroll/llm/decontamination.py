"""Find and cut passages that documents share with benchmark items.

Documents are read in shards.  Each shard's words become the text of an
FM-index, every benchmark phrase is searched in it backwards, and the
occurrences become merged spans of words to remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.fm_index import FMIndex
from tillroll.llm.tables import checkpointed, table, unused_name
from tillroll.llm.words import ALPHANUMERIC, Words, cover, pieces, runs, split_words

WINDOW = 10
# Benchmark text sent to the executors at once; a larger benchmark is searched in several blocks.
BLOCK_BYTES = 8 << 20
SHARD_BYTES = 8 << 20


class Phrases:
    """Search phrases of a block of items: every window of ``window`` words, or a whole shorter item."""

    def __init__(self, items: list[str], texts: list[str], window: int) -> None:
        words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC)
        self.items = items
        self.known, codes = np.unique(words.hashes(), return_inverse=True)
        rows, owners = [], []
        for item, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
            for at in range(a, max(b - window, a) + 1 if b > a else a):
                row = codes[at : min(at + window, b)] + 1
                rows.append(np.concatenate([np.zeros(window - len(row), np.int64), row]))
                owners.append(item)
        every = np.array(rows, dtype=np.int64).reshape(-1, window)
        self.rows, phrase_of = np.unique(every, axis=0, return_inverse=True)
        self.owners: list[set[int]] = [set() for _ in self.rows]
        for phrase, item in zip(phrase_of.reshape(-1).tolist(), owners, strict=True):
            self.owners[phrase].add(item)
        self.length = (self.rows > 0).sum(axis=1)


def _search_shard(words: Words, phrases: Phrases) -> tuple[np.ndarray, dict[int, set[int]]]:
    """Which words lie in an occurrence, and the items that occur in each text."""
    n = len(words.starts)
    if not n or not len(phrases.rows):
        return np.zeros(n, dtype=bool), {}
    hashes = words.hashes()
    at = np.minimum(np.searchsorted(phrases.known, hashes), len(phrases.known) - 1)
    symbols = np.where(phrases.known[at] == hashes, at + 1, 0)
    # Runs of known words within one text; shorter ones than any phrase cannot hold an occurrence.
    opening = np.zeros(n + 1, dtype=bool)
    opening[words.first] = True
    known = symbols > 0
    begins = np.flatnonzero(known & (opening[:-1] | ~np.concatenate(([False], known[:-1]))))
    ends = np.flatnonzero(known & (opening[1:] | ~np.concatenate((known[1:], [False])))) + 1
    long = ends - begins >= phrases.length.min()
    begins, size = begins[long], (ends - begins)[long]
    if not len(begins):
        return np.zeros(n, dtype=bool), {}
    start = np.cumsum(size + 1) - size - 1
    source = np.repeat(begins - start, size + 1) + np.arange(int((size + 1).sum()))
    sequence = symbols[np.minimum(source, n - 1)]
    sequence[start + size] = 0
    index = FMIndex(sequence, len(phrases.known))
    which, found = index.locate(*index.search(phrases.rows))
    place = source[found]
    hit = cover(n, place, phrases.length[which])
    texts = np.searchsorted(words.first, place, side="right") - 1
    pairs = np.unique(np.stack([texts, which]), axis=1)
    items: dict[int, set[int]] = {}
    for text, phrase in pairs.T:
        items.setdefault(int(text), set()).update(phrases.owners[phrase])
    return hit, items


def _cut(text: str | None, data: bytes, spans: list[tuple[int, int]]) -> str | None:
    """The text without the byte spans and the white space in front of each."""
    if not spans:
        return text
    kept, at = [], 0
    for start, end in spans:
        kept.append(data[at:start].rstrip())
        at = end
    return (b"".join([*kept, data[at:]])).decode("utf-8")


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                  cut: bool = False) -> DataFrame:
    """Mark, or with ``cut`` remove, the words of benchmark phrases in every document.

    A phrase is ``window`` consecutive words of an item, or the whole item if
    it is shorter.  Words are runs of letters, digits and non-ASCII
    characters, A-Z lower-cased.  Without ``cut`` the result has, for each
    input row, the id, ``n_words``, ``spans`` (merged word ranges, end
    exclusive) and ``items`` (ids of the items found, as text, sorted).  With
    ``cut`` it has the input's columns, with the text without those words;
    unaffected texts stay as they are.

    Null and empty texts have no words; null and empty items have no phrases;
    an item without an id marks words but is not listed; repeated rows are
    kept; an empty benchmark marks nothing.
    """
    spark = docs.sparkSession
    source = docs if cut else docs.select(id_col, text_col)
    span_type = "array<struct<start:bigint,end:bigint>>"
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    items = items.where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))

    kind = source.schema[id_col].dataType.simpleString() if not cut else ""
    marked = f"`{id_col}` {kind}, n_words bigint, spans {span_type}, items array<string>"
    marks = unused_name(docs, "spans") if cut else "spans"
    found = source.withColumn(marks, F.array().cast(span_type)) if cut else source.withColumns({
        "n_words": F.lit(0).cast("bigint"), "spans": F.array().cast(span_type), "items": F.array().cast("array<string>")})
    for block in range(blocks):
        own = items if blocks == 1 else items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        rows = own.collect()
        sent = spark.sparkContext.broadcast(Phrases([r.item for r in rows], [r.text for r in rows], window))
        last = block == blocks - 1
        if cut:
            found = found.mapInArrow(_cutter(sent, text_col, marks, last), docs.schema if last else found.schema)
        else:
            found = found.mapInArrow(_marker(sent, text_col, last), marked if last else found.schema)
        if not last:
            found = checkpointed(found)
    return found


def _shards(batches: Iterator[pa.RecordBatch], text_col: str) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        for shard in pieces(batch, text_col, SHARD_BYTES):
            yield shard, split_words(shard.column(text_col), ALPHANUMERIC)


def _add_hits(spans: list[list[dict]], words: Words, hit: np.ndarray) -> None:
    """Merge the words that were hit into the spans of their texts."""
    for text in np.unique(words.text_of[hit]) if hit.any() else ():
        own = hit[words.first[text] : words.first[text + 1]].copy()
        for span in spans[text]:
            own[span["start"] : span["end"]] = True
        spans[text] = [{"start": int(s), "end": int(e)} for s, e in zip(*runs(own), strict=True)]


def _marker(sent, text_col: str, last: bool):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = sent.value
        for shard, words in _shards(batches, text_col):
            hit, items = _search_shard(words, phrases)
            names, spans = shard.column("items").to_pylist(), shard.column("spans").to_pylist()
            _add_hits(spans, words, hit)
            for text, found in items.items():
                names[text] = sorted({phrases.items[k] for k in found} - {None} | set(names[text]))
            columns = {shard.schema.names[0]: shard.column(0), text_col: shard.column(text_col),
                       "n_words": pa.array(words.counts, pa.int64()),
                       "spans": pa.array(spans, shard.schema.field("spans").type), "items": pa.array(names, pa.list_(pa.string()))}
            if last:
                del columns[text_col]
            yield pa.RecordBatch.from_pydict(columns)

    return mark


def _cutter(sent, text_col: str, marks: str, last: bool):
    """Collects the spans in the column ``marks``; with the last block cuts them all at once and drops the column."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, words in _shards(batches, text_col):
            hit, _ = _search_shard(words, sent.value)
            spans = shard.column(marks).to_pylist()
            _add_hits(spans, words, hit)
            if not last:
                k = shard.schema.get_field_index(marks)
                yield shard.set_column(k, shard.schema.field(k), pa.array(spans, shard.schema.field(k).type))
                continue
            shard = shard.drop_columns([marks])
            if any(spans):
                column = shard.column(text_col)
                texts = column.to_pylist()
                for text in (k for k, found in enumerate(spans) if found):
                    first, at = words.first[text], words.offsets[text]
                    places = [(int(words.starts[first + s["start"]] - at), int(words.ends[first + s["end"] - 1] - at)) for s in spans[text]]
                    texts[text] = _cut(texts[text], words.data[at : words.offsets[text + 1]].tobytes(), places)
                k = shard.schema.get_field_index(text_col)
                shard = shard.set_column(k, shard.schema.field(k), pa.array(texts, column.type))
            yield shard

    return cut


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and which items it comes from.

    One row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside a
    benchmark phrase), ``n_items``, ``items_sha256`` (hex digest of the found
    item ids, sorted as text and comma-joined) and ``contaminated``.
    """
    found = find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
