"""Choose the documents that look like a target text, by importance resampling.

Two models of hashed words and word pairs are counted, one of all documents
and one of documents labelled good.  Each document counts an n-gram once, so that one
that repeats itself says no more than others.  A document's importance weight is the logarithm of
the ratio of the two models over its n-grams, divided by the square root of
its words' number so that long and short texts compare.  The documents kept are a
sample without replacement: the k largest weights after adding Gumbel noise,
which decides among documents whose weights lie near the cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import checkpointed, kth_largest, label_sample, table, unused_name
from tillroll.llm.words import SPACED, WORD_KIND, mix, per_text_sum, pieces, split_words

BUCKET_BITS = 20
# Labelled documents that describe the target and set the number to keep.
MAX_LABELS = 40_000
# A document counts as if it had this many further words that say nothing.
PRIOR_GRAMS = 5
# Buckets whose count differs from the expected one by fewer standard deviations say nothing.
LEAST_DEVIATIONS = 3.5
# There are far more different pairs than words, so more of them deviate by chance.
LEAST_PAIR_DEVIATIONS = 7.0
# Gumbel noise is added to the weight times this; the larger, the less is left to chance.
SHARPNESS = 30.0

_SCALE = 1 << 16
_WORD_BUCKETS = 1 << BUCKET_BITS
_REPEATED = 0
# Stands for the word after a text's last one.
_END = np.uint64(1)


def _buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of each word and of the pair it makes with the next word, and the first word of each text.

    Words are runs of letters and digits or of other signs; pairs have buckets
    of their own.  From its third time in a row on, a word and its pair fall
    into one bucket of repetitions.
    """
    words = split_words(column, SPACED, WORD_KIND)
    grams, text = words.hashes(), words.text_of
    again = (grams[2:] == grams[1:-1]) & (grams[2:] == grams[:-2]) & (text[2:] == text[:-2])
    after = np.append(grams[1:], _END)
    after[words.first[1:][words.counts > 0] - 1] = _END
    buckets = (np.stack([grams, mix(grams * np.uint64(3) + after)]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    buckets[0, 2:][again] = buckets[1, 1:-1][again] = _REPEATED
    buckets[1] += _WORD_BUCKETS
    return buckets, words.first


def _log_ratio(every: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Logarithm of the target's n-gram model over the model of all text, 0 for a typical n-gram.

    The typical ratio is that of the middle word; it is below 1 because the rest
    of the text has n-grams that the target lacks.
    """
    words = every[:_WORD_BUCKETS]
    order = np.argsort(target[:_WORD_BUCKETS] / np.maximum(words, 1), kind="stable")
    middle = order[np.searchsorted(np.cumsum(words[order]), words.sum() / 2)]
    expected = every * target[middle] / max(every[middle], 1)
    ratio = np.log((target + 1) / (expected + 1))
    # Twice the log-likelihood ratio of a Poisson count is the square of its deviations, also for rare n-grams.
    present = np.where(target > 0, target, 1)
    squared = 2 * (target * np.log(present / np.maximum(expected, 1e-9)) - target + expected)
    ratio[squared < np.repeat([LEAST_DEVIATIONS**2, LEAST_PAIR_DEVIATIONS**2], _WORD_BUCKETS)] = 0
    return ratio


def _count(good_keys: np.ndarray):
    """For each bucket, the number of a task's documents that have it: of all and of the good ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 2 * _WORD_BUCKETS), dtype=np.int64)
        for batch in batches:
            for piece in pieces(batch, "text"):
                grams, first = _buckets(piece.column("text"))
                good = np.isin(piece.column("key").to_numpy(), good_keys)
                text = np.repeat(np.arange(len(good)), np.diff(first))
                text, grams = np.divmod(np.unique(text * total.shape[1] + grams), total.shape[1])
                total[0] += np.bincount(grams, minlength=total.shape[1])
                total[1] += np.bincount(grams[good[text]], minlength=total.shape[1])
        some = np.flatnonzero(total[0])
        for part in np.array_split(some, max(1, len(some) // 50_000)):
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), *map(pa.array, total[:, part])], ["bucket", "every", "target"])

    return count


def _weigh(sent, text_col: str, name: str):
    """Adds the summed log ratio (in fixed point, so that it is exact) and the number of words."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratio = sent.value
        for batch in batches:
            for piece in pieces(batch, text_col):
                grams, first = _buckets(piece.column(text_col))
                both = np.stack([per_text_sum(ratio[grams].sum(axis=0), first), np.diff(first)])
                told = pa.StructArray.from_arrays([*map(pa.array, both)], ["total", "words"])
                yield piece.append_column(name, told)

    return weigh


class ImportanceModel:
    """Ratio of the target's to all documents' n-gram model, and the weight at which documents are kept."""

    def __init__(self, docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42) -> None:
        self.id_col, self.text_col, self.seed = id_col, text_col, seed
        spark = docs.sparkSession
        known = label_sample(labels, MAX_LABELS).select(F.xxhash64(F.col("id").cast("string")).alias("key"), "good").toPandas()
        # Three quarters of the labels make the model of the target, the rest sets how many to keep.
        fitting = known.index % 4 != 0
        good_keys = known.key[fitting & known.good.astype(bool)].to_numpy()
        keyed = docs.select(F.xxhash64(F.col(id_col).cast("string")).alias("key"), F.col(text_col).alias("text"))
        counts = keyed.mapInArrow(_count(good_keys), "bucket int, every bigint, target bigint")
        rows = counts.groupBy("bucket").agg(F.sum("every").alias("every"), F.sum("target").alias("target")).toArrow()
        every, target = np.zeros((2, 2 * _WORD_BUCKETS))
        bucket, every_sum, target_sum = (column.to_numpy() for column in rows.columns)
        every[bucket], target[bucket] = every_sum, target_sum
        self.ratio = spark.sparkContext.broadcast(np.round(_log_ratio(every, target) * _SCALE).astype(np.int32))
        self.cut = float("-inf")
        weighed, self.column = self._weighed(docs.select(id_col, text_col))
        self.weights = checkpointed(weighed.drop(text_col))
        self._choose(known[~fitting])

    def _weighed(self, docs: DataFrame) -> tuple[DataFrame, str]:
        """The documents with the parts of their weights, and the name of that column."""
        column = unused_name(docs, "importance")
        fields = [*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields),
                  f"`{column}` struct<total:bigint,words:bigint>"]
        return docs.mapInArrow(_weigh(self.ratio, self.text_col, column), ", ".join(fields)), column

    def _weight(self, column: str | None = None):
        own = F.col(column or self.column)
        return own["total"] / _SCALE / F.sqrt(own["words"] + PRIOR_GRAMS)

    def _noisy(self, column: str | None = None):
        uniform = (F.shiftrightunsigned(F.xxhash64(self.id_col, F.lit(self.seed)), 11) + 0.5) / float(1 << 53)
        return self._weight(column) * SHARPNESS - F.log(-F.log(uniform))

    def _choose(self, known) -> None:
        """Keep as many documents as lie above the weight that best parts good labels from bad."""
        if known.good.nunique() < 2:
            return
        labels = self.weights.sparkSession.createDataFrame(known, "key bigint, good boolean")
        own_key = F.xxhash64(F.col(self.id_col).cast("string"))
        told = self.weights.join(F.broadcast(labels), own_key == F.col("key")).select("good", self._weight().alias("weight")).toPandas()
        good, weight = told.good.to_numpy(bool), told.weight.to_numpy()
        if not 0 < good.sum() < len(good):
            return
        order = np.argsort(-weight)
        gain = np.cumsum(np.where(good[order], 1 / good.sum(), -1 / (~good).sum()))
        least = weight[order][int(gain.argmax())]
        k = self.weights.where(self._weight() >= float(least)).count()
        self.cut = kth_largest(self.weights.select(self._noisy().alias("x")), "x", k)

    def report(self) -> DataFrame:
        """Id, ``n_grams`` (words and pairs), ``weight`` and ``kept`` of every document."""
        return self.weights.select(self.id_col, (2 * F.col(self.column)["words"]).alias("n_grams"), self._weight().alias("weight"),
                                   (self._noisy() >= self.cut).alias("kept"))

    def keep(self, docs: DataFrame) -> DataFrame:
        """The rows of ``docs`` that belong to the sample, unchanged."""
        weighed, column = self._weighed(docs)
        return weighed.where(self._noisy(column) >= self.cut).select(*(f"`{c}`" for c in docs.columns))


def importance_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      seed: int = 42) -> ImportanceModel:
    """Fit the models to ``docs`` and ``labels`` (id, ``quality``, ``toxic``) and draw the sample.

    The n-gram model of all documents covers every text in full; the target's
    comes from a bounded sample of labelled documents.  Null and empty texts have
    the weight 0 of typical text; repeated rows share one fate; a null id is an
    id like any other; without both good and bad labels every document is kept.
    """
    return ImportanceModel(docs, labels, id_col, text_col, seed)


def sampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's importance weight for good text, and whether the resampling keeps it."""
    return importance_sample(table(spark, folder, "documents"), table(spark, folder, "labels")).report()
