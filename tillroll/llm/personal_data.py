"""Find personal data by labelers that vote, weighted by how reliable they prove.

Fixed patterns find the plain kinds, which always count.  Looser patterns
propose further spans; several labelers vote on each (shape, word lists,
surrounding words).  Expectation-maximisation over the counts of vote patterns
estimates each labeler's reliability without any labels, and its verdicts train
a logistic classifier that decides on the proposed spans.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import checkpointed, table
from tillroll.llm.words import PIECE_BYTES, pieces

KINDS = ("email", "ip", "card", "phone", "secret")

_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
# Looser shapes: national phone numbers, long mixed codes, addresses that spell out the signs.
_PROPOSED = {
    "phone": re.compile(r"(?<![0-9+])\(?0?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])"),
    "secret": re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+"),
    "email": re.compile(r"(?<![a-z0-9.])[a-z0-9.]{2,}+ ?[\[(]at[\])] ?[a-z0-9-]{2,}+(?: ?[\[(]dot[\])] ?|\.)[a-z]{2,10}"),
}
# Words that announce each kind, in the languages of the corpus.
ANNOUNCED = {
    "email": ("mail", "e-mail", "email", "contact", "kontakt", "correo", "courriel", "write"),
    "phone": ("phone", "tel", "call", "mobile", "fax", "telefon", "teléfono", "téléphone", "whatsapp"),
    "secret": ("token", "key", "secret", "password", "passwd", "api", "auth", "bearer", "credential"),
}
# Beginnings and endings by which well-known codes and addresses can be told.
KNOWN_PARTS = ("sk-", "pk-", "ghp_", "xox", "akia", "eyj", ".com", ".org", ".net", ".edu", ".de", ".fr", ".es", "555")
VOTERS = ("varied", "announced", "assigned", "known_part", "plain_word")
_PATTERNS = 4 ** len(VOTERS)


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind number, start and end of all plain personal data; per kind leftmost and not overlapping."""
    spans = []
    if "@" in text:
        end = 0
        for m in _HOST.finditer(text):
            # The local part is the unbroken run before the sign, up to the previous address.
            start = m.start()
            while start > end and text[start - 1] in _LOCAL_SIGNS:
                start -= 1
            if start < m.start():
                spans.append((0, start, m.end()))
                end = m.end()
    for m in _IP.finditer(text):
        if all(int(part[-4:]) <= 255 and not part[:-4].strip("0") for part in m[0].split(".")):
            spans.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            spans.append((2, *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
                spans.append((3, *m.span()))
    return spans


_LOCAL_SIGNS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def proposed_spans(text: str, plain: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Further spans apart from plain ones and each other: kind, start, end and the votes.

    Each labeler's vote takes two bits of ``votes``: 1 against, 2 for, 0 none.
    """
    # Spans in order that do not overlap, so that only a neighbour can be in a new one's way.
    taken, found = [], []
    for _, start, end in sorted(plain, key=lambda s: s[1:]):
        if taken and start < taken[-1][1]:
            start, end = taken[-1][0], max(end, taken.pop()[1])
        taken.append((start, end))
    for kind, pattern in _PROPOSED.items():
        for m in pattern.finditer(text):
            start, end = m.span()
            if kind == "secret" and not _DIGIT.search(m[0]):
                continue
            place = bisect_left(taken, (end,))
            if place and taken[place - 1][1] > start:
                continue
            taken.insert(place, (start, end))
            own, before = m[0].lower(), text[max(0, start - 24) : start].lower()
            digits, letters = sum(c.isdigit() for c in own), sum(c.isalpha() for c in own)
            voices = (
                2 if len(set(own)) >= 8 and digits >= 3 else 1 if len(set(own)) <= 3 else 0,
                2 if any(w in before for w in ANNOUNCED[kind]) else 1,
                2 if before.rstrip(" \"'")[-1:] in (":", "=") else 0,
                2 if any(w in own for w in KNOWN_PARTS) else 0,
                1 if letters > 4 * digits and kind == "secret" else 0,
            )
            found.append((KINDS.index(kind), start, end, sum(v << 2 * k for k, v in enumerate(voices))))
    return found


def _may_hold(text: str) -> bool:
    return "@" in text or "(at)" in text or "[at]" in text or _DIGIT.search(text) is not None


def spans_in(text: str | None) -> list[tuple[int, int, int, int]]:
    """All spans of a text in one list; plain ones have the votes -1."""
    if not text or not _may_hold(text):
        return []
    plain = plain_spans(text)
    return [(*s, -1) for s in plain] + proposed_spans(text, plain)


def votes_of(patterns: np.ndarray) -> np.ndarray:
    """One row per pattern, one column per labeler: 1 for, -1 against, 0 none."""
    two = (patterns[:, None] >> (2 * np.arange(len(VOTERS)))[None]) & 3
    return np.where(two == 2, 1, np.where(two == 1, -1, 0))


def estimate(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each pattern is personal data, and each labeler's reliability.

    Two-class expectation-maximisation; a labeler is right with one probability when it
    votes, starting from 0.7, and stays above one half.
    """
    right, share = np.full(votes.shape[1], 0.7), 0.5
    for _ in range(rounds):
        weight = np.log(right / (1 - right))
        likely = 1 / (1 + np.exp(-(votes @ weight + np.log(share / (1 - share)))))
        agree = np.where(votes > 0, likely[:, None], np.where(votes < 0, 1 - likely[:, None], 0))
        cast = (votes != 0) * counts[:, None]
        right = np.clip(((agree * counts[:, None]).sum(0) + 7) / (cast.sum(0) + 10), 0.51, 0.99)
        share = np.clip((likely * counts).sum() / max(counts.sum(), 1), 0.05, 0.95)
    return likely, right


class SpanClassifier:
    """Logistic regression on a span's kind and votes, trained on the estimated probabilities."""

    def __init__(self, kinds: np.ndarray, patterns: np.ndarray, counts: np.ndarray) -> None:
        self.weights = np.zeros(len(KINDS) + 2 * len(VOTERS))
        if not len(counts):
            return
        likely, self.reliability = estimate(votes_of(patterns), counts)
        rows = self._rows(kinds, patterns)
        for _ in range(25):
            now = 1 / (1 + np.exp(-rows @ self.weights))
            slope = rows.T @ (counts * (likely - now)) - 0.1 * self.weights
            curve = (rows * (counts * now * (1 - now))[:, None]).T @ rows + 0.1 * np.eye(rows.shape[1])
            self.weights += np.clip(np.linalg.solve(curve, slope), -2, 2)

    def _rows(self, kinds: np.ndarray, patterns: np.ndarray) -> np.ndarray:
        votes = votes_of(patterns)
        return np.concatenate([np.eye(len(KINDS))[kinds], votes > 0, votes < 0], axis=1).astype(float)

    def accepts(self, kinds: np.ndarray, patterns: np.ndarray) -> np.ndarray:
        """Plain spans always count; others if the classifier finds them more likely than not."""
        return (patterns < 0) | (self._rows(kinds, np.maximum(patterns, 0)) @ self.weights > 0)


_SPANS = "array<struct<kind:int,start:int,end:int,votes:int>>"
_SPAN_TYPE = pa.list_(pa.struct([(n, pa.int32()) for n in ("kind", "start", "end", "votes")]))


def _span_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    kind = docs.schema[id_col].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", 4 * PIECE_BYTES):
                spans = [[dict(zip(("kind", "start", "end", "votes"), s, strict=True)) for s in spans_in(t)]
                         for t in piece.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(spans, _SPAN_TYPE)], ["id", "spans"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(find, f"id {kind}, spans {_SPANS}")


def _fit(spans: DataFrame) -> SpanClassifier:
    """Fit to the counts of all proposed spans; there are at most a few thousand vote patterns."""
    counted = (spans.select(F.explode("spans").alias("s")).where("s.votes >= 0")
               .groupBy("s.kind", "s.votes").count().orderBy("kind", "votes").toPandas())
    return SpanClassifier(counted.kind.to_numpy(int), counted.votes.to_numpy(int), counted["count"].to_numpy(float))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every document: the id and ``spans``.

    Each span has its ``kind``, ``start`` and ``end`` (code points, end
    exclusive) and ``plain`` (found by a fixed pattern); they are sorted by
    kind in the order of ``KINDS``, then by start.  Null and empty texts have
    none; repeated rows are kept.
    """
    spans = checkpointed(_span_rows(docs, id_col, text_col))
    accepted = F.array(*map(F.lit, _accepted(_fit(spans)))).cast("array<int>")
    names = F.array(*map(F.lit, KINDS))
    kept = F.filter("spans", lambda s: (s["votes"] < 0) | F.array_contains(accepted, s["kind"] * _PATTERNS + s["votes"]))
    ordered = F.array_sort(F.transform(kept, lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), (s["votes"] < 0).alias("plain"))))
    named = F.transform(ordered, lambda s: F.struct(F.element_at(names, s["kind"] + 1).alias("kind"), s["start"].alias("start"),
                                                    s["end"].alias("end"), s["plain"].alias("plain")))
    return spans.select(F.col("id").alias(id_col), named.alias("spans"))


def _accepted(classifier: SpanClassifier) -> list[int]:
    """Every kind and vote pattern that the classifier accepts, as one number each."""
    patterns = np.array([sum(v << 2 * k for k, v in enumerate(p)) for p in np.ndindex(*[3] * len(VOTERS))])
    return [kind * _PATTERNS + int(p) for kind in range(len(KINDS))
            for p in patterns[classifier.accepts(np.full(len(patterns), kind), patterns)]]


def mask_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       mask: Callable[[str], str] = lambda kind: f"[{kind.upper()}]") -> DataFrame:
    """The documents with each span of personal data replaced by ``mask(kind)``; other texts stay as they are.

    Overlapping spans are replaced as one, by the first one's mask.
    """
    classifier = _fit(checkpointed(_span_rows(docs, id_col, text_col)))

    def clean(text: str | None) -> str | None:
        spans = spans_in(text)
        if not spans:
            return text
        kinds, starts, ends, votes = np.array(spans).T
        kept, at = [], 0
        for k in sorted(np.flatnonzero(classifier.accepts(kinds, votes)), key=lambda k: (starts[k], -ends[k])):
            if starts[k] >= at:
                kept += [text[at : starts[k]], mask(KINDS[kinds[k]])]
            at = max(at, int(ends[k]))
        return "".join([*kept, text[at:]])

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, text_col, 4 * PIECE_BYTES):
                k = piece.schema.get_field_index(text_col)
                texts = pa.array([clean(t) for t in piece.column(k).to_pylist()], piece.column(k).type)
                yield piece.set_column(k, piece.schema.field(k), texts)

    return docs.mapInArrow(replace, docs.schema)


def documents_with_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """How much personal data of each plain kind every document has, and where all of it lies.

    ``base_sha256`` is the hex digest of the plain spans and ``spans`` lists
    all of them, each written ``kind:start:end`` and comma-joined.
    """
    found = find_personal_data(table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["plain"] & (s["kind"] == kind))).cast("bigint").alias(f"n_{kind}")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *map(count, KINDS[:4]), F.sha2(written(F.filter("spans", lambda s: s["plain"])), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))
