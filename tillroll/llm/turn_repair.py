"""Repair the structure of conversations by the cheapest edits, found as shortest paths.

A repaired conversation is empty, or an optional system turn and then user and
assistant turns in pairs.  Every place between two turns, with the kind of turn
before it, is a node; every edit is an arc with a whole-number cost.  An auction
finds the distance of each node to the end: a path grows from the node along
its cheapest arc, and when that arc costs more than the node's price, the price
rises and the path shrinks.  The final prices show which arcs lie on shortest
paths; the edits follow those arcs, the alphabetically least letter first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

# The kind of turn before a place: none, or the initial of its role.
PLACES = ("", "s", "u", "a")
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
MAY_END = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
PAIRS = ("su", "ua", "au")

ROWS_AT_ONCE = 4096


@lru_cache(maxsize=None)
def _arcs(place: str, initial: str | None, fault: str | None) -> tuple[tuple[str, int, bool, str], ...]:
    """Edits at a place before a turn, by letter: cost, whether the turn is still to come, and the place reached.

    ``initial`` is None where no turn is left.
    """
    arcs = [(INSERT, INSERT_COST, True, new) for new in FOLLOWS[place] if new in ROLES]
    if initial is not None:
        arcs.append((DELETE, DELETE_COST, False, place))
        if fault not in (BLANK, DUPLICATE):
            more = TRUNCATED_COST if fault == TRUNCATED else 0
            if initial and initial in FOLLOWS[place]:
                arcs.append((KEEP, more, False, initial))
            arcs += [(REROLE, REROLE_COST + more, False, new) for new in FOLLOWS[place] if new in ROLES]
    return tuple(sorted(arcs))


@lru_cache(maxsize=1 << 16)
def _auction(initial: str | None, fault: str | None, after: tuple[int, ...]) -> tuple[int, ...]:
    """Distance to the end from each place before a turn, given those from the places after it."""
    prices = {(False, place): price for place, price in zip(PLACES, after, strict=True)}
    settled = set(prices)
    prices |= {(True, place): 0 for place in PLACES}
    if initial is None:
        settled |= {(True, place) for place in MAY_END}
    for start in PLACES:
        path = [(True, start)]
        while path[-1] not in settled:
            price, following = min((cost + prices[here, new], (here, new)) for _, cost, here, new in _arcs(path[-1][1], initial, fault))
            if prices[path[-1]] == price:
                path.append(following)
            else:
                prices[path[-1]] = price
                if len(path) > 1:
                    path.pop()
        settled.update(path)
    return tuple(prices[True, place] for place in PLACES)


END = _auction(None, None, (0,) * len(PLACES))


def _priced(initial: str, fault: str | None, after: tuple[int, ...]) -> tuple[int, ...]:
    """As ``_auction``; only differences between prices matter, so few cases are ever worked out."""
    least = min(after)
    return tuple(price + least for price in _auction(initial, fault, tuple(price - least for price in after)))


def _price_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the prices of the places before and after each turn; turns come last to first."""
    last, price = object(), END
    for batch in batches:
        before, after = [], []
        for conv, role, fault in zip(*(batch.column(c).to_pylist() for c in ("conv", "role", "fault")), strict=True):
            if conv != last:
                last, price = conv, END
            after.append(price)
            price = _priced(role[:1], fault, price)
            before.append(price)
        prices = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(before, prices), pa.array(after, prices)],
                                         [*batch.schema.names, "before", "after"])


def _step(place: str, initial: str | None, fault: str | None, before: list[int], after: list[int] | None) -> tuple[str, bool, str]:
    """The least letter among the edits on shortest paths from a place, and where it leads."""
    price = before[PLACES.index(place)]
    for edit, cost, here, new in _arcs(place, initial, fault):
        if price == cost + (before if here else after)[PLACES.index(new)]:
            return edit, here, new
    raise AssertionError("prices have not converged")


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, dict | None, str | None, str | None, str]]:
    """Turns in order with their edits: (conversation, turn or None, edit, role after it, text).

    Each conversation ends with a row that has neither turn nor edit.
    """
    last, place = None, ""

    def finish() -> Iterator[tuple[object, None, str | None, str | None, str]]:
        nonlocal place
        while place not in MAY_END:
            edit, _, place = _step(place, None, None, END, None)
            yield last["conv"], None, edit, ROLES[place], ""
        place = ""
        yield last["conv"], None, None, None, ""

    for batch in batches:
        for row in batch.to_pylist():
            if last is not None and row["conv"] != last["conv"]:
                yield from finish()
            last, here = row, True
            while here:
                edit, here, place = _step(place, row["role"][:1], row["fault"], row["before"], row["after"])
                if here:
                    yield row["conv"], None, edit, ROLES[place], ""
            yield row["conv"], row, edit, ROLES[place] if edit == REROLE else row["role"], row["text"]
    if last is not None:
        yield from finish()


def _in_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS_AT_ONCE:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def _repaired(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[dict]:
        turn = 0
        for conv, _, edit, role, text in _edits(batches):
            if edit is None:
                turn = 0
            elif edit != DELETE:
                yield {"conv": conv, "turn": turn, "role": role, "text": text, "edit": edit}
                turn += 1

    return _in_batches(rows(), schema)


def _audited(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[dict]:
        out = None
        for conv, row, edit, role, text in _edits(batches):
            if out is None:
                out = dict.fromkeys(("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"), 0) | {"conv": conv}
                audit, digest, joint, before, last = [], hashlib.sha256(), "", None, None
            if edit is None:
                yield out | {"audit": "".join(audit), "repaired_sha256": digest.hexdigest()}
                out = None
                continue
            audit.append(edit)
            if edit != DELETE:
                digest.update(f"{joint}{role}:{text}".encode())
                joint = "\n"
            if row is None:
                continue
            if before is None:
                out["cost"] = row["before"][0]
            elif before[:1] + row["role"][:1] not in PAIRS:
                out["illegal"] += 1
            before = row["role"]
            if row["fault"]:
                out[row["fault"]] += 1
            if row["turn"] is not None:
                out["gaps"] += max(row["turn"] - last - 1, 0) if last is not None else 0
                last = row["turn"]

    return _in_batches(rows(), schema)


def _priced_turns(turns: DataFrame) -> DataFrame:
    """Turns in order, with their first fault and the prices around them.

    All turns of a conversation pass through one task, one batch at a time.
    """
    told = turns.select(F.col("conv_id").alias("conv"), F.col("turn").cast("bigint").alias("turn"),
                        *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))).repartition("conv")
    seen = F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy("turn"))
    end = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (F.when(end == "", BLANK).when(F.col("seen") > 1, DUPLICATE).when(~end.isin(".", "!", "?"), TRUNCATED))
    told = told.withColumn("seen", seen).withColumn("fault", fault)
    backwards = told.sortWithinPartitions("conv", *(F.col(c).desc() for c in ("turn", "role", "text", "seen")))
    schema = T.StructType([*told.schema.fields, *(T.StructField(c, T.ArrayType(T.LongType())) for c in ("before", "after"))])
    priced = backwards.mapInArrow(_price_turns, schema)
    return priced.repartition("conv").sortWithinPartitions("conv", "turn", "role", "text", "seen")


def _typed(kind: T.DataType, fields: str) -> tuple[T.StructType, pa.Schema]:
    schema = T.StructType([T.StructField("conv", kind), *T.StructType.fromDDL(fields).fields])
    return schema, to_arrow_schema(schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns (``conv_id``, ``turn``, ``role``, ``text``) after the cheapest edits, with the ``edit`` of each.

    Turns are taken in order of ``turn`` (nulls first), equal ones by role and
    text, and numbered anew from 0.  A null role or text counts as one space.
    Blank turns and repeats of an earlier turn's role and text are deleted
    (``D``, 3); others may be kept (``K``, free), deleted, or given the role
    user or assistant (``R``, 2); turns without text may be inserted (``I``, 2).
    A turn that is left but does not end in a full stop, question or
    exclamation mark costs 1 more.  Only a role's first letter tells its kind;
    a turn with an empty role is not kept as it is.  Conversations of which
    nothing is left have no rows.
    """
    schema, arrow = _typed(turns.schema["conv_id"].dataType, "turn bigint, role string, text string, edit string")
    return _priced_turns(turns).mapInArrow(lambda batches: _repaired(batches, arrow), schema).withColumnRenamed("conv", "conv_id")


def audit_conversations(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the cost and letters of its edits, and a hash of the repaired turns.

    ``gaps`` counts turn numbers missing between the smallest and the largest,
    ``blank``, ``duplicate`` and ``truncated`` the first fault of each turn,
    ``illegal`` neighbours whose roles may not follow each other.  The hash
    covers ``role:text`` of the repaired turns, joined by line breaks.  Edits
    are those of ``repair_conversations``.

    With ``ids`` (a column ``conv_id``), every id in it has a row; one without
    turns has zeros, no edits and the hash of nothing.
    """
    counts = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")
    schema, arrow = _typed(turns.schema["conv_id"].dataType, ", ".join(f"{c} bigint" for c in counts) + ", audit string, repaired_sha256 string")
    found = _priced_turns(turns).mapInArrow(lambda batches: _audited(batches, arrow), schema).withColumnRenamed("conv", "conv_id")
    if ids is None:
        return found
    empty = dict.fromkeys(counts, 0) | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return ids.select("conv_id").distinct().join(found, "conv_id", "left").fillna(empty)
