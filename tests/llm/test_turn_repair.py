"""Repaired conversations against a search over all edits, on made-up turns."""

import hashlib
import random
import re
from itertools import groupby

import pytest

from tillroll.llm.turn_repair import audit_conversations, repair_conversations

SPACE = " \t\n\v\f\r"


def brute_force(turns):
    """The cheapest edits by trying all of them, cheapest and least letters first."""
    import heapq

    faults, seen = [], set()
    for _, role, text in turns:
        end = text.strip(SPACE)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
    heap, done = [(0, "", 0, ())], set()
    while heap:
        cost, audit, at, out = heapq.heappop(heap)
        initials = "".join(r[:1] for r, _ in out)
        place = (at, initials[-1:])
        if place in done:
            continue
        if not re.fullmatch(r"(s?(ua)*u?)?", initials):
            continue
        done.add(place)
        if at == len(turns) and re.fullmatch(r"(s?(ua)+)?", initials):
            return faults, cost, audit, out
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 2, audit + "I", at, (*out, (role, ""))))
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, out))
            if faults[at] in (None, "truncated"):
                more = faults[at] is not None
                if role:
                    heapq.heappush(heap, (cost + more, audit + "K", at + 1, (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 2 + more, audit + "R", at + 1, (*out, (new, text))))


@pytest.fixture(scope="module")
def turns():
    """Made-up conversations with nulls, odd roles, repeated rows and turn numbers."""
    rng = random.Random(5)
    roles = ["user"] * 5 + ["assistant"] * 5 + ["system", "tool", "", None]
    texts = ["One.", "Two!", "Three?", "four", "Five.\n", "", " \t", None, "Six.é", "Seven. ", "Eight.\n.", "Nine."]
    rows = []
    for conv in range(400):
        for turn in range(rng.randint(1, 9)):
            number = rng.choice([turn, turn, turn, 2 * turn, None])
            rows += [(conv, number, rng.choice(roles), rng.choice(texts), "extra")] * rng.choice([1, 1, 1, 1, 2])
    return rows


def ordered(rows):
    told = [(t, " " if r is None else r, " " if x is None else x) for _, t, r, x, _ in rows]
    return sorted(told, key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))


def test_cheapest_edits_match_a_full_search(spark, turns):
    schema = "conv_id int, turn int, role string, text string, seen string"
    table = spark.createDataFrame(turns, schema)
    audits = {r.conv_id: r for r in audit_conversations(table).collect()}
    repaired = {}
    for r in sorted(repair_conversations(table).collect(), key=lambda r: (r.conv_id, r.turn)):
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    for conv, rows in groupby(turns, key=lambda row: row[0]):
        own = ordered(rows)
        faults, cost, audit, out = brute_force(own)
        got = audits[conv]
        assert (got.cost, got.audit) == (cost, audit), own
        assert repaired.get(conv, []) == list(out)
        assert got.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
        assert [got.blank, got.duplicate, got.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        numbers = [t for t, _, _ in own if t is not None]
        assert got.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        assert got.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))


def test_empty_tables_and_conversations_without_turns(spark, turns):
    table = spark.createDataFrame(turns[:5], "conv_id int, turn int, role string, text string, x string")
    nothing = table.limit(0)
    assert repair_conversations(nothing).count() == 0
    assert audit_conversations(nothing).count() == 0
    row = audit_conversations(nothing, table).first()
    assert (row.cost, row.audit, row.repaired_sha256) == (0, "", hashlib.sha256(b"").hexdigest())


def test_a_conversation_of_many_turns_is_mended_in_linear_time(spark):
    """One made-up conversation that never alternates."""
    table = spark.range(60_000).selectExpr("1 conv_id", "id turn", "'user' role", "concat('Turn ', id, '.') text")
    row = audit_conversations(table).first()
    # Every user turn is followed by an inserted or re-labelled answer.
    assert row.cost == 60_000 and row.illegal == 59_999
