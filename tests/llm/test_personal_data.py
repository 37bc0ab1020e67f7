"""Personal data: plain kinds against whole regular expressions, labelers by their estimates.

All addresses, numbers and codes here are made up for the tests.
"""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.llm.personal_data import KINDS, estimate, find_personal_data, mask_personal_data, plain_spans, proposed_spans

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def by_hand(text):
    digits = lambda s: re.sub("[^0-9]", "", s)

    def card(s):
        d = [int(c) for c in digits(s)][::-1]
        return 13 <= len(d) <= 19 and (sum(d[::2]) + sum(sum(divmod(2 * x, 10)) for x in d[1::2])) % 10 == 0

    checks = (EMAIL, lambda s: True), (IP, lambda s: all(int(p) <= 255 for p in s.split("."))), (CARD, card), \
             (PHONE, lambda s: 9 <= len(digits(s)) <= 15)
    return [(k, *m.span()) for k, (pattern, good) in enumerate(checks) for m in re.finditer(pattern, text) if good(m[0])]


TEXTS = [None, "", "no data", "é a.b@c-d.example.com, x@@y.z@w.v x@a.b@c.d", "1.2.3.4.5.6.7.8 and 256.1.1.1 0000001.2.3.004",
         "4111 1111-1111 1111 4111111111111112", "+1 (555) 010-9999 +12 +49 30 1234 56789", "٣ 1.2.3.4",
         'token = "deadbeef0123456789abcdef0123456789abcdef" ok', "9" * 5000 + " " + "a" * 5000]


def test_plain_kinds_match_the_patterns():
    for text in TEXTS:
        assert plain_spans(text or "") == by_hand(text or ""), text


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="ab1200459.@+-% ()é", max_size=50))
def test_plain_kinds_match_on_any_text(text):
    assert plain_spans(text) == by_hand(text)


def test_reliability_is_recovered_without_labels():
    rng = np.random.default_rng(1)
    truth, right = rng.random(20000) < 0.4, np.array([0.95, 0.8, 0.65])
    votes = np.where((rng.random((20000, 3)) < right) == truth[:, None], 1, -1) * (rng.random((20000, 3)) < 0.9)
    patterns, which, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    likely, found = estimate(patterns, counts.astype(float), 300)
    assert np.abs(found - right).max() < 0.06
    assert np.mean((likely[which.reshape(-1)] > 0.5) == truth) > 0.9


def test_long_codes_are_proposed_whole():
    for code in ("Ab3_" * 100, "x" * 150 + "7" + "y" * 20, "k9" * 50_000):
        assert [s[:3] for s in proposed_spans(f"key: {code}.", [])] == [(KINDS.index("secret"), 5, 5 + len(code))]
    assert proposed_spans("letters-" * 100, []) == []


def test_long_spelled_out_addresses_are_proposed_whole():
    address = "very.long.name." * 5 + "x (at) " + "host-" * 12 + "a (dot) org"
    assert [s[1:3] for s in proposed_spans(f"or {address}!", [])] == [(3, 3 + len(address))]


def test_proposed_spans_keep_apart_from_all_others():
    """Made-up numbers, some of them inside plain spans that overlap each other."""
    text = "+1 (020 555 1234) 030-555-1234 " * 3 + "020 555 9999"
    plain = [(3, 0, 12), (2, 8, 17), (3, 40, 45)]
    spans = sorted(s[1:3] for s in proposed_spans(text, plain))
    assert spans and all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
    assert not any(a < end and start < b for start, end in spans for _, a, b in plain)
    many = "020 555 1234, " * 40_000
    assert len(proposed_spans(many, [])) == 40_000


def test_long_codes_are_masked(spark):
    texts = [f'token = "{k:0342x}"' for k in range(10**400, 10**400 + 50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert {r.text for r in mask_personal_data(docs).collect()} == {'token = "[SECRET]"'}


def test_spans_and_masks(spark):
    texts = TEXTS + [f'say token = "{k:040x}" here' for k in range(10**40, 10**40 + 50)] + ["x-ray " * 5 + "abcdefghijklmnopqrstuvwxyz-1"]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id int, text string, spans string")
    found = {r.doc_id: r.spans for r in find_personal_data(docs).collect()}
    for i, text in enumerate(texts):
        assert [(KINDS.index(s.kind), s.start, s.end) for s in found[i] if s.plain] == by_hand(text or "")
    assert [s.kind for s in found[8]] == ["secret"]
    masked = mask_personal_data(docs)
    assert masked.schema == docs.schema
    after = {r.doc_id: r.text for r in masked.collect()}
    assert after[8] == 'token = "[SECRET]" ok' and after[0] is None and after[2] == texts[2]
    assert all(not by_hand(t) for t in after.values() if t)
    assert find_personal_data(docs.limit(0)).count() == 0
