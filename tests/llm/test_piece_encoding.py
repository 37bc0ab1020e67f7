"""Piece encoding: best segmentations against a plain search, exact round trips."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tillroll.llm.piece_encoding import MODEL_FILE, PieceModel, decode_pieces, encode_pieces

PIECES = [b"a", b"b", b" ", b" a", b"ab", b"ba", b"aab", b" abba", b"  ", "é".encode(), "éa".encode(), b"abab"]
SCORES = [-3.0, -3.5, -2.0, -4.0, -4.1, -5.2, -7.7, -9.9, -2.5, -3.0, -6.5, -8.0]


@pytest.fixture(scope="module")
def small():
    texts = [bytes([b]) for b in range(256)] + PIECES
    scores = np.array([0.0] * 256 + SCORES)
    return PieceModel(texts, scores, np.arange(256, 256 + len(PIECES)), np.arange(256))


def best_score(model, text):
    data, best = b" " + text.encode(), [0.0]
    for end in range(1, len(data) + 1):
        options = [best[end - 1] + model.scores[data[end - 1]]]
        options += [best[end - len(p)] + s for p, s in zip(PIECES, SCORES, strict=True) if data[:end].endswith(p) and len(p) <= end]
        best.append(max(options))
    return best[-1]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet="aab é\n▁", max_size=30), max_size=5))
def test_finds_the_best_pieces_and_restores_the_text(small, texts):
    ids, first = small.encode(pa.array(texts, pa.string()))
    assert small.decode(ids, first).to_pylist() == texts
    for text, a, b in zip(texts, first[:-1], first[1:], strict=True):
        if text:
            assert np.isclose(small.scores[ids[a:b]].sum(), best_score(small, text))


def test_public_model_restores_everything(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    texts = [None, "", " ", "Hello  world", "\n\n a\tb", "▁ literal ▁ mark", "日本語 😀 \x00 ñ", "x" * 3000, "the end " * 5000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, piece_ids int")
    encoded = encode_pieces(docs)
    assert encoded.columns == ["doc_id", "text", "piece_ids", "piece_ids_"]
    rows = {r.doc_id: r for r in decode_pieces(encoded, ids_col="piece_ids_").collect()}
    assert [rows[i].decoded for i in range(len(texts))] == [t or "" for t in texts]
    own = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    for i, text in enumerate(texts):
        assert "▁" in (text or "") or rows[i].piece_ids_ == own.encode(text or "")
    assert encode_pieces(docs.limit(0)).count() == 0


def test_long_runs_without_spaces_equal_the_library():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    rng = np.random.default_rng(5)
    signs = {"base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", "kanji": "日本語中文字一二三人大小", "two": "ab",
             "mixed": "the日éin😀gs"}
    texts = ["".join(rng.choice(list(s), n)) for s in signs.values() for n in (150, 199, 200, 201, 5000)] + ["aaaa" * 5000]
    texts += [t + "\n" + t for t in texts[:3]]
    ids, first = PieceModel.load(path).encode(pa.array(texts, pa.string()))
    own = SentencePieceProcessor(model_file=path)
    assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:], strict=True)] == own.encode(texts)
