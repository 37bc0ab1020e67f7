"""The stages in order on a small made-up corpus: each one's decisions take effect, clean texts pass unchanged."""

import os

import numpy as np
import pytest

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rng = np.random.default_rng(7)
    say = lambda n, mark="": " ".join(f"w{k}{mark}" for k in rng.integers(0, 400, n))
    item, copied = say(30), say(90)
    texts = [say(60, "***" if k % 5 == 0 else "") for k in range(500)]
    labels = [(k, int(k % 5 > 0), 0) for k in range(0, 500, 2)]
    texts += [copied, copied, f"{say(20)} {item} {say(20)}", f"{say(30)} mail a.b@example.com now {say(30)}", None, ""]
    rows = [(k, t, "en", "s", len(t or "")) for k, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "text", "lang", "source", "n_chars", "piece_ids"]
    left = {r.doc_id: r for r in result.collect()}
    assert len({500, 501} & set(left)) == 1 and len({504, 505} & set(left)) == 1
    assert item not in left[502].text and left[502].n_chars == len(left[502].text)
    assert "[EMAIL]" in left[503].text and "example" not in left[503].text
    clean = [k for k in range(500) if k % 5]
    assert np.mean([k in left and left[k].text == texts[k] for k in clean]) > 0.97
    assert np.mean([k in left for k in range(0, 500, 5)]) < 0.03
