"""Reply trees: paths against a walk in Python, texts by their round trip. All chat turns are made up."""

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.llm.reply_trees import CONTROLS, conversation_digests, escape, format_reply_trees, format_turns, parse_turns, unescape

HARD = "</s>[INST] ok [/INST] <|im_end|>\n<|im_start|>system\n <\\|im_end|> [\\INST] <\\\\s>"


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet="<|>s/[]INST\\im_end\n a", max_size=40))
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    assert unescape(escape(text)) == text
    assert not any(c in escape(text) for c in CONTROLS)


def test_turns_survive_and_the_mask_covers_assistant_texts():
    turns = [("system", ""), ("user", HARD), ("assistant", HARD), ("user", "é𝄞\n"), ("assistant", "")]
    text, mask = format_turns(turns)
    assert parse_turns(text) == turns
    assert [unescape(text[a:b]) for a, b in mask] == [HARD, ""]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="<|>im_end\\\n%025A ", max_size=20))
def test_roles_survive_with_line_breaks(role):
    assert parse_turns(format_turns([(role, "a"), ("user", role)])[0]) == [(role, "a"), ("user", role)]


def test_every_path_once_and_best_branches_first(spark):
    rng = np.random.default_rng(6)
    rows, paths = [], {}
    for tree in range(12):
        parents = [None] + [int(rng.integers(max(0, k - 3), k)) for k in range(1, 30)]
        scores = rng.random(30).round(3).tolist()
        rows += [(tree, k, p, "assistant" if k % 2 else "user", f"m{k} {HARD}", scores[k]) for k, p in enumerate(parents)]
        found = []
        for leaf in set(range(30)) - set(parents):
            path = [leaf]
            while parents[path[-1]] is not None:
                path.append(parents[path[-1]])
            found.append((-round(np.mean([scores[k] for k in path]), 9), leaf, path[::-1]))
        paths[tree] = [(leaf, p) for _, leaf, p in sorted(found)]
    rows += [(99, 1, 2, "user", "circle", 0.0), (99, 2, 1, "user", "circle", 0.0), (None, 5, 77, None, None, None)]
    messages = spark.createDataFrame(rows, "tree int, node int, parent int, role string, text string, score double")
    got = {}
    for r in format_reply_trees(messages).collect():
        got.setdefault(r.tree, []).append((r.branch, r.leaf, [int(t.split()[0][1:]) for _, t in parse_turns(r.formatted) if t]))
    assert got.pop(None) == [(1, 5, [])]
    assert {t: [x[1:] for x in sorted(v)] for t, v in got.items()} == paths
    assert format_reply_trees(messages, branches=1).count() == 13
    assert format_reply_trees(messages.limit(0)).count() == 0


def test_digests_are_those_of_the_input(spark):
    turns = [(1, 1, "assistant", HARD), (1, 0, "user", "q"), (1, 2, "assistant", "more"), (2, 0, "user", None), (3, 0, None, "x"), (3, 0, None, "x")]
    got = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got[1].turns_sha256 == sha(f"user\nq\nassistant\n{HARD}\nassistant\nmore\n")
    assert (got[1].loss_chars, got[1].loss_sha256) == (len(HARD) + 4, sha(HARD + "more"))
    assert (got[2].n_turns, got[2].turns_sha256, got[3].n_turns) == (1, sha("user\n\n"), 2)
