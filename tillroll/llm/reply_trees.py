"""Format reply trees as conversations: every root-to-leaf path, the best-scored branches first."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.llm.tables import checkpointed

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
# Strings that common chat templates give a meaning; in texts a backslash parts their first sign from the rest.
CONTROLS = (OPEN, CLOSE, "<|", "<s>", "</s>", "<<SYS>>", "<</SYS>>", "[INST]", "[/INST]")

_CONTROL = "|".join(f"{re.escape(c[0])}(?=\\\\*{re.escape(c[1:])})" for c in CONTROLS)
_ESCAPED = "|".join(f"{re.escape(c[0])}\\\\(?=\\\\*{re.escape(c[1:])})" for c in CONTROLS)
_TURN = re.compile(f"{re.escape(OPEN)}([^\\n]*)\\n(.*?){re.escape(CLOSE)}\\n", re.DOTALL)


def escape(text: str) -> str:
    """Text without any control string; ``unescape`` gives the text back."""
    return re.sub(_CONTROL, lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return re.sub(_ESCAPED, lambda m: m[0][0], text)


def escape_role(role: str) -> str:
    """As ``escape``, and on one line, as a role ends with its line."""
    return escape(role).replace("%", "%25").replace("\n", "%0A")


def unescape_role(role: str) -> str:
    return unescape(role.replace("%0A", "\n").replace("%25", "%"))


def format_turns(turns: list[tuple[str, str]], learned: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """One conversation as training text, and the code-point ranges whose loss counts."""
    parts, mask, at = [], [], 0
    for role, text in turns:
        head, body = f"{OPEN}{escape_role(role)}\n", escape(text)
        if role == learned:
            mask.append((at + len(head), at + len(head) + len(body)))
        parts.append(f"{head}{body}{CLOSE}\n")
        at += len(parts[-1])
    return "".join(parts), mask


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    return [(unescape_role(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def tree_paths(messages: DataFrame) -> DataFrame:
    """All pairs of a leaf and a message on its way to the root: ``tree``, ``leaf``, ``node``, ``height``.

    ``messages`` has ``tree``, ``node`` and ``parent``.  Each round joins the
    table of jumps with itself, which doubles their length, so the rounds grow
    with the logarithm of the longest path.  A message whose parent is missing
    is a root; messages that only lead in a circle have no leaf or no root
    and are left out.
    """
    nodes = checkpointed(messages.select("tree", "node", "parent").distinct())
    known = nodes.select("tree", F.col("node").alias("parent")).distinct()
    jumps = nodes.where("node != parent").join(known, ["tree", "parent"]).select("tree", "node", F.col("parent").alias("to"))
    parents = jumps.select("tree", F.col("to").alias("node")).distinct()
    paths = nodes.select("tree", "node").join(parents, ["tree", "node"], "left_anti").select(
        "tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("bigint").alias("height"))
    roots = nodes.select("tree", "node").join(jumps, ["tree", "node"], "left_anti").withColumnRenamed("node", "root")
    largest = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    length = 1
    while length < largest and jumps.head(1):
        further = paths.join(jumps, ["tree", "node"]).select("tree", "leaf", F.col("to").alias("node"), (F.col("height") + length).alias("height"))
        paths = checkpointed(paths.unionByName(further))
        second = jumps.select("tree", F.col("node").alias("to"), F.col("to").alias("beyond"))
        jumps = checkpointed(jumps.join(second, ["tree", "to"]).select("tree", "node", F.col("beyond").alias("to")))
        length *= 2
    rooted = paths.join(roots, (paths.tree == roots.tree) & (paths.node == roots.root), "left_semi").select("tree", "leaf")
    return paths.join(rooted.distinct(), ["tree", "leaf"])


def format_reply_trees(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """One training text per chosen root-to-leaf path.

    ``messages`` has ``tree``, ``node`` (unique in its tree), ``parent`` (null
    for a root), ``role``, ``text`` and ``score``.  A branch scores the mean of
    its messages; with ``branches`` only that many of each tree are kept, ties
    by the leaf's number.  Gives ``tree``, ``leaf``, ``branch`` (from 1),
    ``formatted`` and ``loss`` (code-point ranges of assistant texts, end
    exclusive).  Null roles, texts and trees count as empty, empty and one tree of their own; a
    null score counts as 0.
    """
    kind = messages.schema["tree"].dataType.simpleString()
    leaf = messages.schema["node"].dataType.simpleString()
    known = messages.withColumn("nameless", F.col("tree").isNull())
    known = known.withColumn("tree", F.struct("nameless", F.coalesce(F.col("tree").cast("string"), F.lit("")).alias("name"))).drop("nameless")
    turn = F.struct("height", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    paths = tree_paths(known).join(known.select("tree", "node", "role", "text", "score"), ["tree", "node"])
    whole = paths.groupBy("tree", "leaf").agg(F.sort_array(F.collect_list(turn), asc=False).alias("turns"),
                                              F.avg(F.coalesce("score", F.lit(0.0))).alias("score"))
    ranked = whole.withColumn("branch", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")))
    if branches is not None:
        ranked = ranked.where(F.col("branch") <= branches)
    ranges = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in batch.column("turns").to_pylist()]
            loss = [[{"start": a, "end": b} for a, b in mask] for _, mask in made]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("tree", "leaf", "branch")), pa.array([text for text, _ in made], pa.string()), pa.array(loss, ranges)],
                ["tree", "leaf", "branch", "formatted", "loss"])

    plain = ranked.select(F.when(~F.col("tree.nameless"), F.col("tree.name")).cast(kind).alias("tree"), "leaf", "branch", "turns")
    return plain.mapInArrow(write, f"tree {kind}, leaf {leaf}, branch int, formatted string, loss array<struct<start:bigint,end:bigint>>")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format linear conversations (``conv_id``, ``turn``, ``role``, ``text``) and describe the result.

    Each row answers the one before it, in the order of turns (ties by role
    and text), so a conversation is a tree with one branch.  Everything is read back from
    the formatted text: ``n_turns``, ``turns_sha256`` (hex digest of each
    role, line break, text, line break), ``loss_chars`` and ``loss_sha256``
    (the unescaped text whose loss counts) and ``formatted_chars``.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    nodes = turns.select(F.col("conv_id").alias("tree"), F.row_number().over(order).alias("node"), "role", "text")
    nodes = checkpointed(nodes.withColumns({"parent": F.when(F.col("node") > 1, F.col("node") - 1), "score": F.lit(0.0)}))
    kind = turns.schema["conv_id"].dataType.simpleString()
    digest = lambda text: F.sha2(text, 256)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, masks = batch.column("formatted").to_pylist(), batch.column("loss").to_pylist()
            parsed = [parse_turns(t) for t in texts]
            learned = ["".join(unescape(t[m["start"] : m["end"]]) for m in mask) for t, mask in zip(texts, masks, strict=True)]
            yield pa.RecordBatch.from_pydict({
                "conv_id": batch.column("tree"), "n_turns": pa.array(map(len, parsed), pa.int64()),
                "turns": pa.array(["".join(f"{role}\n{text}\n" for role, text in p) for p in parsed], pa.string()),
                "learned": pa.array(learned, pa.string()), "formatted_chars": pa.array(map(len, texts), pa.int64())})

    back = format_reply_trees(nodes).mapInArrow(
        read, f"conv_id {kind}, n_turns bigint, turns string, learned string, formatted_chars bigint")
    return back.select("conv_id", "n_turns", digest("turns").alias("turns_sha256"), F.char_length("learned").cast("bigint").alias("loss_chars"),
                       digest("learned").alias("loss_sha256"), "formatted_chars")
