"""Conversations from reply trees, written in a chat template with a loss mask.

A tree's messages name the message they answer. Every path from the first
message to one without an answer is a possible conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.state import settled

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Break up ``<|`` with a backslash, so that no text holds a control string; one more where some are there already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role_line(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\-")), F.lit("\n"), F.lit("\\n")))


def _read_role(line: Column) -> Column:
    return F.replace(F.replace(unescape(line), F.lit("\\n"), F.lit("\n")), F.lit("\\-"), F.lit("\\"))


def reply_paths(messages: DataFrame) -> DataFrame:
    """All paths from a leaf up to its root: ``tree``, ``leaf``, ``node``, ``height`` (steps above the leaf).

    ``messages`` has ``tree``, ``node`` and ``parent``; a message whose parent is
    null or missing is a root. Each self-join doubles the distance covered, so a
    tree of n messages takes log2(n) joins at most. Messages that answer each
    other in a circle have no root and are left out.
    """
    nodes = settled(messages.select("tree", "node", "parent"))
    parents = nodes.select("tree", F.col("parent").alias("node")).where("node is not null").distinct()
    upward = nodes.join(parents.join(nodes, ["tree", "node"], "left_semi").withColumnRenamed("node", "parent"), ["tree", "parent"])
    upward = upward.select("tree", "node", F.col("parent").alias("above"))
    roots = nodes.join(upward, ["tree", "node"], "left_anti").select("tree", "node")
    paths = nodes.join(parents, ["tree", "node"], "left_anti").select("tree", F.col("node").alias("leaf"), "node", F.lit(0).alias("height"))
    largest = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    for k in range((largest - 1).bit_length() if largest else 0):
        further = paths.join(upward, ["tree", "node"]).select("tree", "leaf", F.col("above").alias("node"), F.col("height") + (1 << k))
        paths = settled(paths.union(further))
        second = upward.select("tree", F.col("node").alias("above"), F.col("above").alias("top"))
        upward = settled(upward.join(second, ["tree", "above"]).select("tree", "node", F.col("top").alias("above")))
    complete = paths.join(roots, ["tree", "node"], "left_semi").select("tree", "leaf").distinct()
    return paths.join(complete, ["tree", "leaf"], "left_semi").select("tree", "leaf", "node", "height")


def format_branches(messages: DataFrame, best: int = 1, learn_role: str = "assistant") -> DataFrame:
    """Write the ``best`` branches of each tree as conversations.

    ``messages`` has ``tree``, ``node``, ``parent``, ``role``, ``text`` and
    ``score``; ``tree`` and ``node`` together are unique and not null. Branches
    rank by their mean score (null counts as 0), then the longer one, then the
    smaller leaf. Returns one row per branch: ``tree``, ``leaf``, ``rank``,
    ``chat`` (the conversation) and ``loss_spans``, the places of the texts
    said by ``learn_role`` as ``start`` (from 0) and ``length`` in characters.
    Null roles and texts count as empty.
    """
    said = messages.select("tree", "node", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")), F.coalesce("score", F.lit(0.0)).alias("score"))
    turns = reply_paths(messages).join(said, ["tree", "node"])
    start = F.concat(F.lit(TURN_START), _role_line(F.col("role")), F.lit("\n"))
    body = escape(F.col("text"))
    downward = Window.partitionBy("tree", "leaf").orderBy(F.col("height").desc())
    turns = (
        turns.withColumn("_start", F.length(start))
        .withColumn("_body", F.length(body))
        .withColumn("_turn", F.concat(start, body, F.lit(TURN_END)))
        .withColumn("_end", F.sum(F.length("_turn")).over(downward))
    )
    turn = F.struct(
        F.col("_end").alias("end"),
        F.col("_turn").alias("turn"),
        (F.col("role") == learn_role).alias("learn"),
        (F.col("_end") - F.length("_turn") + F.col("_start")).alias("start"),
        F.col("_body").alias("length"),
    )
    branches = turns.groupBy("tree", "leaf").agg(F.sort_array(F.collect_list(turn)).alias("turns"), F.avg("score").alias("score"))
    order = Window.partitionBy("tree").orderBy(F.col("score").desc(), F.size("turns").desc(), "leaf")
    ranked = branches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    spans = F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: F.struct(t["start"].alias("start"), t["length"].cast("long").alias("length")))
    return ranked.select("tree", "leaf", "rank", F.array_join("turns.turn", "").alias("chat"), spans.alias("loss_spans"))


def read_turns(chat: Column) -> Column:
    """The turns of a written conversation, as an array of ``role`` and ``text``."""
    written = F.filter(F.split(chat, r"<\|im_end\|>\n"), lambda t: t.startswith(TURN_START))
    first_line = lambda t: F.substring_index(t, "\n", 1)
    return F.transform(
        written,
        lambda t: F.struct(
            _read_role(F.substring(first_line(t), F.lit(len(TURN_START) + 1), F.length(t))).alias("role"),
            unescape(F.substring(t, F.length(first_line(t)) + 2, F.length(t))).alias("text"),
        ),
    )


def read_loss_text(chat: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, in order."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(chat, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def turns_as_replies(rows: DataFrame, tree: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Plain conversations as trees of one branch: each row answers the one before it.

    Rows are ordered by turn, then role, then text, nulls first; rows that
    repeat are turns of their own.
    """
    order = Window.partitionBy("tree").orderBy("turn", "role", "text")
    named = rows.select(F.col(tree).alias("tree"), F.col(turn).alias("turn"), "role", "text", F.lit(0.0).alias("score"))
    numbered = named.withColumn("node", F.row_number().over(order).cast("long"))
    return numbered.withColumn("parent", F.when(F.col("node") > 1, F.col("node") - 1))


def chat_digests(rows: DataFrame) -> DataFrame:
    """Format conversations (``conv_id``, ``turn``, ``role``, ``text``), read them back, and digest what is read."""
    chats = format_branches(turns_as_replies(rows)).withColumn("turns", read_turns(F.col("chat")))
    chats = chats.withColumn("loss", read_loss_text(F.col("chat"), F.col("loss_spans")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return chats.select(
        F.col("tree").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        digest(lines).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        digest(F.col("loss")).alias("loss_sha256"),
        F.length("chat").cast("long").alias("formatted_chars"),
    )
