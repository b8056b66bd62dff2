"""The conversation trie against one built from all conversations in plain Python."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

from sluice.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn int, role string, text string"


def brute_trie(rows, ids=()):
    convs = defaultdict(list, {i: [] for i in ids})
    for conv, turn, role, text in rows:
        if conv is not None:
            convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(convs):
        path = tuple(t[2:] for t in sorted(convs[conv]))
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
        ends[path].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in sorted(members, key=len, reverse=True):
        leaves[path] += not children[path]
        saved[path] += (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
        if path:
            up = path[:-1]
            children[up], leaves[up], saved[up] = children[up] + 1, leaves[up] + leaves[path], saved[up] + saved[path]
    return sorted(
        (len(p), m[0], members[p[:-1]][0] if p else -1, len(m), children[p], leaves[p], saved[p], sha256(",".join(map(str, ends[p])).encode()).hexdigest())
        for p, m in members.items()
    )


def found(frame):
    return sorted(
        (r.depth, r.conv_id, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256)
        for r in frame.collect()
    )


def test_trie_matches_plain_python(spark):
    rng = random.Random(2)
    # Made-up turns, few of them, so that conversations begin alike; a third of all are the same one.
    texts = ["hi", "é🎉", "", None, "user", "a longer answer"]
    rows = [(c, t, rng.choice(["user", None]), rng.choice(texts)) for c in range(250) for t in range(rng.randint(1, 6))]
    rows += [(c, t, "user", "same") for c in range(1000, 1130) for t in (2, 1)]
    rows += [(5000, t, "user", f"turn {t}") for t in range(300)]
    rows += [(-7, None, "user", "x"), (-7, 1, None, None), (-7, 1, None, None), (None, 1, "user", "lost")]
    ids = spark.createDataFrame([(9000,), (9001,), (0,), (None,)], "conv_id long")
    assert found(prefix_trie(spark.createDataFrame(rows, TURNS), ids)) == brute_trie(rows, [9000, 9001])


def test_small_and_empty_tables(spark):
    one = spark.createDataFrame([(3, 1, "user", "hi")], TURNS).selectExpr("*", "1 AS depth", "'x' AS key")
    assert found(prefix_trie(one)) == brute_trie([(3, 1, "user", "hi")])
    assert prefix_trie(one.where("false")).count() == 0
