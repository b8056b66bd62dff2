"""Groups of documents whose sets of word shingles overlap, found with signature trees.

Two documents link when their sets' Jaccard similarity reaches a threshold;
a group is everything reachable over links. The steps:

1. Documents with equal sets become one class, so copies cost one row each.
2. Classes that share all ``ROWS`` min-hash values of one of ``BANDS`` bands may
   link. Two sets at similarity 0.75 share no band with probability
   ``(1 - 0.75 ** 5) ** 60``, about 9 in 100 million; at 0.2 they share one
   with probability 0.02, so sets that are only somewhat alike don't form
   chains. Connected classes form a neighbourhood, and only neighbourhoods are
   read again.
3. Each neighbourhood is joined with itself by a pair of signature trees
   (``tree_links``) on exact sets. Neighbourhoods beyond a size are cut into
   blocks, every two of which meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.blocks import comparison_blocks
from sluice.llm.components import components
from sluice.llm.state import settled
from sluice.llm.words import mix, series, shingle_sets, slices

BANDS, ROWS = 60, 5
LEAF, FANOUT = 16, 8

# A comparison task holds two blocks, each of about this many classes or characters at most.
BLOCK_CLASSES, BLOCK_CHARS = 2000, 1 << 23


class Node:
    """Some sets of a tree: their joint bitmap, the range of their sizes, and what lies below."""

    __slots__ = ("bits", "children", "high", "low", "rows", "slack")

    def __init__(self, rows, low, high, bits, slack, children=()):
        self.rows, self.low, self.high, self.bits, self.slack, self.children = rows, low, high, bits, slack, children


def signature_tree(sets: list[np.ndarray], rows: np.ndarray, bitmaps: np.ndarray, slack: np.ndarray) -> Node:
    """A tree over the sets ``rows``, ordered by size so that each node spans a narrow range."""
    sizes = np.array([len(sets[r]) for r in rows])
    rows = rows[np.argsort(sizes, kind="stable")]
    level = []
    for k in range(0, len(rows), LEAF):
        own = rows[k : k + LEAF]
        bits = np.bitwise_or.reduce(bitmaps[own], axis=0)
        level.append(Node(own, len(sets[own[0]]), len(sets[own[-1]]), bits, slack[own].max()))
    while len(level) > 1:
        groups = [level[k : k + FANOUT] for k in range(0, len(level), FANOUT)]
        level = [
            Node(
                np.concatenate([n.rows for n in g]),
                g[0].low,
                g[-1].high,
                np.bitwise_or.reduce([n.bits for n in g], axis=0),
                max(n.slack for n in g),
                g,
            )
            for g in groups
        ]
    return level[0]


def set_bitmaps(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """A bitmap of each set's hashed members, and by how many members it falls short of one bit for each."""
    width = 1 << int(np.clip(2 * max(map(len, sets)), 256, 1 << 14) - 1).bit_length()
    bitmaps = np.zeros((len(sets), width // 64), np.uint64)
    for k, members in enumerate(sets):
        flags = np.zeros(width, np.uint8)
        flags[(members & np.uint64(width - 1)).astype(np.int64)] = 1
        bitmaps[k] = np.packbits(flags).view(np.uint64)
    sizes = np.array([len(s) for s in sets])
    return bitmaps, sizes - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)


def tree_links(sets: list[np.ndarray], percent: int, parts: np.ndarray | None = None) -> np.ndarray:
    """For each set, the first position in its connected group.

    Sets A and B link when ``100 * |A & B| >= percent * |A | B|``. With
    ``parts``, only sets of different parts are compared. The trees are walked
    from the top; a pair of nodes goes unopened when their size ranges don't
    fit, when their common bits allow too small an overlap, or when all below
    them is one group already. Each remaining pair is decided on the sets.
    """
    group = np.arange(len(sets))
    bitmaps, slack = set_bitmaps(sets)
    if parts is None or parts.min() == parts.max():
        tree = signature_tree(sets, np.arange(len(sets)), bitmaps, slack)
        todo = [(tree, tree)]
    else:
        todo = [tuple(signature_tree(sets, np.flatnonzero(parts == p), bitmaps, slack) for p in np.unique(parts))]
    sizes = np.array([len(s) for s in sets])
    while todo:
        a, b = todo.pop()
        if a is not b:
            if 100 * a.high < percent * b.low or 100 * b.high < percent * a.low:
                continue
            common = int(np.bitwise_count(a.bits & b.bits).sum()) + min(a.slack, b.slack)
            if (100 + percent) * common < percent * (a.low + b.low):
                continue
        met = group[a.rows[0]]
        if (group[a.rows] == met).all() and (a is b or (group[b.rows] == met).all()):
            continue
        if a.children or b.children:
            if a is b:
                todo += [(x, y) for k, x in enumerate(a.children) for y in a.children[k:]]
            else:
                todo += [(x, y) for x in a.children or [a] for y in b.children or [b]]
            continue
        for k, x in enumerate(a.rows):
            others = a.rows[k + 1 :] if a is b else b.rows
            others = others[group[others] != group[x]]
            if not len(others):
                continue
            common = np.bitwise_count(bitmaps[others] & bitmaps[x]).sum(axis=1, dtype=np.int64)
            common += np.minimum(slack[others], slack[x])
            for y in others[(100 + percent) * common >= percent * (sizes[others] + sizes[x])]:
                if group[x] == group[y]:
                    continue
                both = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                if 100 * both >= percent * (sizes[x] + sizes[y] - both):
                    low, high = sorted((group[x], group[y]))
                    group[group == high] = low
    return group


_FACTORS = (series(BANDS * ROWS, 11) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_BANDS = series(BANDS, 12)


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One key for each set and band; sets with equal least values throughout a band have the same key."""
    least = np.zeros((len(sets), BANDS * ROWS), np.uint32)
    for k, members in enumerate(sets):
        if len(members):
            short = (members >> np.uint64(32)).astype(np.uint32)
            least[k] = np.min([(short[m : m + 128, None] * _FACTORS).min(axis=0) for m in range(0, len(short), 128)], axis=0)
    keys = np.zeros((len(sets), BANDS), np.uint64)
    for row in range(ROWS):
        keys = mix(keys + least[:, row::ROWS])
    return mix(keys + _BANDS)


def _signatures(width: int):
    """Per document: size and digest of its set, and one key for each band."""

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                sets = shingle_sets(batch.column("text"), width)
                digests = np.array([(members.sum(), mix(members).sum()) for members in sets], np.uint64).view(np.int64)
                keys = band_keys(sets).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(digests[:, 0]),
                        pa.array(digests[:, 1]),
                        pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, np.int32), keys.ravel()),
                    ],
                    ["id", "n_shingles", "digest", "digest2", "keys"],
                )

    return signatures


def jaccard_groups(docs: DataFrame, row_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 75) -> DataFrame:
    """Group documents by shared shingles of ``width`` words.

    Returns ``row_id``, ``n_shingles`` (size of the document's set) and
    ``component_id`` (smallest id reachable over links, its own included), one
    row per row of ``docs``. Letters A-Z count as lower case. A text shorter
    than ``width`` words has its whole sequence as its only shingle. Null and
    empty texts have no shingle and link with nothing. A row without an id
    belongs to the group of its exact copies, or has a null ``component_id``.
    Rows that repeat an id are one document with several texts. Other columns
    of ``docs`` aren't read.
    """
    rows = docs.select(F.col(row_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    signed = settled(
        rows.mapInArrow(_signatures(width), "id long, n_shingles long, digest long, digest2 long, keys array<long>")
    )
    same = ["n_shingles", "digest", "digest2"]
    known = signed.where("n_shingles > 0 and id is not null")
    classes = known.groupBy(*same).agg(F.min("id").alias("class"))
    # Equal sets have equal keys, so any copy's will do. Dealt by key once, for the minimum and for the join.
    keyed = known.join(classes, same).where("id = class").select("class", F.explode("keys").alias("key")).repartition("key")
    first = keyed.groupBy("key").agg(F.min("class").alias("first"), F.max("class").alias("last")).where("first < last").drop("last")
    near = components(keyed.join(first, "key").where("class != first").select("class", "first"))
    members = near.union(near.select("component", "component").distinct()).toDF("id", "near")
    blocks = comparison_blocks(
        rows.join(members, "id").withColumn("chars", F.length("text")), "near", "id", BLOCK_CLASSES, "chars", BLOCK_CHARS
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        sets = shingle_sets(pa.array(group["text"], pa.large_string()), width)
        found = tree_links(sets, percent, group["part"].to_numpy())
        ids = group["id"].to_numpy()
        linked = found != np.arange(len(found))
        return pd.DataFrame({"id": ids[linked], "other": ids[found[linked]]})

    links = blocks.groupBy("near", "left", "right").applyInPandas(compare, "id long, other long")
    groups = components(links)
    return (
        signed.select("id", *same)
        .join(classes, same, "left")
        .join(groups.withColumnRenamed("node", "class"), "class", "left")
        .select(F.col("id").alias(row_id), "n_shingles", F.coalesce("component", "class", "id").alias("component_id"))
    )
