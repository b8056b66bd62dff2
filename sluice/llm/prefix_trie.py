"""The trie of conversations that begin alike, built in sorted shards around a skeleton.

A conversation is a path of turns, each a checksum of 16 bytes, so sorting the
paths puts all that begin alike side by side. The sorted conversations are cut
into shards at sampled ones, the splitters. A node of the trie that reaches over
a cut lies on the path of the splitter there: these nodes are the skeleton, known
to every task in advance. A shard finishes all its other nodes alone and hands
on its share of each skeleton node, and the shares are then added up. So any
number of conversations may begin alike or be the same.

There are about as many shards as conversations in a shard, so both grow with
the square root of the table.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from hashlib import md5, sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.state import settled

MARK = 16
COUNTS = "depth long, n_convs long, n_children long, n_leaves long, saved_tokens long"
NODE = f"conv_id long, parent_conv_id long, parent_key binary, key binary, shard int, ends string, {COUNTS}"


def conversation_paths(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``path`` (its turns' checksums in order) and ``sizes`` (their texts' code points)."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), "turn", role.alias("role"), text.alias("text"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    mark = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))
    marked = rows.select("conv_id", F.struct(place.alias("place"), mark.alias("mark"), F.length("text").cast("long").alias("size")).alias("turn"))
    paths = marked.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    paths = paths.select("conv_id", F.unhex(F.array_join("turns.mark", "")).alias("path"), F.col("turns.size").alias("sizes"))
    if ids is None:
        return paths
    ids = ids.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL").distinct()
    return paths.join(ids, "conv_id", "full").select(
        "conv_id", F.coalesce("path", F.lit(b"")).alias("path"), F.coalesce("sizes", F.array().cast("array<long>")).alias("sizes")
    )


class _Node:
    """A node while its shard is read: counts of the conversations seen here, those of closed children included."""

    __slots__ = ("depth", "size", "new", "parent", "extended", "first", "members", "children", "leaves", "saved", "ends", "key")

    def __init__(self, depth: int, size: int, new: bool, parent: _Node | None, extended: bool = False):
        self.depth, self.size, self.new, self.parent, self.extended = depth, size, new, parent, extended
        self.first, self.members, self.children, self.leaves, self.saved, self.ends, self.key = None, 0, 0, 0, 0, [], None

    def close(self) -> None:
        self.saved += (self.members - self.new) * self.size
        if up := self.parent:
            up.members, up.leaves, up.saved = up.members + self.members, up.leaves + self.leaves, up.saved + self.saved
            if self.first is not None:
                up.first = self.first if up.first is None else min(up.first, self.first)


def _shared_turns(a: bytes, b: bytes) -> int:
    shortest = min(len(a), len(b))
    return next((k for k in range(0, shortest, MARK) if a[k : k + MARK] != b[k : k + MARK]), shortest) // MARK


def shard_nodes(rows: Iterable[tuple[bytes, int, list[int]]], before: tuple[bytes, int, list[int]] | None, final: bool) -> list[_Node]:
    """The nodes that the sorted conversations ``rows`` of one shard touch, children before parents.

    ``before`` is the splitter that the shard follows; ``final`` says that no
    shard comes after. Nodes that other shards may touch as well get a ``key``,
    and their counts are this shard's share.
    """
    path, _, sizes = before or (b"", None, [])
    opened, closed = [_Node(0, 0, before is None, None, extended=bool(path))], []
    for depth, size in enumerate(sizes, 1):
        opened.append(_Node(depth, size, False, opened[-1], extended=depth < len(sizes)))
    carried = set(map(id, opened)) if before else set()

    def leave(depth: int) -> None:
        """Close the nodes deeper than ``depth``: no later conversation has them."""
        while len(opened) > depth + 1:
            node = opened.pop()
            node.leaves += not node.extended
            node.close()
            closed.append(node)

    before_keys = prefix_keys(path) if before else []
    for now, conv_id, sizes in rows:
        shared = _shared_turns(path, now)
        leave(shared)
        for depth in range(shared + 1, len(now) // MARK + 1):
            up = opened[-1]
            up.extended, up.children = True, up.children + 1
            opened.append(_Node(depth, sizes[depth - 1], True, up))
        path, node = now, opened[-1]
        node.members += 1
        node.first = conv_id if node.first is None else min(node.first, conv_id)
        node.ends.append(conv_id)
    if final:
        leave(-1)
    else:
        for node, key in zip(opened, prefix_keys(path)):
            node.key = key
        for node in reversed(opened):
            node.close()
            closed.append(node)
    for node in closed:
        if id(node) in carried:
            node.key = before_keys[node.depth]
    return closed


def prefix_keys(path: bytes) -> list[bytes]:
    """A checksum of each beginning of a path, the empty one first."""
    running = md5()
    keys = [running.digest()]
    for k in range(0, len(path), MARK):
        running.update(path[k : k + MARK])
        keys.append(running.digest())
    return keys


def _digest(ids: list[int]) -> str:
    return sha256(",".join(map(str, ids)).encode()).hexdigest()


def combine_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the shares of each skeleton node; they come sorted by node and shard, so ids of its ends stay in order."""
    rows, done = (row for batch in batches for row in batch.to_pylist()), []
    for key, shares in groupby(rows, itemgetter("key")):
        total, ends, comma = None, sha256(), b""
        for share in shares:
            if share["ends"]:
                ends.update(comma + share["ends"].encode())
                comma = b","
            if total is None:
                total = share
                continue
            firsts = [i for i in (total["conv_id"], share["conv_id"]) if i is not None]
            total["conv_id"] = min(firsts, default=None)
            for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                total[c] += share[c]
        done.append(total | {"ends": ends.hexdigest()})
        if len(done) == 1000:
            yield pa.RecordBatch.from_pylist(done, batch_schema())
            done = []
    yield pa.RecordBatch.from_pylist(done, batch_schema())


def batch_schema() -> pa.Schema:
    types = {"long": pa.int64(), "binary": pa.binary(), "int": pa.int32(), "string": pa.string()}
    return pa.schema([(name, types[kind]) for name, kind in (field.split() for field in NODE.split(", "))])


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of a conversation as a node, with what a cache of shared beginnings would save.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are put in
    order of ``turn`` (null first), then role and text; a null role or text
    counts as empty; rows without ``conv_id`` are left out. ``ids`` may name
    conversations without any turn, which only belong to the root.

    Returns for each node: ``conv_id`` (smallest conversation that begins so),
    ``depth`` in turns, ``parent_conv_id`` (null at the root), ``n_convs``,
    ``n_children``, ``n_leaves`` below it or itself, ``saved_tokens`` (characters
    that conversations in its subtree repeat) and ``ends_sha256``, a digest of the
    ids that end there. Without conversations there is no node.
    """
    spark = turns.sparkSession
    paths = settled(conversation_paths(turns, ids))
    every = max(1, round(paths.count() ** 0.5))
    sampled = paths.where(F.pmod(F.xxhash64("conv_id"), F.lit(every)) == every // 2)
    splitters = sorted((bytes(r.path), r.conv_id, list(r.sizes)) for r in sampled.collect())
    # Each task reads the skeleton from here; it holds about the square root of all conversations.
    skeleton = spark.sparkContext.broadcast(splitters)

    @F.arrow_udf("int")
    def shard_of(paths: pa.Array, ids: pa.Array) -> pa.Array:
        cuts = [s[:2] for s in skeleton.value]
        return pa.array([bisect_left(cuts, at) for at in zip(paths.to_pylist(), ids.to_pylist())], pa.int32())

    def build(group: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        shard, cuts = group[0].as_py(), skeleton.value
        convs = sorted(zip(*(rows.column(c).to_pylist() for c in ("path", "conv_id", "sizes"))), key=lambda r: (r[1] is None, r[:2]))
        convs = [r for r in convs if r[1] is not None]
        out = []
        for n in shard_nodes(convs, cuts[shard - 1] if shard else None, final=shard == len(cuts)):
            up = n.parent
            out.append({
                "conv_id": n.first, "parent_conv_id": up.first if up and up.key is None else None, "parent_key": up.key if up else None,
                "key": n.key, "shard": shard, "ends": ",".join(map(str, n.ends)) if n.key else _digest(n.ends), "depth": n.depth,
                "n_convs": n.members, "n_children": n.children, "n_leaves": n.leaves, "saved_tokens": n.saved,
            })
        return pa.Table.from_pylist(out, batch_schema())

    # The last shard may be empty, but it must close the last splitter's nodes.
    closing = spark.range(1 if splitters else 0).select(
        F.lit(None).cast("long").alias("conv_id"), F.lit(None).cast("binary").alias("path"), F.lit(None).cast("array<long>").alias("sizes"),
        F.lit(len(splitters)).alias("shard"),
    )
    dealt = paths.withColumn("shard", shard_of("path", "conv_id")).union(closing)
    nodes = settled(dealt.groupBy("shard").applyInArrow(build, NODE))
    shares = nodes.where("key IS NOT NULL").repartition("key").sortWithinPartitions("key", "shard")
    whole = settled(shares.mapInArrow(combine_shares, NODE))
    every_node = nodes.where("key IS NULL").union(whole)
    above = whole.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    below = every_node.where("parent_key IS NOT NULL").join(above, "parent_key").withColumn("parent_conv_id", F.col("above"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.col("ends").alias("ends_sha256")]
    return every_node.where("parent_key IS NULL").select(*columns).union(below.select(*columns))
