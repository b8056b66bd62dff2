"""Near-duplicate embeddings, found with cross-polytope hashing and verified by cosine.

A vector is rotated at random three times over by random signs and a fast
Hadamard transform; the axis it then lies closest to, with its sign, is a hash.
``DEPTH`` hashes form a bucket's name, and there are ``TABLES`` sets of buckets.
Each vector enters its own bucket and the next most likely ones. Vectors in a
common bucket are compared to find the groups that links connect; within each
group, every two vectors are then compared once to count the links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.blocks import comparison_blocks
from sluice.llm.components import components
from sluice.llm.state import settled

TABLES, DEPTH, PROBES = 16, 3, 3
BLOCK_VECTORS = 1500

# Small blocks are compared together, about this many rows in one task's group.
POOL_ROWS = 20_000
# Cosines computed at once.
CELLS = 1 << 21


def hadamard(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row; the row length is a power of two."""
    width, step = x.shape[1], 1
    while step < width:
        x = x.reshape(len(x), -1, 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(len(x), width)
        step *= 2
    return x / np.sqrt(width)


@lru_cache(maxsize=TABLES * DEPTH)
def rotation(width: int, seed: int) -> np.ndarray:
    """A pseudo-random rotation as a matrix: random signs and a Hadamard transform, three times."""
    x = np.eye(width)
    for signs in np.random.default_rng(seed).choice([-1.0, 1.0], (3, width)):
        x = hadamard(x * signs)
    return x


def bucket_codes(x: np.ndarray, table: int) -> np.ndarray:
    """The buckets that each row of ``x`` enters in one table, likeliest first.

    The nearest axis names a hash. A probe takes the second nearest in place of
    one hash, where the two are closest in length.
    """
    width = x.shape[1]
    best, runner_up, gaps = [], [], []
    for d in range(DEPTH):
        turned = x @ rotation(width, table * DEPTH + d)
        two = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
        size = np.abs(np.take_along_axis(turned, two, 1))
        order = np.argsort(-size, axis=1, kind="stable")
        two, size = np.take_along_axis(two, order, 1), np.take_along_axis(size, order, 1)
        code = 2 * two + (np.take_along_axis(turned, two, 1) < 0)
        best.append(code[:, 0])
        runner_up.append(code[:, 1])
        gaps.append(size[:, 0] - size[:, 1])
    places = (2 * width) ** np.arange(DEPTH)
    own = (np.stack(best, 1) * places).sum(1)
    swapped = own[:, None] + (np.stack(runner_up, 1) - np.stack(best, 1)) * places
    order = np.argsort(np.stack(gaps, 1), axis=1, kind="stable")[:, : PROBES - 1]
    return np.column_stack([own, np.take_along_axis(swapped, order, 1)]) + table * (2 * width) ** DEPTH


def _buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        # Vectors of another length can't be near; each length is hashed by itself.
        lengths = batch["vector"].map(len)
        for length, rows in batch.groupby(lengths):
            x = np.stack(rows["vector"])
            x = np.pad(x / np.linalg.norm(x, axis=1, keepdims=True), ((0, 0), (0, (1 << int(length - 1).bit_length()) - length)))
            codes = np.concatenate([bucket_codes(x, t) for t in range(TABLES)], axis=1)
            yield pd.DataFrame({"id": rows["id"], "codes": list(codes)})


def near_blocks(rows: pd.DataFrame, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare the vectors of each block; blocks of the same size are compared together.

    ``rows`` has ``block``, ``vector``, and ``part``, ``left`` and ``right`` as in
    ``comparison_blocks``. Yields positions in ``rows``, one line for each block,
    and which two of a line are near.
    """
    for _, of_length in rows.groupby(rows["vector"].map(len)).indices.items():
        x = np.stack(rows["vector"].to_numpy()[of_length])
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        block = rows["block"].to_numpy()[of_length]
        part = rows["part"].to_numpy()[of_length]
        whole = (rows["left"] == rows["right"]).to_numpy()[of_length]
        order = np.argsort(block, kind="stable")
        starts = np.flatnonzero(np.r_[True, np.diff(block[order]) != 0])
        sizes = np.diff(np.r_[starts, len(order)])
        for size in np.unique(sizes[sizes > 1]):
            alike = starts[sizes == size]
            for some in np.array_split(alike, len(alike) * size**2 // CELLS + 1):
                if len(some):
                    at = order[some[:, None] + np.arange(size)]
                    near = x[at] @ x[at].transpose(0, 2, 1) >= least
                    near &= whole[at][:, :, None] | (part[at][:, :, None] != part[at][:, None, :])
                    near[:, np.arange(size), np.arange(size)] = False
                    yield of_length[at], near


def _pooled(rows: DataFrame, group: str, n_pools: int) -> DataFrame:
    """Deal the rows of each group to blocks, and the blocks to pools; those between slices of a large group stay apart."""
    blocks = comparison_blocks(rows, group, "id", BLOCK_VECTORS).withColumn("block", F.xxhash64(group, "left", "right"))
    return blocks.withColumn("pool", F.when(F.col("right") > 0, F.col("block")).otherwise(F.pmod("block", F.lit(n_pools))))


def link_vectors(
    vectors: DataFrame, row_id: str = "vec_id", vector: str = "embedding", label: str = "label", least_cosine: float = 0.93
) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``least_cosine``.

    Returns one row per row of ``vectors``: ``row_id``; ``n_links``, the other
    vectors linked with it; ``component_id``, the smallest id reachable over
    links, its own included; and ``kept``, whether that is its own. Cosines are
    computed in double precision. Vectors that are null, zero or hold null or
    non-finite components, and vectors with a null label, link with nothing.
    Equal vectors are compared with others once and then counted for each row,
    repeated ids included. No other column is read.
    """
    rows = vectors.select(F.col(row_id).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    infinite = lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & ~F.exists("vector", infinite) & F.exists("vector", lambda v: v != 0)
    usable = F.coalesce(usable, F.lit(False))
    signed = settled(rows.select("id", "label", F.when(usable, F.transform("vector", lambda v: v + 0.0)).alias("vector")))
    same = ["label", "vector"]
    classes = settled(signed.where("vector is not null").groupBy(*same).agg(F.min("id").alias("class"), F.count("*").alias("copies")))
    coded = settled(classes.select(F.col("class").alias("id"), "vector").mapInPandas(_buckets, "id long, codes array<long>"))
    keyed = coded.select("id", F.explode("codes").alias("code")).join(classes.select(F.col("class").alias("id"), "label"), "id")
    keyed = keyed.select("id", F.struct("label", "code").alias("bucket"))
    n_pools = coded.count() * TABLES * PROBES // POOL_ROWS + 1
    held = classes.select(F.col("class").alias("id"), "vector", "copies")

    def connect(pool: pd.DataFrame) -> pd.DataFrame:
        ids, found = pool["id"].to_numpy(), [np.zeros((0, 2), np.int64)]
        for at, near in near_blocks(pool, least_cosine):
            group = np.tile(np.arange(at.shape[1]), (len(at), 1))
            while True:
                least = np.minimum(group, np.where(near, group[:, None, :], at.shape[1]).min(axis=2))
                if (least == group).all():
                    break
                group = least
            linked = group != np.arange(at.shape[1])
            found.append(np.column_stack([ids[at][linked], ids[np.take_along_axis(at, group, 1)][linked]]))
        return pd.DataFrame(np.concatenate(found), columns=["id", "other"]).drop_duplicates()

    def count(pool: pd.DataFrame) -> pd.DataFrame:
        links, copies = np.zeros(len(pool), np.int64), pool["copies"].to_numpy()
        for at, near in near_blocks(pool, least_cosine):
            links[at] = (near * copies[at][:, None, :]).sum(axis=2)
        return pd.DataFrame({"id": pool["id"], "links": links})

    buckets = _pooled(keyed, "bucket", n_pools).drop("bucket").join(held.drop("copies"), "id")
    groups = components(buckets.groupBy("pool").applyInPandas(connect, "id long, other long"))
    members = groups.union(groups.select("component", "component").distinct()).toDF("id", "component")
    grouped = _pooled(members, "component", n_pools).join(held, "id")
    counts = grouped.groupBy("pool").applyInPandas(count, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))
    known = (
        classes.join(counts.withColumnRenamed("id", "class"), "class", "left")
        .join(groups.withColumnRenamed("node", "class"), "class", "left")
        .select(*same, "class", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "class").alias("component"))
    )
    return signed.join(known, same, "left").select(
        F.col("id").alias(row_id),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept"),
    )
