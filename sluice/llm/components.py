"""Connected components of a graph given as rows of linked ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.state import settled


def components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from every linked id.

    ``links`` has two columns of ids; direction, order, repeats and links of an
    id with itself don't matter. Returns ``node`` and ``component``, one row for
    every id with a link to another id.

    Alternates two steps until nothing changes: each id's larger neighbours are
    linked to the smallest id around it, then its smaller ones are. Every step
    is a minimum and a join back, so no id's neighbours are ever gathered, and
    the number of rows never grows. Each round is checkpointed.
    """
    a, b = links.columns
    stars = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("component")
    )
    stars, before = settled(stars.distinct()), None
    while (now := _fingerprint(stars)) != before:
        before = now
        if not now[0]:
            break
        around = stars.union(stars.select("component", "node")).groupBy("node").agg(F.min("component").alias("least"))
        around = around.select(F.col("node").alias("component"), F.least("node", "least").alias("least"))
        larger = stars.join(around, "component").select("node", F.col("least").alias("component")).distinct()
        least = larger.groupBy("node").agg(F.min("component").alias("least"))
        smaller = larger.join(least, "node")
        stars = settled(
            smaller.select(F.explode(F.array("node", "component")).alias("node"), F.col("least").alias("component"))
            .where("node != component")
            .distinct()
        )
    return stars


def _fingerprint(stars: DataFrame) -> tuple[int, int]:
    row = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
    return int(row[0]), int(row[1] or 0)
