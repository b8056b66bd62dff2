"""Runs of equal values along an order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.order import PART, RID, part_of, range_tagged


def value_runs(df: DataFrame, by: list[str], order_by: list[str], value: str) -> DataFrame:
    """For each group, the longest runs of neighbouring rows with the same ``value``.

    Rows are in order of ``order_by``, which together with ``by`` identifies them.
    Returns ``by``, ``run`` (numbered from 1), ``value``, ``first`` (a struct of
    ``order_by`` at the run's first row) and ``rows`` (how many it has). NULL
    equals NULL.

    Rows are range-partitioned, so a large group is read by many tasks. Each
    shortens its stretch to runs first; only those are put together by group.
    """
    tagged = range_tagged(df.select(*by, *order_by, value), [*by, *order_by]).withColumn(PART, part_of(F.col(RID)))
    here = Window.partitionBy(PART).orderBy(RID)
    same = F.struct(*by, value)
    new = ~F.lag(same).over(here).eqNullSafe(same)
    local = tagged.withColumn("_run", F.sum(new.cast("int")).over(here))
    local = local.groupBy(PART, "_run", *by, value).agg(
        F.min(RID).alias(RID), F.min_by(F.struct(*order_by), RID).alias("first"), F.count("*").alias("rows")
    )
    group = Window.partitionBy(*by).orderBy(RID)
    changed = F.when(F.lag(F.struct(value)).over(group).eqNullSafe(F.struct(value)), 0).otherwise(1)
    joined = local.withColumn("_changed", changed).withColumn("run", F.sum("_changed").over(group))
    return joined.groupBy(*by, "run", value).agg(F.min_by("first", RID).alias("first"), F.sum("rows").alias("rows"))
