"""Comparisons within groups, cut into tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def comparison_blocks(rows: DataFrame, group: str, row_id: str, most: int, weight: str | None = None, most_weight: int = 1) -> DataFrame:
    """Deal the rows of each group to tasks so that any two of them meet in exactly one.

    A group of at most ``most`` rows (and ``most_weight`` in total of column
    ``weight``) is one task. A larger one is cut by a hash of ``row_id`` into
    slices, and each pair of slices is a task, so no task holds more than two
    slices. Groups of a single row are left out. Adds ``part`` (the row's
    slice), ``left`` and ``right`` (the task's slices): rows of one task are to
    be compared when their parts differ or ``left = right``.
    """
    total = F.sum(weight) if weight else F.lit(0)
    counts = rows.groupBy(group).agg(F.count("*").alias("_n"), total.alias("_w")).where("_n > 1")
    counts = counts.select(
        group, F.ceil(F.greatest(F.col("_n") / most, F.col("_w") / most_weight)).cast("int").alias("_slices")
    )
    part = F.pmod(F.xxhash64(row_id), F.col("_slices")).cast("int")
    return (
        rows.join(counts, group)
        .withColumn("part", part)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)))
        .withColumn("left", F.least("part", "_other"))
        .withColumn("right", F.greatest("part", "_other"))
        .drop("_slices", "_other")
    )
