import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from sluice.operators.union import union_by_name


def test_union_by_name_widens_and_pads(spark):
    a = spark.createDataFrame([(1, 2.5, "x")], "k long, v double, s string")
    b = spark.createDataFrame([(2.0, "70", 3)], "k double, v string, extra int")
    u = union_by_name(a, b)
    assert u.columns == ["k", "v", "s", "extra"]
    assert dict(u.dtypes) == {"k": "double", "v": "string", "s": "string", "extra": "int"}
    rows = sorted(tuple(r) for r in u.collect())
    assert rows == [(1.0, "2.5", "x", None), (2.0, "70", None, 3)]


def test_union_keeps_row_count(spark):
    a = spark.range(5).withColumn("x", F.lit(1))
    b = spark.range(3).withColumn("y", F.lit("t"))
    assert union_by_name(a, b, a).count() == 13


def _single_window_fill(df, cols):
    w = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    return df.select("k", *[F.last(c, ignorenulls=True).over(w).alias(c) for c in cols])
