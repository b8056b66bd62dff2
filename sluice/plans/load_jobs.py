"""Reconciliation of past loads: each run's database table against its CSV export.

Input is the ``load_extracts`` table: rows read back from the two sinks of
each load run (``sink`` is ``csv`` or ``database``). Both sides are counted in
one scan and one aggregation per run and row value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.verify import reconcile
from sluice.plans.tables import table

# The values a loaded row is compared on.
LOADED_VALUES = ("name", "height_in", "weight_lb", "home_city", "height_m", "weight_kg")

_COPY_COUNTS = """
WITH c AS (
  SELECT run_id, name, height_in, weight_lb, home_city, height_m, weight_kg,
         CAST(sum(CASE WHEN sink = 'csv' THEN 1 ELSE 0 END) AS BIGINT) AS csv_copies,
         CAST(sum(CASE WHEN sink = 'database' THEN 1 ELSE 0 END) AS BIGINT) AS database_copies
  FROM load_extracts
  GROUP BY run_id, name, height_in, weight_lb, home_city, height_m, weight_kg)
"""

VERIFY_LOAD_SQL = _COPY_COUNTS + """
SELECT run_id, expected_rows, actual_rows, missing_rows, extra_rows,
       missing_rows = 0 AND extra_rows = 0 AS ok
FROM (
  SELECT run_id,
         CAST(sum(csv_copies) AS BIGINT) AS expected_rows,
         CAST(sum(database_copies) AS BIGINT) AS actual_rows,
         CAST(sum(greatest(csv_copies - database_copies, 0)) AS BIGINT) AS missing_rows,
         CAST(sum(greatest(database_copies - csv_copies, 0)) AS BIGINT) AS extra_rows
  FROM c GROUP BY run_id)
"""

LOAD_DIFFERENCE_ROWS_SQL = _COPY_COUNTS + """
SELECT * FROM c WHERE csv_copies <> database_copies
"""


def _copy_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    le = table(spark, tables_dir, "load_extracts")
    tagged = le.select(
        "run_id",
        *LOADED_VALUES,
        (F.col("sink") == "csv").cast("int").alias("_e"),
        (F.col("sink") == "database").cast("int").alias("_a"),
    )
    return tagged.groupBy("run_id", *LOADED_VALUES).agg(
        F.sum("_e").cast("bigint").alias("expected_copies"), F.sum("_a").cast("bigint").alias("actual_copies")
    )


def verify_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: CSV rows (expected), database rows (actual), rows missing from and extra in the database."""
    totals = reconcile(_copy_counts(spark, tables_dir), by=["run_id"])
    return totals.withColumn("ok", (F.col("missing_rows") == 0) & (F.col("extra_rows") == 0))


def load_difference_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, each distinct row whose copy count differs between the CSV export and the database."""
    counts = _copy_counts(spark, tables_dir).where(F.col("expected_copies") != F.col("actual_copies"))
    return counts.select(
        "run_id",
        *LOADED_VALUES,
        F.col("expected_copies").alias("csv_copies"),
        F.col("actual_copies").alias("database_copies"),
    )
