"""Input tables of the people intake and its landing conventions.

A tables folder holds one Parquet table per name (``landing_files``,
``landing_archives``, ``people_records``, ``load_extracts``, ...).
The landing objects of two buckets follow the two intake conventions: the
line-convention bucket feeds the ordered profile and the document-convention
bucket the unordered profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Landing prefixes of the two buckets, and which convention each follows.
LINE_BUCKET = "intake-lines"
DOC_BUCKET = "intake-docs"
LINE_PREFIX = "intake-lines/raw"
DOC_PREFIX = "intake-docs/raw"

# Value columns of an extracted people record.
RECORD_VALUES = ("name", "height_in", "weight_lb", "home_city", "member_code", "height_m", "recorded_at", "notes")
RECORD_POSITION = ("source_file", "line_no")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
