"""Loading a whole history that arrives as a few very large files through the ordered cleaning."""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.units import nan_to_null
from sluice.operators.convert import convert_units, normalize_columns
from sluice.plans.record_jobs import CLEAN_VALUES, ordered_clean
from sluice.sources.splits import read_large_csv, read_large_json_lines

# What a history file holds; metres and kilograms are derived.
HISTORY_FIELDS = tuple(c for c in CLEAN_VALUES if c not in ("height_m", "weight_kg"))
_TYPES = {"height_in": "double", "weight_lb": "double", "recorded_at": "timestamp"}


def read_history(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Typed records of large ``.csv`` and JSON Lines files: ``part`` (the file's place in ``paths``), ``row_no``, fields.

    Several tasks share the reading of one file. A field that a file lacks, or
    whose text isn't of its type, is NULL; so is NaN.
    """

    def read(part: int, path: str) -> DataFrame:
        if path.endswith(".csv"):
            rows = normalize_columns(read_large_csv(spark, path))
        else:
            rows = read_large_json_lines(spark, path, HISTORY_FIELDS)
        fields = []
        for name in HISTORY_FIELDS:
            value = (F.col(name) if name in rows.columns else F.lit(None)).try_cast(_TYPES.get(name, "string"))
            fields.append((nan_to_null(value) if _TYPES.get(name) == "double" else value).alias(name))
        return rows.select(F.lit(part).alias("part"), "row_no", *fields)

    return reduce(DataFrame.union, [read(part, path) for part, path in enumerate(paths)])


def clean_history(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Ordered cleaning across history files in the order given: ``file`` (its name), ``row_no`` and the cleaned values.

    Units are converted, the first of equal records stays, and gaps take the
    last value before them, also from an earlier file.
    """
    converted = convert_units(read_history(spark, paths)).select("part", "row_no", *CLEAN_VALUES)
    names = F.array(*[F.lit(posixpath.basename(p)) for p in paths])
    cleaned = ordered_clean(converted, ("part", "row_no"), CLEAN_VALUES)
    return cleaned.select(names[F.col("part")].alias("file"), "row_no", *CLEAN_VALUES)
