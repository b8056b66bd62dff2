"""Column-name normalisation.

A raw field name is normalised by removing outer white space, lower-casing,
and turning each remaining space into ``_``. Runs of spaces are not
collapsed; tabs, dots and hyphens stay. ``" Height In "`` becomes
``height_in``; ``"A  B"`` becomes ``a__b``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space in the Unicode sense, like Python's str.strip().
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def normalize_name(name: str) -> str:
    """Normalise one field name on the driver (used for DataFrame column names)."""
    return name.strip().lower().replace(" ", "_")


def normalize_name_col(col: Column | str) -> Column:
    """The same normalisation as a Spark expression, for names held in data."""
    c = F.col(col) if isinstance(col, str) else col
    return F.replace(F.lower(F.regexp_replace(c, _OUTER_SPACE, "")), F.lit(" "), F.lit("_"))
