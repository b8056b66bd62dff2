"""Union by column name with type widening.

Frames are aligned by column name; a column absent from a frame is NULL in
its rows; duplicates are kept; columns come in first-seen order. Types are
reconciled before the union so the result never depends on ANSI-mode cast
rules: equal types stay, integers widen to bigint, mixed numbers to double,
and any other mix becomes text. Doubles turned into text are written in
plain decimal notation with at least one fractional digit (70 -> ``70.0``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.units import double_to_plain_text

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


def common_type(types: list[T.DataType]) -> T.DataType:
    """The type all of ``types`` are widened to (NullType entries are ignored)."""
    ts = [t for t in types if not isinstance(t, T.NullType)]
    if not ts:
        return T.StringType()
    if all(t == ts[0] for t in ts):
        return ts[0]
    if all(isinstance(t, _INTEGRAL) for t in ts):
        return T.LongType()
    if all(isinstance(t, _INTEGRAL + _FRACTIONAL) for t in ts):
        return T.DoubleType()
    return T.StringType()


def _as_text(c: Column, t: T.DataType) -> Column:
    if isinstance(t, (T.DoubleType, T.FloatType)):
        return double_to_plain_text(c.cast("double"))
    return c.cast("string")


def union_by_name(*frames: DataFrame) -> DataFrame:
    """UNION ALL of ``frames`` aligned by column name, with types widened first."""
    if not frames:
        raise ValueError("union_by_name needs at least one frame")
    names: list[str] = []
    types: dict[str, list[T.DataType]] = {}
    for f in frames:
        for field in f.schema.fields:
            if field.name not in types:
                names.append(field.name)
                types[field.name] = []
            types[field.name].append(field.dataType)
    target = {n: common_type(ts) for n, ts in types.items()}
    aligned = []
    for f in frames:
        present = {field.name: field.dataType for field in f.schema.fields}
        cols = []
        for n in names:
            t = target[n]
            if n not in present:
                cols.append(F.lit(None).cast(t).alias(n))
            elif present[n] == t:
                cols.append(F.col(n))
            elif isinstance(t, T.StringType):
                cols.append(_as_text(F.col(n), present[n]).alias(n))
            else:
                cols.append(F.col(n).cast(t).alias(n))
        aligned.append(f.select(*cols))
    return reduce(lambda a, b: a.unionByName(b), aligned)
