"""Intermediate results that survive the loss of executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sluice.session import shared_root


def settled(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder that all executors share, and go on from there.

    The folder is the session's ``spark.checkpoint.dir``. Later steps read the
    files, so neither the plan nor the work behind ``df`` is repeated.
    """
    shared_root(df.sparkSession)
    return df.checkpoint()
