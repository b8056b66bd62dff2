"""Run a cleaning profile over a landing folder: read, clean, and load both sinks.

``read_landing`` reads the readable files below a folder under the chosen
profile's convention; ``run_pipeline`` cleans them and writes the CSV output
and the relational table from one persisted computation. The command line
(``python -m sluice``) calls ``run_pipeline``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.functions.names import normalize_name_col
from sluice.plans.profiles import export_ordered, load_unordered
from sluice.sources.formats import field_names
from sluice.sources.landing import (
    NUMERIC_FIELDS,
    document_records,
    line_records,
    read_document_convention,
    read_line_convention,
    select_document_objects,
    select_line_objects,
)
from sluice.sources.objects import read_object_directory

PROFILES = ("ordered", "unordered")


def _check(profile: str) -> None:
    if profile not in PROFILES:
        raise ValueError(f"profile must be one of {PROFILES}, not {profile!r}")


def landed_fields(objects: DataFrame, profile: str) -> tuple[str, ...]:
    """Every field that the objects' records have, under its normalised name, and the two measures in any case.

    ``height_m`` and ``weight_kg`` are left out, because cleaning derives them.
    """
    if profile == "ordered":
        recs = line_records(select_line_objects(objects, ""))
    else:
        recs = document_records(select_document_objects(objects, ""))
    found = {*field_names(recs, normalize_name_col), *NUMERIC_FIELDS} - {"height_m", "weight_kg", ""}
    return tuple(sorted(found))


def read_landing(spark: SparkSession, root: str, profile: str, fields=None) -> DataFrame:
    """Records of the files below ``root``: typed at any depth (ordered) or text at the top level (unordered).

    ``fields`` defaults to every field that the files have.
    """
    _check(profile)
    objects = read_object_directory(spark, root, recursive=profile == "ordered")
    fields = fields or landed_fields(objects, profile)
    if profile == "ordered":
        return read_line_convention(objects, "", fields=fields)
    return read_document_convention(objects, "", fields=fields)


def run_pipeline(spark: SparkSession, root: str, profile: str, csv_path: str, jdbc_url: str,
                 table: str = "transformed_data", jdbc_properties: dict | None = None,
                 single_file: bool = True, fields=None) -> DataFrame:
    """Clean the files below ``root`` with ``profile`` and write both sinks; returns the loaded rows.

    ``fields`` defaults to every field that the files have, known or not.

    The ordered profile writes one CSV file at ``csv_path`` (or, with
    ``single_file=False``, a directory of parts in order); the unordered one
    a directory of CSV parts there.
    """
    _check(profile)
    objects = read_object_directory(spark, root, recursive=profile == "ordered")
    fields = fields or landed_fields(objects, profile)
    if profile == "ordered":
        return export_ordered(objects, "", csv_path, jdbc_url, table, jdbc_properties, single_file, fields)
    return load_unordered(objects, "", csv_path, jdbc_url, table, jdbc_properties, fields)
