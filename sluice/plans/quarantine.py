"""Loading sound records and setting aside those whose measures cannot be right."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.missing import null_missing_tokens
from sluice.functions.units import inches_to_meters, json_number_to_double, pounds_to_kilograms
from sluice.plans.open_load import field, record_fields
from sluice.plans.tables import DOC_BUCKET, DOC_PREFIX, LINE_BUCKET, LINE_PREFIX, table
from sluice.session import work_dir
from sluice.sources.landing import PEOPLE_FIELDS, document_records, line_records, select_document_objects, select_line_objects

MEASURES = ("height_in", "weight_lb")
SOUND_TABLE = "sound_records"
QUARANTINE_TABLE = "quarantined_records"


def _given(value: Column) -> Column:
    """Text without outer spaces; NULL if it stands for a missing value."""
    return null_missing_tokens(F.regexp_replace(value, r"(?U)^\s+|\s+$", ""))


def fault(value: Column) -> Column:
    """Why a measure can't be right: ``text`` if it is no number, ``not_positive`` if it is 0 or less, else NULL."""
    number = json_number_to_double(value)
    return F.when(_given(value).isNull(), None).when(number.isNull(), "text").when(number <= 0, "not_positive")


def checked_records(records: DataFrame) -> DataFrame:
    """Raw records with the people fields as text, all ``fields`` as sent, and ``faults``: one entry per wrong measure."""
    pairs = F.zip_with("names", "values", lambda n, v: F.struct(n.alias("name"), v.alias("value")))
    named = records.select("file_key", "row_no", pairs.alias("fields"), record_fields(F.col("names"), F.col("values")).alias("named"))
    fields = named.select("file_key", "row_no", "fields", *[field(F.col("named"), f).alias(f) for f in PEOPLE_FIELDS])
    faults = F.array(*[F.struct(F.lit(m).alias("column_name"), F.col(m).alias("value"), fault(F.col(m)).alias("reason")) for m in MEASURES])
    return fields.withColumn("faults", F.filter(faults, lambda x: x["reason"].isNotNull()))


def sound_records(checked: DataFrame) -> DataFrame:
    """Records without a fault, with metric measures (NULL where the measure is missing)."""
    return checked.where(F.size("faults") == 0).select(
        "file_key", "row_no", *PEOPLE_FIELDS,
        inches_to_meters(json_number_to_double(F.col("height_in"))).alias("height_m"),
        pounds_to_kilograms(json_number_to_double(F.col("weight_lb"))).alias("weight_kg"),
    )


def quarantined_records(checked: DataFrame) -> DataFrame:
    """Records with a fault: every field as it was sent, and the faults."""
    return checked.where(F.size("faults") > 0).select("file_key", "row_no", "fields", "faults")


def write_checked(checked: DataFrame, folder: str) -> None:
    """Replace the Parquet tables ``sound_records`` and ``quarantined_records`` in ``folder``."""
    sound_records(checked).write.mode("overwrite").parquet(f"{folder}/{SOUND_TABLE}")
    quarantined_records(checked).write.mode("overwrite").parquet(f"{folder}/{QUARANTINE_TABLE}")


def quarantine_load(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Load both landing buckets' sound records into one table and the others into a quarantine table.

    Both tables lie in ``folder`` (default: a new one below the shared work
    folder), and a run replaces those of the run before. Returns one row per
    wrong measure, for the senders. The files are parsed once, into the work
    folder, so both tables come from the same records even if executors are lost.
    """
    objects = table(spark, tables_dir, "landing_files")
    lines = line_records(select_line_objects(objects.where(F.col("bucket") == LINE_BUCKET), LINE_PREFIX))
    documents = document_records(select_document_objects(objects.where(F.col("bucket") == DOC_BUCKET), DOC_PREFIX))
    work = work_dir(spark, "quarantine_load")
    checked_records(lines.unionByName(documents)).write.parquet(f"{work}/checked")
    checked = spark.read.parquet(f"{work}/checked")
    write_checked(checked, folder or work)
    return checked.select("file_key", "row_no", F.inline("faults"))
