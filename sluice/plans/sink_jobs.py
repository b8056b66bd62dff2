"""Sink round trips on extracted people records: what is written reads back unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.plans.tables import table
from sluice.session import work_dir
from sluice.sinks.files import export_csv_file, read_csv_back, read_exported_file, write_csv_directory


# What a lossless round trip returns: the records themselves.
RECORDS_AS_WRITTEN_SQL = "SELECT * FROM people_records"

# The export read back: every record with its 1-based place in source order.
RECORDS_IN_FILE_ORDER_SQL = """
SELECT CAST(row_number() OVER (ORDER BY source_file, line_no) AS BIGINT) AS pos, *
FROM people_records
"""


def csv_directory_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all records as a directory of headered CSV parts (replacing it) and read them back."""
    records = table(spark, tables_dir, "people_records")
    path = f"{work_dir(spark, 'csv_directory_roundtrip')}/people_records"
    write_csv_directory(records, path)
    return read_csv_back(spark, path, records.schema)


def ordered_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export all records as one CSV file in source order and read it back with each record's position."""
    records = table(spark, tables_dir, "people_records")
    path = f"{work_dir(spark, 'ordered_csv_export')}/processed/people_records.csv"
    export_csv_file(records, path, ["source_file", "line_no"])
    return read_exported_file(spark, path, records.schema, pos="pos")
