"""Jobs over the landing buckets: scans, listing, audit and schema reports.

Every job takes the session and a tables folder and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.names import normalize_name_col
from sluice.operators.order import number_rows
from sluice.operators.runs import value_runs
from sluice.operators.union import union_by_name
from sluice.plans.tables import DOC_BUCKET, DOC_PREFIX, LINE_BUCKET, LINE_PREFIX, table
from sluice.sources.formats import csv_header_cells, object_items
from sluice.sources.landing import (
    document_rule,
    line_rule,
    read_document_convention,
    read_line_convention,
    select_document_objects,
    select_line_objects,
)
from sluice.sources.objects import file_format, file_name, has_hidden_segment, is_nonempty, key_after_bucket


def _landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "landing_files")


def scan_landing_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records of the line-convention bucket, with file key and position."""
    return read_line_convention(_landing(spark, tables_dir), LINE_PREFIX)


def scan_landing_unordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-text records of the document-convention bucket's top-level objects."""
    return read_document_convention(_landing(spark, tables_dir), DOC_PREFIX)


def scan_csv_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_convention(_landing(spark, tables_dir), LINE_PREFIX, formats=("csv",))


def scan_csv_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_document_convention(_landing(spark, tables_dir), DOC_PREFIX, formats=("csv",))


def scan_json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_convention(_landing(spark, tables_dir), LINE_PREFIX, formats=("json",))


def scan_json_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_document_convention(_landing(spark, tables_dir), DOC_PREFIX, formats=("json",))


def scan_xml_children(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_convention(_landing(spark, tables_dir), LINE_PREFIX, formats=("xml",))


def scan_xml_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_document_convention(_landing(spark, tables_dir), DOC_PREFIX, formats=("xml",))


def union_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both buckets, each under its own convention, aligned by column name; type conflicts become text."""
    return union_by_name(scan_landing_ordered(spark, tables_dir), scan_landing_unordered(spark, tables_dir))


def source_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line-convention record's 1-based position by file key (code point order), then position in file."""
    recs = scan_landing_ordered(spark, tables_dir).select("file_key", "row_no")
    return number_rows(recs, ["file_key", "row_no"], out="ord", cache_input=True)


LIST_LANDING_FILES_SQL = """
SELECT file_key, bucket, CAST(strlen(body) AS BIGINT) AS bytes, landed_at
FROM landing_files
WHERE strlen(body) > 0
  AND NOT regexp_matches('/' || regexp_extract(file_key, '^[^/]*/(.*)$', 1), '/[_.]')
"""


def _listed(key, body):
    """Objects a file reader would pick up: non-empty, and no key segment after the bucket is hidden."""
    return is_nonempty(body) & ~has_hidden_segment(key_after_bucket(key))


def list_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects a file reader would pick up: non-empty and not hidden, at any depth, any suffix."""
    objs = _landing(spark, tables_dir)
    return objs.where(_listed(F.col("file_key"), F.col("body"))).select(
        "file_key", "bucket", F.octet_length("body").cast("bigint").alias("bytes"), "landed_at"
    )


def _record_counts(objects: DataFrame, layout: str, row_tag, prefix: str) -> DataFrame:
    items = object_items(objects, json_layout=layout, xml_row_tag=row_tag, xml_attribute_prefix=prefix,
                         keep=("bucket",))
    return items.select(
        "file_key", "bucket", "format", F.size("_items").cast("bigint").alias("records"),
        F.lit(None).cast("string").alias("reason"),
    )


def landing_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every landing object: read or not, as which format, how many records, or the first reason it is skipped.

    Read objects come from the parse with their record counts; the others get
    their reason from the same selection rules. The two parts are disjoint,
    so a union replaces a join and nothing is shuffled.
    """
    objs = _landing(spark, tables_dir)
    is_lines = (F.col("bucket") == LINE_BUCKET) & line_rule(LINE_PREFIX)
    is_docs = (F.col("bucket") == DOC_BUCKET) & document_rule(DOC_PREFIX)
    read_lines = _record_counts(objs.where(is_lines), "lines", None, "")
    read_docs = _record_counts(objs.where(is_docs), "document", "record", "_")
    reason = (
        F.when(file_format("file_key").isNull(), F.lit("suffix"))
        .when(has_hidden_segment(key_after_bucket("file_key")), F.lit("hidden"))
        .when(~is_nonempty("body"), F.lit("empty"))
        .otherwise(F.lit("subfolder"))
    )
    skipped = objs.where(~F.coalesce(is_lines | is_docs, F.lit(False))).select(
        "file_key", "bucket", F.lit(None).cast("string").alias("format"),
        F.lit(None).cast("bigint").alias("records"), reason.alias("reason"),
    )
    return read_lines.unionByName(read_docs).unionByName(skipped)


def normalize_column_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw CSV header cell, its normalised name and how many objects use it."""
    csv = _landing(spark, tables_dir).where(
        _listed(F.col("file_key"), F.col("body")) & file_name("file_key").endswith(".csv")
    )
    cells = csv.select("file_key", F.posexplode_outer(csv_header_cells(F.col("body"))).alias("_p", "raw_name"))
    cells = cells.where(F.col("_p").isNotNull())
    return cells.groupBy("raw_name").agg(F.count_distinct("file_key").cast("bigint").alias("files")).select(
        "raw_name", normalize_name_col("raw_name").alias("name"), "files"
    )


def _field_kinds(objects: DataFrame, layout: str, row_tag, attribute_prefix: str) -> DataFrame:
    """Per object: every field name as written with the kind of one value, from one parse.

    CSV gives its header cells and XML the attribute and child names of its
    rows (kind ``text``); JSON gives each key of each object with its value's
    kind: ``int`` for integer literals, ``num`` for other numbers, ``other``
    for strings, booleans and nested values, NULL for JSON null.
    """
    items = object_items(objects, json_layout=layout, xml_row_tag=row_tag, xml_attribute_prefix=attribute_prefix)

    def text_entry(n):
        return F.struct(n.alias("column_name"), F.lit("text").alias("kind"))

    csv_entries = F.transform(F.col("_hdr"), text_entry)
    xml_entries = F.flatten(F.transform(F.col("_items"), lambda it: F.transform(it["names"], text_entry)))
    json_entries = F.flatten(
        F.transform(
            F.col("_items"),
            lambda it: F.transform(
                F.map_entries(F.try_parse_json(it["raw"]).cast("map<string,variant>")),
                lambda e: F.struct(e["key"].alias("column_name"), _variant_kind(e["value"]).alias("kind")),
            ),
        )
    )
    entries = (
        F.when(F.col("format") == "csv", csv_entries)
        .when(F.col("format") == "xml", xml_entries)
        .otherwise(json_entries)
    )
    exploded = items.select("file_key", "format", F.posexplode_outer(entries).alias("_p", "_e"))
    return exploded.where(F.col("_p").isNotNull()).select("file_key", "format", "_e.column_name", "_e.kind")


def _variant_kind(v):
    kind = F.schema_of_variant(v)
    integral = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    numeric = kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(None))
        .when(integral, F.lit("int"))
        .when(numeric, F.lit("num"))
        .otherwise(F.lit("other"))
    )


def discover_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every readable landing object: each field name as written, its format and value type.

    Each bucket is parsed once under its convention; names and value kinds
    of all formats come out of that one pass and meet in one aggregation.
    """
    objs = _landing(spark, tables_dir)
    lines = select_line_objects(objs.where(F.col("bucket") == LINE_BUCKET), LINE_PREFIX)
    docs = select_document_objects(objs.where(F.col("bucket") == DOC_BUCKET), DOC_PREFIX)
    kinds = _field_kinds(lines, "lines", None, "").unionByName(_field_kinds(docs, "document", "record", "_"))
    agg = kinds.groupBy("file_key", "format", "column_name").agg(
        F.count("kind").alias("_n"),
        F.count(F.when(F.col("kind") == "int", 1)).alias("_ints"),
        F.count(F.when(F.col("kind").isin("int", "num"), 1)).alias("_nums"),
    )
    data_type = (
        F.when(F.col("format") != "json", F.lit("string"))
        .when(F.col("_n") == 0, F.lit("null"))
        .when(F.col("_ints") == F.col("_n"), F.lit("bigint"))
        .when(F.col("_nums") == F.col("_n"), F.lit("double"))
        .otherwise(F.lit("string"))
    )
    return agg.select("file_key", "format", "column_name", data_type.alias("data_type"))


def schema_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each field of a feed, the periods in which its value type stayed the same.

    A feed is the file name without its date and what follows. Objects that
    lack the field, or have it without any value, neither end nor start a period.
    """
    types = discover_schemas(spark, tables_dir).where("data_type != 'null'")
    landed = table(spark, tables_dir, "landing_files").select("file_key", "landed_at")
    feed = F.regexp_replace(F.substring_index("file_key", "/", -1), r"(?s)_[0-9]{4}-[0-9]{2}-[0-9]{2}.*", "")
    field = ["feed", "format", "column_name"]
    runs = value_runs(types.join(landed, "file_key").withColumn("feed", feed), field, ["landed_at", "file_key"], "data_type")
    following = F.lead("first.landed_at").over(Window.partitionBy(*field).orderBy("run"))
    return runs.select(
        *field, F.col("run").alias("period"), "data_type", F.col("first.landed_at").alias("valid_from"), following.alias("valid_to"), F.col("rows").alias("objects")
    )


def landing_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed object, how late it arrives against the date in its name.

    ``lag_days`` counts to the day it landed, ``behind_days`` to the newest name
    date among all objects landed by then. A stream that accepts files up to
    the greatest ``behind_days`` old loses none.
    """
    objects = table(spark, tables_dir, "landing_files").select("file_key", "landed_at")
    written = F.regexp_extract_all(F.substring_index("file_key", "/", -1), F.lit(r"(?<![0-9])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9])"), 0)
    dates = F.filter(F.transform(written, lambda d: F.try_to_date(d, "yyyy-MM-dd")), lambda d: d.isNotNull())
    dated = objects.withColumn("name_date", F.try_element_at(dates, F.lit(1)))
    # The newest date known at each instant: per day of arrival first, so that no task orders all objects.
    day = F.to_date("landed_at")
    daily = dated.groupBy(day.alias("_day")).agg(F.max("name_date").alias("_newest"))
    before = daily.select("_day", F.max("_newest").over(Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    so_far = F.max("name_date").over(Window.partitionBy("_day").orderBy("landed_at"))
    known = dated.withColumn("_day", day).withColumn("_so_far", so_far).join(before, "_day")
    return known.select(
        "file_key",
        "landed_at",
        "name_date",
        F.datediff("_day", "name_date").cast("bigint").alias("lag_days"),
        F.when(F.col("name_date").isNotNull(), F.datediff(F.greatest("_so_far", "_before"), "name_date")).cast("bigint").alias("behind_days"),
    )
