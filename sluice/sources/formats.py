"""Record extraction from object bodies: CSV, JSON and XML in one pass.

``records`` turns an object table (``file_key``, ``body``, ...) into a
*record table* with one row per record:

``file_key``, ``format``, ``row_no`` (1-based position in its object),
``names`` (field names as written) and ``values`` (field texts, NULL when
missing), two parallel ``array<string>`` columns.

The format comes from the key's suffix, so every object is read under its own
header or tags: files headed ``x,y`` and ``y,x`` align by name, and no scan
per distinct header is needed. The object table is scanned once for all
three formats. CSV and JSON split inside the JVM with built-in expressions;
XML needs a tree parser and runs per object as an Arrow-batched pandas UDF
(the standard library's ElementTree), which only receives XML bodies.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.sources.objects import file_format

RECORD_COLUMNS = ("file_key", "format", "row_no", "names", "values")

# One CSV cell. A quote opens a quoted cell (which may hold commas, doubled
# quotes and line breaks) only at the cell's start; elsewhere, as in 5'9", it is
# text, and so is one that nothing closes. Possessive quantifiers keep the Java
# regex engine from backtracking or recursing per character.
_CSV_CELL = r'(?:"(?:[^"]++|"")*+"(?!")[^,\r\n]*+|[^,\r\n]*+)'
# One CSV record; blank lines match nothing and are skipped.
_CSV_RECORD = rf"(?=[^\r\n]){_CSV_CELL}(?:,{_CSV_CELL})*+"
# The header: the first record of the object.
_CSV_FIRST_RECORD = rf"^[\r\n]*+({_CSV_RECORD})"
# One CSV field, starting at the beginning of a record or after a comma:
# either a quoted field with doubled quotes inside, or unquoted text.
_CSV_FIELD = r'(?<=^|,)(?:"(?:[^"]++|"")*+"|[^,]*+)'

_BOM = "﻿"

_XML_ROW = T.StructType(
    [
        T.StructField("names", T.ArrayType(T.StringType())),
        T.StructField("values", T.ArrayType(T.StringType())),
    ]
)
_ITEM = "struct<raw:string,names:array<string>,values:array<string>>"


def strip_bom(body: Column) -> Column:
    return F.regexp_replace(body, "^" + _BOM, "")


def csv_cells(record: Column) -> Column:
    """Split one CSV record into unquoted cell texts; an empty cell is ''."""
    raw = F.regexp_extract_all(record, F.lit(_CSV_FIELD), 0)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def csv_header_cells(body: Column) -> Column:
    """Header cells of a CSV body: the first record, unquoted, byte-order mark dropped."""
    return csv_cells(F.regexp_extract(strip_bom(body), _CSV_FIRST_RECORD, 1))


def csv_data_records(body: Column) -> Column:
    """Data records of a CSV body as raw record texts (the header excluded)."""
    recs = F.regexp_extract_all(strip_bom(body), F.lit(_CSV_RECORD), 0)
    return F.slice(recs, 2, 1 << 30)


def numbers_as_text(json: Column) -> Column:
    """Put number literals outside strings in quotes, so that parsing keeps their spelling (``62.00``)."""
    before = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    return F.regexp_replace(json, before + r"(-?[0-9][0-9.eE+-]*+)", '$1"$2"')


def json_lines(body: Column) -> Column:
    """Non-blank lines of a JSON Lines body, CR stripped."""
    lines = F.transform(F.split(strip_bom(body), "\n"), lambda s: F.regexp_replace(s, "\r$", ""))
    return F.filter(lines, lambda s: F.trim(s) != "")


def json_document_items(body: Column, key: Column) -> Column:
    """Top-level items of a JSON document body: array elements, or the single value.

    A body that is not exactly one JSON document fails the job rather than
    being read partially.
    """
    b = strip_bom(body)
    single = F.json_array_length(F.concat(F.lit("["), b, F.lit("]"))) == 1
    return F.when(
        ~F.coalesce(single, F.lit(False)),
        F.raise_error(F.concat(F.lit("not one JSON document: "), key)),
    ).otherwise(
        F.when(F.ltrim(b).startswith("["), F.from_json(b, "array<string>")).otherwise(F.array(b))
    )


def _local_name(tag: str) -> str:
    return tag.rsplit("}", 1)[-1] if tag.startswith("{") else tag


def parse_xml_rows(body: str, row_tag: str | None, attribute_prefix: str) -> list[dict]:
    """Rows of one XML document as ``{"names": [...], "values": [...]}``.

    Rows are the children of the root, or all elements tagged ``row_tag`` at any
    depth. The body is text already, so an encoding that it declares is ignored.
    Attributes come first, named with ``attribute_prefix``; then direct child
    elements with their text, entities decoded. Empty values give None.
    """
    root = ET.fromstring(body)
    rows = []
    for child in root if row_tag is None else root.iter():
        if not isinstance(child.tag, str):
            continue
        if row_tag is not None and _local_name(child.tag) != row_tag:
            continue
        names, values = [], []
        for k, v in child.attrib.items():
            names.append(attribute_prefix + _local_name(k))
            values.append(v if v != "" else None)
        for field in child:
            if not isinstance(field.tag, str):
                continue
            text = "".join(field.itertext())
            names.append(_local_name(field.tag))
            values.append(text if text != "" else None)
        rows.append({"names": names, "values": values})
    return rows


def xml_rows_udf(row_tag: str | None, attribute_prefix: str):
    """Pandas UDF: XML body -> array of rows (names, values); NULL body gives NULL."""

    @F.pandas_udf(T.ArrayType(_XML_ROW))
    def xml_rows(bodies: pd.Series) -> pd.Series:
        return bodies.map(lambda b: None if b is None else parse_xml_rows(b, row_tag, attribute_prefix))

    return xml_rows


def _text_items(arr: Column) -> Column:
    """Wrap raw record texts as items with no pre-parsed fields."""
    none = F.lit(None).cast("array<string>")
    return F.transform(arr, lambda s: F.struct(s.alias("raw"), none.alias("names"), none.alias("values")))


def spread(objects: DataFrame) -> DataFrame:
    """Deal a batch's objects evenly over ``spark.sql.shuffle.partitions`` tasks.

    Parsing costs far more than the shuffle, and objects differ in size by
    hundreds of times, so the source's own splits would be uneven. A stream's
    files are dealt out by their source.
    """
    if objects.isStreaming:
        return objects
    return objects.repartition(int(objects.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def object_items(
    objects: DataFrame,
    json_layout: str = "lines",
    xml_row_tag: str | None = None,
    xml_attribute_prefix: str = "",
    formats: tuple[str, ...] = ("csv", "json", "xml"),
    keep: tuple[str, ...] = (),
    spelt_numbers: bool = False,
) -> DataFrame:
    """Per object: ``file_key``, ``format``, the CSV header ``_hdr`` and ``_items``, its records unparsed.

    ``_items`` is an array of ``struct<raw, names, values>``: ``raw`` holds a
    CSV record or JSON value as text; XML rows arrive already split into
    ``names`` and ``values``. ``size(_items)`` is the object's record count.
    With ``spelt_numbers`` JSON numbers become strings that keep their spelling.
    """
    if json_layout not in ("lines", "document"):
        raise ValueError(f"json_layout must be 'lines' or 'document', not {json_layout!r}")
    objs = objects.select("file_key", "body", *keep, file_format("file_key").alias("format")).where(
        F.col("format").isin(*formats)
    )
    objs = spread(objs)
    body, key, fmt = F.col("body"), F.col("file_key"), F.col("format")
    json = numbers_as_text(body) if spelt_numbers else body
    json_items = json_lines(json) if json_layout == "lines" else json_document_items(json, key)
    xml_rows = xml_rows_udf(xml_row_tag, xml_attribute_prefix)(F.when(fmt == "xml", body))
    if xml_row_tag is not None:
        xml_rows = F.when(
            F.size(xml_rows) == 0,
            F.raise_error(F.concat(F.lit(f"no <{xml_row_tag}> element in "), key)),
        ).otherwise(xml_rows)
    xml_items = F.transform(
        xml_rows, lambda x: F.struct(F.lit(None).cast("string").alias("raw"), x["names"], x["values"])
    )
    items = (
        F.when(fmt == "csv", _text_items(csv_data_records(body)))
        .when(fmt == "json", _text_items(json_items))
        .when(fmt == "xml", xml_items)
        .cast(f"array<{_ITEM}>")
    )
    header = F.when(fmt == "csv", csv_header_cells(body))
    return objs.select("file_key", "format", *keep, header.alias("_hdr"), items.alias("_items"))


def records(
    objects: DataFrame,
    json_layout: str = "lines",
    xml_row_tag: str | None = None,
    xml_attribute_prefix: str = "",
    formats: tuple[str, ...] = ("csv", "json", "xml"),
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per record of every object whose suffix names one of ``formats``.

    ``json_layout`` is ``"lines"`` (one object per non-blank line) or
    ``"document"`` (one document per object: an array gives one record per
    element, an object one record). ``xml_row_tag=None`` makes every child of
    the root a record; otherwise only elements with that tag are, and an
    object without one fails the job. XML attributes are named with
    ``xml_attribute_prefix``. Columns in ``keep`` are carried from the object
    table to each record.
    """
    per_object = object_items(objects, json_layout, xml_row_tag, xml_attribute_prefix, formats, keep, spelt_numbers=True)
    # An outer generator, filtered afterwards: an inner one would make Catalyst
    # infer a size(_items) > 0 filter below the projection and parse twice.
    exploded = per_object.select(
        "file_key", "format", *keep, "_hdr", F.posexplode_outer("_items").alias("_pos", "_it")
    ).where(F.col("_pos").isNotNull())
    fmt = F.col("format")
    raw = F.col("_it.raw")
    # A line or item that isn't an object fails the job.
    jmap = F.from_json(F.when(fmt == "json", raw), "map<string,string>", {"mode": "FAILFAST"})
    names = (
        F.when(fmt == "csv", F.col("_hdr"))
        .when(fmt == "json", F.map_keys(jmap))
        .otherwise(F.col("_it.names"))
    )
    values = (
        F.when(fmt == "csv", F.transform(csv_cells(raw), lambda v: F.when(v != "", v)))
        .when(fmt == "json", F.map_values(jmap))
        .otherwise(F.col("_it.values"))
    )
    return exploded.select(
        "file_key",
        "format",
        (F.col("_pos") + 1).cast("bigint").alias("row_no"),
        names.alias("names"),
        values.alias("values"),
        *keep,
    )


def field_names(recs: DataFrame, normalize) -> list[str]:
    """Every normalised field name that the records have, sorted; as many as there are columns to make."""
    names = recs.select(F.explode(F.array_distinct(F.transform("names", normalize))).alias("name")).distinct()
    return sorted(r.name for r in names.collect())


def field_value(names: Column, values: Column, name: str, normalize) -> Column:
    """Value of the first field whose normalised name equals ``name``; NULL if none."""
    idx = F.array_position(F.transform(names, normalize), F.lit(name))
    return F.when(idx > 0, F.try_element_at(values, idx.cast("int")))
