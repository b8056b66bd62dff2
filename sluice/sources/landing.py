"""Reading a landing zone under its two conventions.

*Line convention* (the ordered profile): objects at any depth below the
landing prefix; ``.json`` objects are JSON Lines; every child of an XML root
is a row whatever its tag, with unprefixed attributes. ``height_in`` and
``weight_lb`` are typed as doubles and the common missing-value tokens in CSV
cells are NULL.

*Document convention* (the unordered profile): objects lying directly in the
landing prefix; ``.json`` objects hold one document; XML rows are
``<record>`` elements, with attributes prefixed by ``_``. Every value stays
text as written.

Both conventions skip other suffixes (matched case-sensitively), hidden
objects (a path segment starting with ``_`` or ``.``) and empty objects, and
map each field to the output column equal to its normalised name; other
fields are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.missing import null_missing_tokens
from sluice.functions.names import normalize_name_col
from sluice.functions.units import decimal_text_to_double, json_number_to_double
from sluice.sources.formats import field_value, records
from sluice.sources.objects import file_format, file_name, has_hidden_segment, is_nonempty

# Record fields of the people intake, in output order.
PEOPLE_FIELDS = ("name", "height_in", "weight_lb", "home_city", "member_code", "recorded_at")
NUMERIC_FIELDS = ("height_in", "weight_lb")


def _slash(prefix: str) -> str:
    """The prefix as a folder (``""`` for the root of the object table)."""
    return "" if prefix in ("", "/") else prefix.rstrip("/") + "/"


def _under(prefix: str) -> Column:
    return F.startswith(F.col("file_key"), F.lit(_slash(prefix)))


def _relative(prefix: str) -> Column:
    return F.substring(F.col("file_key"), len(_slash(prefix)) + 1, 1 << 30)


def line_rule(prefix: str) -> Column:
    """True for objects the line convention reads: below ``prefix`` at any depth, readable suffix,
    no hidden segment, non-empty."""
    return (
        _under(prefix)
        & file_format("file_key").isNotNull()
        & ~has_hidden_segment(F.col("file_key"))
        & is_nonempty("body")
    )


def document_rule(prefix: str) -> Column:
    """True for objects the document convention reads: directly in ``prefix``, readable suffix,
    not hidden, non-empty."""
    return (
        _under(prefix)
        & ~_relative(prefix).contains("/")
        & file_format("file_key").isNotNull()
        & ~file_name("file_key").rlike(r"^[_.]")
        & is_nonempty("body")
    )


def select_line_objects(objects: DataFrame, prefix: str) -> DataFrame:
    """Objects the line convention reads."""
    return objects.where(line_rule(prefix))


def select_document_objects(objects: DataFrame, prefix: str) -> DataFrame:
    """Objects the document convention reads."""
    return objects.where(document_rule(prefix))


def line_records(objects: DataFrame, formats=("csv", "json", "xml"), keep=()) -> DataFrame:
    """Raw records (names and values as written) of selected line-convention objects."""
    return records(objects, json_layout="lines", xml_row_tag=None, xml_attribute_prefix="",
                   formats=tuple(formats), keep=tuple(keep))


def document_records(objects: DataFrame, formats=("csv", "json", "xml"), keep=()) -> DataFrame:
    """Raw records (names and values as written) of selected document-convention objects."""
    return records(objects, json_layout="document", xml_row_tag="record", xml_attribute_prefix="_",
                   formats=tuple(formats), keep=tuple(keep))


def typed_fields(recs: DataFrame, fields=PEOPLE_FIELDS + ("code",), keep=(), numeric=NUMERIC_FIELDS) -> DataFrame:
    """Project line-convention records onto ``fields`` with typed numbers.

    CSV cells holding a missing-value token are NULL. ``height_in`` and
    ``weight_lb`` are the number given, or text that trimmed is a decimal
    number, else NULL; other fields stay text.
    """
    cols = []
    for f in fields:
        v = field_value(F.col("names"), F.col("values"), f, normalize_name_col)
        v = F.when(F.col("format") == "csv", null_missing_tokens(v)).otherwise(v)
        if f in numeric:
            v = F.when(F.col("format") == "json", json_number_to_double(v)).otherwise(decimal_text_to_double(v))
        cols.append(v.alias(f))
    return recs.select("file_key", "row_no", *cols, *keep)


def text_fields(recs: DataFrame, fields=PEOPLE_FIELDS + ("_code",), keep=()) -> DataFrame:
    """Project document-convention records onto ``fields``, every value text as written."""
    cols = [field_value(F.col("names"), F.col("values"), f, normalize_name_col).alias(f) for f in fields]
    return recs.select("file_key", "row_no", *cols, *keep)


def read_line_convention(objects: DataFrame, prefix: str, formats=("csv", "json", "xml"), keep=(),
                         fields=None, numeric=NUMERIC_FIELDS) -> DataFrame:
    """Typed records of the line convention: ``file_key``, ``row_no`` and ``fields``.

    ``fields`` defaults to the people fields plus ``code`` (when XML is read).
    """
    if fields is None:
        fields = PEOPLE_FIELDS + (("code",) if "xml" in formats else ())
    recs = line_records(select_line_objects(objects, prefix), formats, keep)
    return typed_fields(recs, tuple(fields), keep, numeric)


def read_document_convention(objects: DataFrame, prefix: str, formats=("csv", "json", "xml"), keep=(),
                             fields=None) -> DataFrame:
    """All-text records of the document convention: ``file_key``, ``row_no`` and ``fields``.

    ``fields`` defaults to the people fields plus ``_code`` (when XML is read).
    """
    if fields is None:
        fields = PEOPLE_FIELDS + (("_code",) if "xml" in formats else ())
    recs = document_records(select_document_objects(objects, prefix), formats, keep)
    return text_fields(recs, tuple(fields), keep)
