"""Landing objects: one row per stored object.

Every reader in this package starts from an *object table* with at least
``file_key`` (the object's key) and ``body`` (its whole text). Such a table
comes either from a Parquet/Delta-style table that already holds objects as
rows, or from files in a directory (``read_object_directory``). Parsing from
an object table lets each file be read under its own header or row tag in a
single distributed pass, instead of one scan per distinct layout.

Key rules used by the two intake conventions are expressed here as Column
predicates so that Catalyst can push them into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

READABLE_SUFFIXES = (".csv", ".json", ".xml")


def file_name(key: Column | str = "file_key") -> Column:
    """Last path segment of a key."""
    k = F.col(key) if isinstance(key, str) else key
    return F.substring_index(k, "/", -1)


def file_format(key: Column | str = "file_key") -> Column:
    """``csv``, ``json`` or ``xml`` from a case-sensitive suffix of the file name; else NULL."""
    name = file_name(key)
    return (
        F.when(name.endswith(".csv"), F.lit("csv"))
        .when(name.endswith(".json"), F.lit("json"))
        .when(name.endswith(".xml"), F.lit("xml"))
    )


def has_hidden_segment(path: Column) -> Column:
    """True when any ``/``-separated segment of ``path`` starts with ``_`` or ``.``."""
    return F.concat(F.lit("/"), path).rlike(r"/[_.]")


def key_after_bucket(key: Column | str = "file_key") -> Column:
    """The key without its first segment (the bucket)."""
    k = F.col(key) if isinstance(key, str) else key
    return F.regexp_extract(k, r"^[^/]*/(.*)$", 1)


def is_nonempty(body: Column | str = "body") -> Column:
    b = F.col(body) if isinstance(body, str) else body
    return b.isNotNull() & (F.length(b) > 0)


def read_object_table(spark: SparkSession, path: str) -> DataFrame:
    """Objects kept as rows of a Parquet table (``file_key``, ``bucket``, ``body``, ``landed_at``)."""
    return spark.read.parquet(path)


def read_object_directory(
    spark: SparkSession, root: str, recursive: bool = True, glob: str | None = None
) -> DataFrame:
    """Objects stored as files under ``root``.

    Returns ``file_key`` (path relative to ``root``, ``/``-separated, as named),
    ``body`` (UTF-8 text), ``bytes`` and ``landed_at`` (modification time).
    Spark's file listing already leaves out names starting with ``_`` or ``.``.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(root)
    qualified = _qualified_root(spark, root)
    rel = F.when(
        F.startswith(F.col("path"), F.lit(qualified + "/")),
        F.substring(F.col("path"), len(qualified) + 2, 1 << 30),
    ).otherwise(F.col("path"))
    return df.select(
        rel.alias("file_key"),
        F.decode(F.col("content"), "UTF-8").alias("body"),
        F.col("length").alias("bytes"),
        F.col("modificationTime").alias("landed_at"),
    )


def decode_path(uri_path: Column) -> Column:
    """Decode a URI-encoded file path (as in ``_metadata.file_path``); a literal ``+`` stays ``+``."""
    return F.url_decode(F.replace(uri_path, F.lit("+"), F.lit("%2B")))


def _qualified_root(spark: SparkSession, root: str) -> str:
    """Fully qualified URI of ``root`` as Spark's file listing prints it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(hpath).toString()).rstrip("/")
