"""Reading large CSV and JSON Lines files by several tasks, with exact record numbers.

Spark's text source cuts a large file into ranges of bytes and gives each range
whole lines. A line says nothing about its place in the file, and in CSV it may
lie inside a quoted value that began in an earlier range. So the lines are read
twice. The first pass leaves one row for each range: how many records begin in
it and whether it ends inside a quoted value, both for a range that starts
outside and for one that starts inside. Put together in file order, these rows
tell the second pass where each range starts, and it numbers and joins the lines
of its own range. Only records that reach over a cut are shuffled; the ranges that
hold their parts are read once more, if there are any. A line of JSON Lines is a
record by itself, so there Spark's own functions count and number the lines.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.sinks.files import READ_OPTIONS, empty_marks_to_text
from sluice.sources.objects import decode_path

# The rest of a quoted value up to its closing quote; a doubled quote belongs to the value.
_TO_CLOSING_QUOTE = re.compile(r'(?:[^"]|"")*+"')

_RANGE = ["file", "start"]


def ends_inside(line: str, inside: bool) -> bool:
    """Whether a quoted value is still open after ``line``, which starts ``inside`` one or not.

    A quote opens a value only where a value begins; elsewhere, as in 5'9", it is text.
    """
    at = 0
    if not inside and line.startswith('"'):
        inside, at = True, 1
    while True:
        if inside:
            closing = _TO_CLOSING_QUOTE.match(line, at)
            if not closing:
                return True
            at = closing.end()
        comma = line.find(',"', at)
        if comma < 0:
            return False
        inside, at = True, comma + 2


def _inside_before(lines: pa.Array, inside: bool) -> tuple[np.ndarray, bool]:
    """For each line whether a quoted value is open before it, and the same after the last."""
    before, start = np.zeros(len(lines), bool), 0
    for at in np.flatnonzero(pc.match_substring(lines, '"').to_numpy(zero_copy_only=False)):
        before[start : at + 1] = inside
        inside, start = ends_inside(lines[at].as_py(), inside), at + 1
    before[start:] = inside
    return before, inside


def _begins(lines: pa.Array, inside: bool) -> tuple[np.ndarray, np.ndarray, bool]:
    """Which lines begin a record, which continue one, and whether the last leaves one open. Blank lines do neither."""
    blank = pc.equal(pc.utf8_rtrim(lines, "\r"), "").to_numpy(zero_copy_only=False)
    before, inside = _inside_before(lines, inside)
    return ~before & ~blank, before, inside


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
    """Cut batches where a new range of a file starts."""
    for batch in batches:
        files, starts = (pc.run_end_encode(batch.column(c)).run_ends.to_numpy() for c in _RANGE)
        cuts = [0, *np.union1d(files, starts)]
        for low, high in zip(cuts, cuts[1:]):
            piece = batch.slice(low, high - low)
            yield (piece.column("file")[0].as_py(), piece.column("start")[0].as_py()), piece


def _without_return(records: DataFrame) -> DataFrame:
    return records.withColumn("record", F.regexp_replace("record", r"\r\z", ""))


def _numbered_lines(lines: DataFrame) -> DataFrame:
    """Lines that aren't blank, each a record. Ids rise in a range; the lines of earlier ranges turn them into numbers from 0."""
    lines = lines.where(F.btrim("value", F.lit(" \t\r")) != "").withColumn("id", F.monotonically_increasing_id())
    ranges = lines.groupBy(*_RANGE).agg(F.min("id").alias("first_id"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(*_RANGE, "first_id", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first_no"))
    placed = lines.join(F.broadcast(starts), _RANGE)
    return placed.select("file", (F.col("id") - F.col("first_id") + F.col("first_no")).alias("record_no"), F.col("value").alias("record"))


def split_records(spark: SparkSession, path: str, quoted: bool) -> DataFrame:
    """The records of the text files at ``path``: ``file`` (its full path), ``record_no`` from 0, and ``record``.

    With ``quoted``, records are CSV, and line breaks inside quoted values
    belong to them; otherwise each line is a record. Blank lines between records
    are skipped. The result is the same however files are cut for reading.
    """
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    lines = lines.select(decode_path(F.col("_metadata.file_path")).alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")
    if not quoted:
        return _without_return(_numbered_lines(lines))

    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges: dict[tuple[str, int], list[list]] = {}
        for place, piece in _stretches(batches):
            # For a start outside and inside a quoted value: records begun, and whether one is open.
            cases = ranges.setdefault(place, [[0, False], [0, True]])
            for case in cases:
                new, _, case[1] = _begins(piece.column("value"), case[1])
                case[0] += int(new.sum())
        rows = [(*place, *outside, *inside) for place, (outside, inside) in ranges.items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], [*_RANGE, "n_out", "open_out", "n_in", "open_in"])

    def chain(ranges: pd.DataFrame) -> pd.DataFrame:
        ranges, inside, count, out = ranges.sort_values("start"), False, 0, []
        for r in ranges.itertuples():
            after = r.open_in if inside else r.open_out
            out.append((r.file, r.start, inside, count, inside or after))
            count, inside = count + (r.n_in if inside else r.n_out), after
        return pd.DataFrame(out, columns=[*_RANGE, "inside", "first_no", "has_cut"])

    surveyed = lines.mapInArrow(survey, "file string, start long, n_out long, open_out boolean, n_in long, open_in boolean")
    starts = surveyed.groupBy("file").applyInPandas(chain, "file string, start long, inside boolean, first_no long, has_cut boolean")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["file", "start", "record_no", "record", "cut"]

        def rows(place, numbers, records, cut) -> pa.RecordBatch:
            n = len(records)
            return pa.RecordBatch.from_arrays(
                [pa.array([place[0]] * n, pa.string()), pa.array([place[1]] * n, pa.int64()), pa.array(numbers, pa.int64()), pa.array(records, pa.string()), pa.array([cut] * n, pa.bool_())],
                names,
            )

        # The record that the last line seen belongs to: its range, number, lines, and whether an earlier range began it.
        place, count, inside, held, cut = None, 0, False, [], False
        for now, piece in _stretches(batches):
            if now != place:
                if held:
                    yield rows(place, [count - 1], ["\n".join(held)], cut or inside)
                place, count, inside = now, piece.column("first_no")[0].as_py(), piece.column("inside")[0].as_py()
                held, cut = [], inside
            lines = piece.column("value")
            new, more, inside = _begins(lines, inside)
            texts = lines.to_pylist()
            begun = np.flatnonzero(new)
            end = begun[0] if len(begun) else len(texts)
            held += [texts[k] for k in np.flatnonzero(more[:end])]
            if not len(begun):
                continue
            if held:
                yield rows(place, [count - 1], ["\n".join(held)], cut)
            done = [texts[k] for k in begun]
            for k in np.flatnonzero(more[end:]) + end:
                done[np.searchsorted(begun, k) - 1] += "\n" + texts[k]
            yield rows(place, np.arange(count, count + len(done) - 1), done[:-1], False)
            count, held, cut = count + len(done), [done[-1]], False
        if held:
            yield rows(place, [count - 1], ["\n".join(held)], cut or inside)

    def pieces(ranges: DataFrame) -> DataFrame:
        # One row for each range, so the table of starts stays small; a shuffle would mix up the lines.
        placed = lines.join(F.broadcast(ranges.drop("has_cut")), _RANGE)
        return placed.mapInArrow(number, "file string, start long, record_no long, record string, cut boolean")

    # Where no record reaches over a cut, Spark finds no range to join and leaves this scan out.
    joined = pieces(starts.where("has_cut")).where("cut").groupBy("file", "record_no").agg(F.sort_array(F.collect_list(F.struct("start", "record"))).alias("parts"))
    whole = joined.select("file", "record_no", F.array_join("parts.record", "\n").alias("record"))
    records = pieces(starts).where("NOT cut").select("file", "record_no", "record").union(whole)
    return _without_return(records)


def read_large_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Records of CSV files that share one header: ``file``, ``row_no`` from 1, and the header's columns.

    All values are text unless ``schema`` gives the columns in the files' order.
    An empty cell is NULL and a quoted empty one the empty string.
    """
    if schema is None:
        header = spark.read.options(**READ_OPTIONS).option("recursiveFileLookup", "true").csv(path).columns
        schema = T.StructType([T.StructField(c.lstrip("\ufeff"), T.StringType()) for c in header])
    elif isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    # Numbered, because names may repeat or need quoting.
    cells = T.StructType([T.StructField(f"c{k}", f.dataType) for k, f in enumerate(schema)])
    records = split_records(spark, path, quoted=True).where("record_no > 0")
    options = {k: v for k, v in READ_OPTIONS.items() if k != "header"}
    row = F.from_csv("record", cells.toDDL(), options | {"multiLine": "true", "mode": "FAILFAST", "maxCharsPerColumn": "-1"})
    read = records.select("file", F.col("record_no").alias("row_no"), row.alias("row")).select("file", "row_no", "row.*")
    return empty_marks_to_text(read).toDF("file", "row_no", *schema.names)


def read_large_json_lines(spark: SparkSession, path: str, fields: tuple[str, ...]) -> DataFrame:
    """Records of JSON Lines files, the values of ``fields`` as text: ``file``, ``row_no`` from 1, and ``fields``."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in fields])
    row = F.from_json("record", schema, {"mode": "FAILFAST"})
    records = split_records(spark, path, quoted=False)
    return records.select("file", (F.col("record_no") + 1).alias("row_no"), row.alias("row")).select("file", "row_no", "row.*")
