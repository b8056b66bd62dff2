"""Large files read by several tasks give the same records as one reader."""

from __future__ import annotations

import csv
import io
import json
import os
import random

import pytest

from sluice.plans.history import clean_history
from sluice.sources.splits import ends_inside, read_large_csv, read_large_json_lines, split_records

# Made-up cell texts with everything that may confuse a reader of lines.
CELLS = ["a", "b,c", 'x"y', "line1\nline2", '"', "", '""', None, 'tail\r\n"q",\n', "  sp ", "5'9\"", "\n\n\n", "é 日"]


@pytest.fixture(params=["64m", "4k", "701"])
def range_size(spark, request):
    """Reads files in ranges of this many bytes."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(n) for n in names]
    for name, value in zip(names, (request.param, "1")):
        spark.conf.set(name, value)
    yield request.param
    for name, value in zip(names, before):
        spark.conf.set(name, value)


def cell(value):
    if value is None:
        return ""
    return '"' + value.replace('"', '""') + '"' if value == "" or any(c in value for c in ',"\n\r') else value


def test_csv_records_at_any_range_size(spark, range_size, scratch_dir):
    rng = random.Random(3)
    rows = [[rng.choice(CELLS) for _ in range(3)] for _ in range(400)]
    body = "﻿a,b,c\r\n" + "".join(",".join(map(cell, r)) + rng.choice(["\n", "\r\n", "\n\n"]) for r in rows)
    path = os.path.join(scratch_dir, "large.csv")
    with open(path, "w", newline="", encoding="utf-8") as out:
        out.write(body)
    tasks = split_records(spark, path, quoted=True).where("record_no < 0").rdd.getNumPartitions()
    assert range_size == "64m" or tasks > 3
    assert [tuple(r)[1:] for r in read_large_csv(spark, path).orderBy("row_no").collect()] == [(k, *r) for k, r in enumerate(rows, 1)]


def bytes_read(spark, df):
    """What collecting ``df`` reads from the local disk."""
    files = spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get("file")
    before = files.getLong("bytesRead")
    df.collect()
    return files.getLong("bytesRead") - before


def test_only_records_over_a_cut_need_a_third_scan(spark, range_size, scratch_dir):
    path = os.path.join(scratch_dir, "large.csv")
    with open(path, "w") as out:
        out.writelines(f'{k},"x, y"\n' for k in range(2000))
    once = bytes_read(spark, spark.read.text(path))
    assert bytes_read(spark, split_records(spark, path, quoted=True)) < 2.5 * once


def test_lines_end_inside_as_a_csv_reader_sees_it():
    for line in ('a,"b', 'a,"b"', '"a""', '"a""",b', "5'9\",b", 'x" ,"', '"","', '","'):
        # A reader that is still inside a value takes the next line into it.
        fields = list(csv.reader(io.StringIO(line + "\nnext")))
        assert ends_inside(line, False) == (len(fields) == 1), line
    assert ends_inside("no quote", True) and not ends_inside('end",b', True) and ends_inside('end","b', True)


def test_json_lines_at_any_range_size(spark, range_size, scratch_dir):
    rows = [{"name": v, "n": k} for k, v in enumerate(CELLS * 30)]
    path = os.path.join(scratch_dir, "large.json")
    with open(path, "w", encoding="utf-8") as out:
        out.write("\n \r\n".join(json.dumps(r, ensure_ascii=bool(r["n"] % 2)) for r in rows))
    got = read_large_json_lines(spark, path, ("name", "n", "absent")).orderBy("row_no").collect()
    assert [tuple(r)[1:] for r in got] == [(k, r["name"], str(r["n"]), None) for k, r in enumerate(rows, 1)]


def test_json_lines_are_numbered_for_each_file_without_python(spark, range_size, scratch_dir):
    for name, size in (("a b.json", 90), ("b.json", 7), ("c.json", 300)):
        with open(os.path.join(scratch_dir, name), "w") as out:
            out.writelines(f'{{"n": {k}}}\n' + "\n" * (k % 3) for k in range(1, size + 1))
    open(os.path.join(scratch_dir, "empty.json"), "w").close()
    records = read_large_json_lines(spark, scratch_dir, ("n",))
    assert "MapInArrow" not in records._jdf.queryExecution().executedPlan().toString()
    rows = sorted((os.path.basename(r.file), r.row_no, int(r.n)) for r in records.collect())
    assert rows == [(name, k, k) for name, size in (("a b.json", 90), ("b.json", 7), ("c.json", 300)) for k in range(1, size + 1)]


def test_history_is_cleaned_across_its_files(spark, scratch_dir):
    files = {
        "one.csv": 'Name,Height In,notes\nAda,70,"two\nlines"\nAda,70,"two\nlines"\n,NaN,\n',
        "two.json": '{"name": "Bo", "weight_lb": 100}\n{"name": "Ada", "height_in": "70", "notes": "two\\nlines"}\n',
    }
    for name, body in files.items():
        with open(os.path.join(scratch_dir, name), "w") as out:
            out.write(body)
    rows = clean_history(spark, [os.path.join(scratch_dir, n) for n in files]).orderBy("file", "row_no").collect()
    assert [(r.file, r.row_no, r.name, r.height_in, r.weight_lb, r.notes) for r in rows] == [
        ("one.csv", 1, "Ada", 70.0, None, "two\nlines"), ("one.csv", 3, "Ada", 70.0, None, "two\nlines"), ("two.json", 1, "Bo", 70.0, 100.0, "two\nlines"),
    ]
