"""Jobs against their reference SQL, and scans against a brute-force reader."""

import itertools
import os
import re

import pyarrow.parquet as pq
import pytest

import brute
import oracle
from sluice.plans import landing_jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def _objects(tables):
    t = pq.read_table(os.path.join(tables, "landing_files.parquet"), columns=["file_key", "body"]).to_pylist()
    return [(o["file_key"], o["body"]) for o in t]


SCANS = [
    (landing_jobs.scan_landing_ordered, lambda o: brute.scan_lines(o)),
    (landing_jobs.scan_csv_typed, lambda o: brute.scan_lines(o, ("csv",))),
    (landing_jobs.scan_json_lines, lambda o: brute.scan_lines(o, ("json",))),
    (landing_jobs.scan_xml_children, lambda o: brute.scan_lines(o, ("xml",))),
    (landing_jobs.scan_landing_unordered, lambda o: brute.scan_docs(o)),
    (landing_jobs.scan_csv_strings, lambda o: brute.scan_docs(o, ("csv",))),
    (landing_jobs.scan_json_documents, lambda o: brute.scan_docs(o, ("json",))),
    (landing_jobs.scan_xml_records, lambda o: brute.scan_docs(o, ("xml",))),
]


@pytest.mark.parametrize("scan,reference", SCANS, ids=[s.__name__ for s, _ in SCANS])
def test_scan_matches_brute_force(spark, tables, scan, reference):
    df = scan(spark, tables)
    expected = oracle.canon(tuple(r[c] for c in df.columns) for r in reference(_objects(tables)))
    assert oracle.spark_rows(df) == expected


def test_source_order_laws(spark, tables):
    rows = landing_jobs.source_order(spark, tables).collect()
    ords = sorted(r.ord for r in rows)
    assert ords == list(range(1, len(rows) + 1))
    by_ord = [(r.file_key.encode("utf-8"), r.row_no) for r in sorted(rows, key=lambda r: r.ord)]
    assert by_ord == sorted(by_ord)


def test_union_by_name_counts_and_text(spark, tables):
    u = landing_jobs.union_landing(spark, tables)
    assert u.columns == ["file_key", "row_no", "name", "height_in", "weight_lb", "home_city", "member_code",
                         "recorded_at", "code", "_code"]
    n_lines = landing_jobs.scan_landing_ordered(spark, tables).count()
    n_docs = landing_jobs.scan_landing_unordered(spark, tables).count()
    assert u.count() == n_lines + n_docs
    lines = [r.height_in for r in u.where("file_key like 'intake-lines/%'").collect() if r.height_in is not None]
    assert all("." in h and "E" not in h for h in lines)


def _metric(text, factor):
    v = brute._num(text)
    return v * factor if v is not None else 0.0


def test_schema_periods(spark, tables):
    landed = {o.file_key: o.landed_at for o in spark.read.parquet(os.path.join(tables, "landing_files.parquet")).collect()}
    fields = {}
    for r in landing_jobs.discover_schemas(spark, tables).where("data_type != 'null'").collect():
        feed = re.split(r"_\d{4}-\d\d-\d\d", r.file_key.rsplit("/", 1)[-1], maxsplit=1)[0]
        fields.setdefault((feed, r.format, r.column_name), []).append((landed[r.file_key], r.file_key.encode(), r.data_type))
    expected = []
    for field, objects in fields.items():
        runs = [list(run) for _, run in itertools.groupby(sorted(objects), key=lambda o: o[2])]
        starts = [run[0][0] for run in runs] + [None]
        expected += [(*field, k + 1, run[0][2], starts[k], starts[k + 1], len(run)) for k, run in enumerate(runs)]
    assert oracle.spark_rows(landing_jobs.schema_history(spark, tables)) == oracle.canon(expected)
