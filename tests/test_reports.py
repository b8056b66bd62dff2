"""Landing reports (audit, header names, schemas) against brute-force versions."""

import os

import pyarrow.parquet as pq
import pytest

import brute
import oracle
from sluice.plans import landing_jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def _objects(tables):
    t = pq.read_table(os.path.join(tables, "landing_files.parquet"), columns=["file_key", "bucket", "body"])
    return [(o["file_key"], o["bucket"], o["body"]) for o in t.to_pylist()]


def test_landing_file_audit(spark, tables):
    got = oracle.spark_rows(landing_jobs.landing_file_audit(spark, tables))
    assert got == oracle.canon(brute.audit(_objects(tables)))


def test_normalize_column_names(spark, tables):
    df = landing_jobs.normalize_column_names(spark, tables)
    assert oracle.spark_rows(df) == oracle.canon(brute.header_names(_objects(tables)))
    for r in df.collect():
        assert r.name == r.name.strip().lower().replace(" ", "_")


def test_discover_schemas(spark, tables):
    df = landing_jobs.discover_schemas(spark, tables)
    assert df.columns == ["file_key", "format", "column_name", "data_type"]
    assert oracle.spark_rows(df) == oracle.canon(brute.schemas(_objects(tables)))
