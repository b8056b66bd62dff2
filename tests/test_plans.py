"""Physical-plan properties the jobs rely on at scale."""

import os

import pytest

from sluice.plans import landing_jobs, load_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize(
    "job",
    [
     
     load_jobs.verify_loads],
)
def test_record_jobs_stay_in_the_jvm(spark, tables, job):
    plan = _plan(job(spark, tables))
    assert "EvalPython" not in plan and "MapInPandas" not in plan


def test_scan_runs_the_xml_parser_once(spark, tables):
    plan = _plan(landing_jobs.scan_landing_ordered(spark, tables))
    assert plan.count("ArrowEvalPython") == 1


def test_scan_prunes_columns_and_pushes_the_prefix(spark, tables):
    df = landing_jobs.scan_landing_unordered(spark, tables)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(file_key,intake-docs/raw/)" in text
    assert "landed_at" not in text.split("ReadSchema")[1].split("\n")[0]
