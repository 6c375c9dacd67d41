"""Every job that has reference SQL returns the same rows as DuckDB running it.

Batch jobs are checked on the 0.01 tables and on the odd tables (NULLs,
repeated rows, repeated keys); streaming jobs, which replay the log through
checkpointed queries with a restart, on the 0.001 and odd tables.
"""

from __future__ import annotations

import importlib

import pytest

from compare import assert_matches_sql
from conftest import data_dir

BATCH_MODULES = ["payloads", "benchmark", "latency", "throughput", "audits", "commits", "consumers", "runs", "summaries",
                 "report", "publish", "events_replay"]
STREAM_MODULE = "msgclock.streaming.jobs"


def pairs(module_name: str) -> list[tuple[str, str, str]]:
    mod = importlib.import_module(module_name)
    found = []
    for name in sorted(dir(mod)):
        if name.endswith("_SQL") and not name.startswith("_"):
            query = name[:-4].lower()
            if hasattr(mod, f"{query}_job"):
                found.append((module_name, query, name))
    return found


BATCH = [p for m in BATCH_MODULES for p in pairs(f"msgclock.plans.{m}")]
STREAM = pairs(STREAM_MODULE)


def run_pair(spark, module_name, query, sql_name, scale):
    mod = importlib.import_module(module_name)
    source = data_dir(scale)
    assert_matches_sql(getattr(mod, f"{query}_job")(spark, source), getattr(mod, sql_name), source)


@pytest.mark.parametrize("module_name,query,sql_name", BATCH, ids=[p[1] for p in BATCH])
def test_batch_job_matches_sql(spark, module_name, query, sql_name):
    run_pair(spark, module_name, query, sql_name, "sf0.01")


@pytest.mark.parametrize("module_name,query,sql_name", BATCH, ids=[p[1] for p in BATCH])
def test_batch_job_matches_sql_on_odd_rows(spark, module_name, query, sql_name):
    run_pair(spark, module_name, query, sql_name, "odd")


@pytest.mark.parametrize("module_name,query,sql_name", STREAM, ids=[p[1] for p in STREAM])
def test_stream_job_matches_sql(spark, module_name, query, sql_name):
    run_pair(spark, module_name, query, sql_name, "sf0.001")


@pytest.mark.parametrize("module_name,query,sql_name", STREAM, ids=[p[1] for p in STREAM])
def test_stream_job_matches_sql_on_odd_rows(spark, module_name, query, sql_name):
    run_pair(spark, module_name, query, sql_name, "odd")


def test_every_plan_module_has_reference_sql():
    assert len(BATCH) >= 55 and len(STREAM) >= 10
