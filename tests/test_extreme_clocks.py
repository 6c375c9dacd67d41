"""No payload stops a job: send times near the ends of a bigint, made up for the test."""

from __future__ import annotations

import importlib
import os

import pytest
from pyspark.sql import functions as F

from msgclock.sources.tables import SCHEMAS, read_table
from test_sql_equivalence import BATCH_MODULES, STREAM_MODULE

TIMES = [*[-5_000_000_000_000_000_000 - i for i in range(4)], 9_223_372_036_854_775_807, -9_223_372_036_854_775_808]


JOBS = [(module, name) for module in (*[f"msgclock.plans.{m}" for m in BATCH_MODULES], STREAM_MODULE)
        for name in sorted(vars(importlib.import_module(module))) if name.endswith("_job") and name[0] != "_"]


@pytest.fixture(scope="module")
def tables(spark, sf0001, tmp_path_factory):
    """The log tables with a few more messages in every run."""
    folder = str(tmp_path_factory.mktemp("extreme"))
    for name in (*SCHEMAS, "events"):
        table = read_table(spark, sf0001, name)
        if name in ("published", "deliveries"):
            more = (table.dropDuplicates(["run_id"]).withColumn("n", F.explode(F.sequence(F.lit(0), F.lit(len(TIMES) - 1))))
                    .withColumn("Time", F.get(F.array(*map(F.lit, TIMES)), F.col("n")))
                    .withColumn("value", F.format_string('{"message_no":%d,"Time":%d}', F.col("n") + 900_000, "Time"))
                    .withColumn("offset", F.col("n") + 800_000))
            table = table.unionByName(more.select(table.columns))
        table.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("module, name", JOBS, ids=lambda x: x.rsplit(".", 1)[-1])
def test_job_finishes(spark, tables, module, name):
    getattr(importlib.import_module(module), name)(spark, tables).write.format("noop").mode("overwrite").save()
