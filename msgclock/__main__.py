"""Run one job over a folder of log tables and write its result as parquet.

    python -m msgclock JOB SOURCE_DIR OUTPUT_DIR [--master local[8]] [--shuffle-partitions N]
    python -m msgclock --list

On a cluster, submit this module with spark-submit and leave ``--master``
out.  Jobs are the ``*_job`` functions of the plan and streaming modules.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from msgclock.session import build_session

JOB_MODULES = ["msgclock.plans.audits", "msgclock.plans.benchmark", "msgclock.plans.commits",
               "msgclock.plans.events_replay", "msgclock.plans.latency", "msgclock.plans.payloads",
               "msgclock.plans.publish", "msgclock.plans.report", "msgclock.plans.runs",
               "msgclock.plans.throughput", "msgclock.streaming.jobs"]


def available_jobs() -> dict:
    jobs = {}
    for name in JOB_MODULES:
        module = importlib.import_module(name)
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                jobs[attr[:-len("_job")]] = getattr(module, attr)
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="msgclock", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--master")
    parser.add_argument("--shuffle-partitions", type=int)
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        print("\n".join(sorted(jobs)))
        return 0
    if not (args.job and args.source_dir and args.output_dir) or args.job not in jobs:
        parser.error("give a known JOB, SOURCE_DIR and OUTPUT_DIR (see --list)")
    spark = build_session(args.master, f"msgclock-{args.job}", args.shuffle_partitions)
    jobs[args.job](spark, args.source_dir).write.mode("overwrite").parquet(args.output_dir)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
