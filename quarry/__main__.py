"""Run one job over a folder of tables and write its result.

    python -m quarry <job> <tables_dir> <output_dir> [--format parquet|json]
    python -m quarry --list

Job names are the ``*_job`` functions of ``quarry.plans`` and
``quarry.streaming.pipelines`` without the suffix (for example
``hourly_summary`` or ``stream_bronze_to_silver``).
"""

from __future__ import annotations

import argparse
import importlib
import sys

MODULES = (
    "quarry.plans.strict", "quarry.plans.lenient", "quarry.plans.ingest", "quarry.plans.gold",
    "quarry.plans.reports", "quarry.plans.publish", "quarry.plans.outputs", "quarry.plans.runs", "quarry.plans.replay",
    "quarry.streaming.pipelines", "quarry.streaming.business_rollups", "quarry.streaming.lenient_archive",
    "quarry.streaming.gold_sink",
)


def jobs() -> dict:
    found = {}
    for name in MODULES:
        module = importlib.import_module(name)
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                found[attr[: -len("_job")]] = getattr(module, attr)
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="quarry", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json"])
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not (args.tables_dir and args.output_dir):
        parser.error("give a job from --list, a tables folder and an output folder")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"quarry-{args.job}").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    result = available[args.job](spark, args.tables_dir)
    result.write.mode("errorifexists").format(args.format).save(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
