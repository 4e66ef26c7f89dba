"""Run one job from the command line and write its result.

    python -m sensorium contexts.context_fusion_batch /data/tables /data/out/contexts
    python -m sensorium media.media_manifest /data/tables /data/out/manifest --format json

JOB names a function of ``sensorium.plans`` as ``<module>.<function>``; it reads
the Parquet tables in INPUT and its result is written to OUTPUT (Parquet by
default), replacing what was there. Cluster settings come from spark-submit or the
environment; the job itself sets only the session time zone.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sensorium", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> in sensorium.plans, e.g. contexts.context_fusion_batch")
    parser.add_argument("input", help="folder holding the input Parquet tables")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"sensorium.plans.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"sensorium {args.job}").getOrCreate()
    job(spark, args.input).write.mode("overwrite").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
