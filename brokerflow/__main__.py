"""Run one brokerflow job and write its result as Parquet.

    spark-submit -m brokerflow QUERY TABLES_DIR OUTPUT_DIR [--partitions N]
    python -m brokerflow top_movers /data/tables /data/out/top_movers

TABLES_DIR holds the input tables; the session must name a shared
``spark.checkpoint.dir`` for jobs that stage or checkpoint.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from brokerflow.plans import jobs
from brokerflow.session import configure


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="brokerflow", description=__doc__.splitlines()[0])
    parser.add_argument("query", choices=job_names())
    parser.add_argument("tables_dir")
    parser.add_argument("output_dir")
    parser.add_argument("--partitions", type=int, default=None, help="starting shuffle partitions")
    args = parser.parse_args(argv)
    spark = configure(SparkSession.builder.appName(f"brokerflow-{args.query}"), args.partitions).getOrCreate()
    getattr(jobs, args.query)(spark, args.tables_dir).write.mode("overwrite").parquet(args.output_dir)


if __name__ == "__main__":
    main()
