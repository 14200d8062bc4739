"""Run one job and store its result: ``python -m tessera <module>:<job> <root> <output> [--mode overwrite]``.

``module`` is one of the job modules in ``tessera.plans`` (retail, customers, ledger, clickstream, churn, layout,
text); ``root`` is the folder of landed tables; the result is written as Parquet to ``output``.  Spark settings come
from ``spark-submit`` or ``--conf KEY=VALUE``; ``spark.checkpoint.dir`` must name shared storage.
"""

from __future__ import annotations

import argparse
import importlib

from tessera.session import build_session

JOB_MODULES = ("retail", "customers", "ledger", "clickstream", "churn", "layout", "text")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tessera", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>:<job>, for example retail:monthly_store_category_sales")
    parser.add_argument("root", help="folder holding the landed tables, one <name>.parquet each")
    parser.add_argument("output", help="where the result is written as Parquet")
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "ignore"])
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE",
                        help="Spark setting, for example spark.checkpoint.dir=s3a://bucket/checkpoints")
    args = parser.parse_args(argv)
    module_name, _, job_name = args.job.partition(":")
    if module_name not in JOB_MODULES or not job_name:
        parser.error(f"job must be <module>:<job> with module in {', '.join(JOB_MODULES)}")
    job = getattr(importlib.import_module(f"tessera.plans.{module_name}"), job_name, None)
    if job is None or job_name.startswith("_"):
        parser.error(f"no job {job_name} in tessera.plans.{module_name}")
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(conf=conf)
    job(spark, args.root).write.mode(args.mode).parquet(args.output)


if __name__ == "__main__":
    main()
