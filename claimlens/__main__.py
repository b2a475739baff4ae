"""Command line: run one job over a warehouse folder.

    python -m claimlens list
    python -m claimlens run model_table --source /data/warehouse --out /data/out/model_table
    python -m claimlens run target_code_rules --source ... --out ... --export
    python -m claimlens import --source /data/delivery --out /data/warehouse --quarantine /data/damaged
    python -m claimlens run drug_features --source /data/delivery --format delimited --out ...

``--out`` writes the result as Parquet (replacing what is there); with
``--export`` jobs that have a fixed text layout write that instead.  Without
``--out`` the first rows are shown.  ``--checkpoint-dir`` sets
``spark.checkpoint.dir`` for jobs that store intermediate tables; on a
cluster pass a folder every executor can reach.  These tables are removed when
the job ends.

``import`` stores a delivery of headerless comma-separated files, one subfolder
for each table, as a warehouse folder for all jobs.  ``--format delimited`` does
so for one run.  ``--missing`` names columns that the files lack.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from claimlens.plans.catalog import EXPORTS, JOBS
from claimlens.session import RECOMMENDED_CONF, dropping_intermediate_tables, new_work_dir
from claimlens.sources import import_delivery


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="claimlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--source", required=True, help="folder holding the raw tables")
    run.add_argument("--out", help="output path")
    run.add_argument("--export", action="store_true", help="write the job's text export")
    run.add_argument("--target", help="target code category, for the jobs on target rules")
    run.add_argument("--checkpoint-dir", help="shared folder for intermediate tables")
    run.add_argument("--format", choices=["parquet", "delimited"], default="parquet", help="what the source folder holds")
    importing = sub.add_parser("import")
    importing.add_argument("--source", required=True, help="folder with a subfolder of files for each table")
    importing.add_argument("--out", required=True, help="new warehouse folder")
    importing.add_argument("--quarantine", required=True, help="new folder for damaged records")
    importing.add_argument("--checkpoint-dir", help=argparse.SUPPRESS)
    for command in (run, importing):
        command.add_argument("--missing", nargs="*", default=[], help="columns that delimited files lack")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            print(name)
        return
    builder = SparkSession.builder.appName(f"claimlens-{getattr(args, 'job', 'import')}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if args.checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", args.checkpoint_dir)
    spark = builder.getOrCreate()
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    if args.command == "import":
        import_delivery(spark, args.source, args.out, args.quarantine, missing=tuple(args.missing))
        return
    options = {}
    if args.target:
        if not args.job.startswith("target_code_"):
            parser.error("--target goes with the jobs target_code_...")
        options["target"] = args.target
    if args.export and (args.job not in EXPORTS or not args.out):
        parser.error("--export needs --out and a job with a text export: " + ", ".join(sorted(EXPORTS)))
    with dropping_intermediate_tables(spark):
        if args.format == "delimited":
            delivery, args.source = args.source, new_work_dir(spark, "warehouse")
            import_delivery(spark, delivery, args.source, new_work_dir(spark, "damaged-records"), missing=tuple(args.missing))
        if args.export:
            EXPORTS[args.job](spark, args.source, args.out, **options)
        elif args.out:
            JOBS[args.job](spark, args.source, **options).write.mode("overwrite").parquet(args.out)
        else:
            JOBS[args.job](spark, args.source, **options).show(20, truncate=False)


if __name__ == "__main__":
    main()
