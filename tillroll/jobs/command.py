"""The sales job as a command.

    python -m tillroll.jobs.command --transactions s3a://shop/transactions.parquet \\
        --category-meta s3a://shop/category_meta.parquet --output s3a://shop/reports \\
        --history s3a://shop/history --label 3M_3dn_cache --cache

It leaves the ordered summary as one headered CSV file in ``<output>/<label>/agg`` and a
record of the run in the history, where it replaces the label's earlier record. Execution
options change how Spark runs the job, never the summary. A run that fails leaves no record
and ends with status 1; unusable arguments end with status 2.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.history import HistoryLocation
from tillroll.plans.sales_job import STEPS, SalesOptions, SalesResult, SalesRun, read_summary_csv
from tillroll.session import checkpoint_root, work_dir
from tillroll.sources.csv import read_csv
from tillroll.sources.schemas import CATEGORY_META, TRANSACTIONS
from tillroll.sources.tables import table_path

log = logging.getLogger(__name__)


def arguments() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m tillroll.jobs.command", description="Run the sales job.")
    parser.add_argument("--transactions", required=True, help="file or folder of the transactions feed")
    parser.add_argument("--category-meta", required=True, help="file or folder of the category table")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet", help="format of both inputs; CSV has headers")
    parser.add_argument("--output", required=True, help="folder for the summaries, one sub-folder a label")
    parser.add_argument("--history", required=True, help="folder of the run history")
    parser.add_argument("--label", default="experiment", help="name of the run (default: %(default)s)")
    for flag, text in (("--cache", "keep the filtered rows in memory"), ("--cache-prefilter", "keep the rows before the filter in memory"),
                       ("--broadcast", "copy the category table to every task"), ("--aqe", "let Spark change its plan while it runs")):
        parser.add_argument(flag, action="store_true", help=text)
    for flag, text in (("--repartition", "spread the filtered rows over N partitions"), ("--coalesce", "merge them into at most N partitions")):
        parser.add_argument(flag, type=int, default=0, metavar="N", help=f"{text} (0: off)")
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> SalesResult:
    def read(session: SparkSession, path: str, schema) -> DataFrame:
        return read_csv(session, path, schema) if args.format == "csv" else session.read.schema(schema).parquet(path)

    def load(session: SparkSession) -> tuple[DataFrame, DataFrame]:
        return read(session, args.transactions, TRANSACTIONS), read(session, args.category_meta, CATEGORY_META)

    if not checkpoint_root(spark):
        spark.sparkContext.setCheckpointDir(f"{args.output.rstrip('/')}/_checkpoints")
    options = SalesOptions(**{name: getattr(args, name) for name in SalesOptions.__dataclass_fields__})
    with SalesRun(spark, load, options, label=args.label, output_dir=args.output, history_dir=args.history) as job:
        return job.run()


def main(argv: list[str] | None = None) -> int:
    """Run the command; the status is 0 only if the summary and the record were written."""
    args = arguments().parse_args(argv)
    try:
        result = run(SparkSession.builder.appName(f"sales job {args.label}").getOrCreate(), args)
    except Exception:
        log.exception("the sales job %s failed", args.label)
        return 1
    log.info("%s: %d rows read, summary in %s", args.label, result.stage_rows["1_load"], result.output_path)
    return 0


def run_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """What a finished command left: its history record, the rows it read and the rows of its summary."""
    record = HistoryLocation(spark, args.history).read().where(F.col("experiment") == args.label)
    steps = F.filter(F.array(*map(F.lit, STEPS)), lambda s: F.map_contains_key("checkpoints", s))
    read = read_csv(spark, args.transactions, TRANSACTIONS) if args.format == "csv" else spark.read.parquet(args.transactions)
    summary = read_summary_csv(spark, f"{args.output.rstrip('/')}/{args.label}/agg")
    return record.select("experiment", F.lit(read.count()).cast("long").alias("input_rows"),
                         F.lit(summary.count()).cast("long").alias("summary_rows"), steps.alias("steps"),
                         "total_s", "peak_ram_mb", "opts")


def sales_job_command(spark: SparkSession, root: str, *options: str) -> DataFrame:
    """The record that the sales job leaves when it is started from the command line."""
    base = work_dir(spark, "sales_job_command")
    argv = ["--transactions", table_path(root, "transactions"), "--category-meta", table_path(root, "category_meta"),
            "--output", f"{base}/output", "--history", f"{base}/history", *options]
    status = main(argv)
    if status:
        raise RuntimeError(f"the sales job ended with status {status}")
    return run_report(spark, arguments().parse_args(argv))


if __name__ == "__main__":
    logging.basicConfig(level=logging.INFO)
    sys.exit(main())
