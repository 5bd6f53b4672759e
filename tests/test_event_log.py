"""A real run of the sales job, logged by Spark, becomes step measurements and a run record."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
import textwrap

from tillroll.operators.events import app_records, step_metrics
from tillroll.plans.sales_job import STEPS
from tillroll.sources.event_log import read_event_logs
from tillroll.sources.tables import read_table

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

RUN = textwrap.dedent("""
    import sys
    sys.path.insert(0, sys.argv[1])
    from pyspark.sql import SparkSession
    spark = (SparkSession.builder.master("local[2]").appName("6k_local_baseline")
             .config("spark.ui.enabled", "false")
             .config("spark.sql.shuffle.partitions", "4")
             .config("spark.eventLog.enabled", "true").config("spark.eventLog.dir", sys.argv[3])
             .config("spark.eventLog.compress", "false")
             .config("spark.eventLog.logStageExecutorMetrics", "true")
             .config("spark.executor.metrics.pollingInterval", "100")
             .getOrCreate())
    from tillroll.jobs.pipeline import loader
    from tillroll.plans.sales_job import SalesOptions, SalesRun
    with SalesRun(spark, loader(sys.argv[2]), SalesOptions(), label="6k_local_baseline") as run:
        run.run()
    spark.stop()
""")


def test_logged_run_becomes_a_run_record(spark, small):
    logs = tempfile.mkdtemp(prefix="tillroll-eventlog-")
    subprocess.run([sys.executable, "-c", RUN, REPO, small, logs], check=True,
                   capture_output=True, timeout=600)
    events = read_event_logs(spark, logs)
    steps = {r.step: r for r in step_metrics(events).collect()}
    assert set(steps) == {"1_load", "2_features", "3_filter", "4_join", "5_groupby",
                          "6_window_rank"}
    assert all(r.experiment == "6k_local_baseline" and r.elapsed_s >= 0 for r in steps.values())
    assert any(r.ram_mb is not None and r.ram_mb > 0 for r in steps.values())
    recs = app_records(events, read_table(spark, small, "variant_options")).collect()
    assert len(recs) == 1
    rec = recs[0]
    assert rec.total_s > 0 and rec.opts is not None and not rec.opts.cache
    assert set(rec.checkpoints) <= set(STEPS)
