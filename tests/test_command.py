"""The sales job started from the command line: what it leaves, and what a failed run doesn't."""

from __future__ import annotations

import pytest

from tillroll.jobs import command
from tillroll.jobs.sales import sales_summary


def argv(small: str, base, *options: str, transactions: str = "transactions") -> list[str]:
    return ["--transactions", f"{small}/{transactions}.parquet", "--category-meta", f"{small}/category_meta.parquet",
            "--output", f"{base}/out", "--history", f"{base}/history", *options]


def test_default_run_leaves_one_record(spark, small):
    row = command.sales_job_command(spark, small).collect()
    assert len(row) == 1 and row[0].experiment == "experiment"
    assert row[0].steps == ["1_load", "2_features", "3_filter", "4_join", "5_groupby", "6_window_rank", "7_write"]
    assert row[0].input_rows == spark.read.parquet(f"{small}/transactions.parquet").count()
    assert row[0].summary_rows == sales_summary(spark, small).count()
    assert row[0].total_s > 0 and row[0].peak_ram_mb > 0
    assert tuple(row[0].opts) == (False, False, False, 0, 0, False)
