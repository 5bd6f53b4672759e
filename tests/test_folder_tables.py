"""Feeds stored as folders of part files, settings of the caller, and rows with missing facts."""

from __future__ import annotations

import shutil

import pytest

from tests.helpers import assert_same_rows
from tillroll.jobs import runs, streams, synth
from tillroll.operators.steplog import invalid_step_lines
from tillroll.plans.sales_job import SalesOptions, session_for


@pytest.fixture(scope="module")
def split_root(spark, small, tmp_path_factory):
    """The small tables, the feeds among them as folders of three part files."""
    root = tmp_path_factory.mktemp("split")
    for table in ("transactions", "run_history", "step_log"):
        spark.read.parquet(f"{small}/{table}.parquet").repartition(3).write.parquet(f"{root}/{table}.parquet")
    for table in ("category_meta", "variant_options"):
        shutil.copy(f"{small}/{table}.parquet", root)
    return str(root)


@pytest.mark.parametrize("query", ["ingest_transactions", "stream_ingest", "stream_hourly_summary", "purchase_sessions",
                                   "stream_top_k_per_category", "stream_dedup", "stream_run_upsert", "stream_run_records"])
def test_stream_reads_a_folder_like_a_file(spark, small, split_root, query):
    one, parts = (getattr(streams, query)(spark, root) for root in (small, split_root))
    assert one.count() > 0
    assert_same_rows(parts.select(*one.columns), one.toPandas())


def test_sales_session_starts_from_the_callers_settings(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "77")
    try:
        own = session_for(spark, SalesOptions(aqe=False))
        assert own.conf.get("spark.sql.shuffle.partitions") == "77"
        assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_a_step_line_without_a_step_is_invalid(spark):
    line = spark.createDataFrame([(None, 1.0, 1.0)], "step string, elapsed_s double, ram_mb double")
    assert invalid_step_lines(line).first()["reason"] == "unknown_step"


def test_stand_in_size_is_a_parameter(spark, small):
    assert synth.generate_transactions(spark, small, n_rows=500).count() == 500


def test_heap_steps_are_those_of_the_comparison(spark, small):
    steps = runs.heap_steps(spark, small).collect()
    shown = {(r.cluster, r.step_no, r.step) for r in runs.heap_by_step(spark, small).collect()}
    assert [tuple(r) for r in steps] == sorted(shown)
