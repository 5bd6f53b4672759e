"""The plans Spark chooses: join strategies, pushed filters, partial top-k, partitioning, caches."""

from __future__ import annotations

import contextlib
import io

from tests.helpers import assert_same_rows
from tillroll.jobs import pipeline, sales


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_shuffle_join_never_broadcasts(spark, small):
    plan = plan_of(sales.enrich_shuffle(spark, small))
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_broadcast_join(spark, small):
    plan = plan_of(sales.enrich_broadcast(spark, small))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_filters_and_columns_reach_the_scan(spark, small):
    plan = plan_of(sales.sales_summary(spark, small))
    assert "PushedFilters" in plan and "GreaterThan(discount,0.1)" in plan
    assert "IsNotNull(price)" in plan


def test_top_k_limits_each_task_before_the_shuffle(spark, small):
    plan = plan_of(sales.top_k_per_category(spark, small))
    assert plan.count("WindowGroupLimit") >= 2


def test_repartition_and_coalesce(spark, small):
    assert "RoundRobinPartitioning(8)" in plan_of(pipeline.repartition(spark, small))
    co = pipeline.coalesce(spark, small)
    assert "Exchange" not in plan_of(co)
    counts = {r.setting: r for r in pipeline.partition_count(spark, small).collect()}
    assert counts["repartition"].partitions == 8 and counts["repartition"].nonempty == 8
    assert counts["coalesce"].partitions <= min(4, counts["none"].partitions)
    assert len({r.rows for r in counts.values()}) == 1


def test_adaptive_leaves_caller_settings_alone(spark, small):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    on = pipeline.adaptive(spark, small, enabled=True)
    off = pipeline.adaptive(spark, small, enabled=False)
    assert spark.conf.get("spark.sql.adaptive.enabled") == before
    assert on.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
    assert off.sparkSession.conf.get("spark.sql.adaptive.enabled") == "false"
    assert sorted(on.collect()) == sorted(off.collect())


def cached(spark) -> set[int]:
    return set(spark.sparkContext._jsc.getPersistentRDDs())


def test_runs_release_their_caches(spark, small):
    before = cached(spark)
    pipeline.cache_release(spark, small).collect()
    pipeline.cache_postfilter(spark, small).collect()
    assert cached(spark) <= before


def test_stage_counts_never_grow(spark, small):
    c = {r.stage: r.rows for r in pipeline.stage_row_counts(spark, small).collect()}
    assert c["1_load"] >= c["2_features"] >= c["3_filter"] == c["4_join"]
    assert c["5_groupby"] == sales.sales_summary(spark, small).count()
    assert c["6_window_rank"] == sales.top_k_per_category(spark, small).count()


def test_no_python_evaluation_in_query_plans(spark, small):
    from tillroll.jobs import runs, streams

    lazy = [sales.sales_summary, sales.enrich_shuffle, sales.rank_in_category,
            sales.top_k_per_category, sales.daily_sales_summary, sales.dedup_transactions,
            sales.top_users_by_revenue, sales.unmatched_categories, sales.approx_distinct_users,
            sales.approx_revenue_quantiles, sales.skew_report, pipeline.stage_row_counts,
            runs.run_records, runs.step_metrics, runs.speedup_vs_baseline, runs.step_breakdown,
            streams.purchase_sessions_backfill]
    for fn in lazy:
        plan = plan_of(fn(spark, small))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, fn.__name__
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, fn.__name__


def test_shuffle_join_stays_sort_merge_after_adaptive_replanning(spark, small):
    df = sales.enrich_shuffle(spark, small)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in final
    assert "SortMergeJoin" in final and "BroadcastHashJoin" not in final


def test_rank_reads_the_feed_twice(spark, small):
    df = sales.rank_in_category(spark, small)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in final.splitlines()
             if "FileScan parquet" in line and "transactions.parquet" in line]
    assert len(scans) == 2, final


def test_cache_options_add_their_steps_and_leave_nothing_cached(spark, small):
    from tillroll.plans.sales_job import SalesOptions, SalesRun

    before = cached(spark)
    opts = SalesOptions(cache=True, cache_prefilter=True, broadcast=True, coalesce=2)
    with SalesRun(spark, pipeline.loader(small), opts, label="6k_local_cache_both") as run:
        result = run.run()
    assert {"2_cache_prefilter", "3_cache"} <= set(result.checkpoints)
    assert result.partitions is not None and result.partitions <= 2
    assert cached(spark) <= before
    assert result.summary.count() == result.stage_rows["5_groupby"]


def test_repartition_sends_no_worked_out_columns(spark, small):
    df = pipeline.repartition(spark, small)
    sent = next(line for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Repartition" in line)
    below = df._jdf.queryExecution().optimizedPlan().toString().split(sent)[1]
    assert "AS revenue" not in below and "AS price_bucket" not in below
    assert df.columns[-2:] == ["revenue", "price_bucket"]
