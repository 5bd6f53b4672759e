"""Sales and run queries against SQL that states their results, on small and on odd tables."""

from __future__ import annotations

import pytest

from tests.conftest import duck_for
from tests.helpers import assert_same_rows
from tillroll.jobs import pipeline, runs, sales, streams

CASES = [
    (sales.drop_incomplete, sales.DROP_INCOMPLETE_SQL),
    (sales.revenue, sales.REVENUE_SQL),
    (sales.price_bucket, sales.PRICE_BUCKET_SQL),
    (sales.discount_filter, sales.DISCOUNT_FILTER_SQL),
    (sales.featured_transactions, sales.FEATURED_SQL),
    (sales.category_dimension, sales.CATEGORY_DIMENSION_SQL),
    (sales.enrich_shuffle, sales.ENRICH_SQL),
    (sales.enrich_broadcast, sales.ENRICH_SQL),
    (sales.sales_summary, sales.SALES_SUMMARY_SQL),
    (sales.summary_sorted, sales.SUMMARY_SORTED_SQL),
    (sales.rank_in_category, sales.RANK_IN_CATEGORY_SQL),
    (sales.top_k_per_category, sales.TOP_K_PER_CATEGORY_SQL),
    (sales.daily_sales_summary, sales.DAILY_SALES_SUMMARY_SQL),
    (sales.bucket_mix, sales.BUCKET_MIX_SQL),
    (sales.top_users_by_revenue, sales.TOP_USERS_BY_REVENUE_SQL),
    (sales.late_arrival_report, sales.LATE_ARRIVAL_REPORT_SQL),
    (sales.transaction_quarantine, sales.TRANSACTION_QUARANTINE_SQL),
    (sales.dedup_transactions, sales.DEDUP_TRANSACTIONS_SQL),
    (sales.unmatched_categories, sales.UNMATCHED_CATEGORIES_SQL),
    (sales.skew_report, sales.SKEW_REPORT_SQL),
    (streams.purchase_sessions_backfill, streams.PURCHASE_SESSIONS_SQL),
    (sales.bought_together, sales.BOUGHT_TOGETHER_SQL),
    (sales.buyer_scores, sales.BUYER_SCORES_SQL),
    (pipeline.variant_plan_check, pipeline.VARIANT_PLAN_CHECK_SQL),
    (pipeline.late_sales_corrections, pipeline.LATE_SALES_CORRECTIONS_SQL),
    (pipeline.stage_row_counts, pipeline.STAGE_ROW_COUNTS_SQL),
    (pipeline.summary_merge, pipeline.SUMMARY_SQL),
    (pipeline.repartition, pipeline.FILTERED_SQL),
    (pipeline.coalesce, pipeline.FILTERED_SQL),
    (pipeline.adaptive, pipeline.SUMMARY_SQL),
    (pipeline.cache_prefilter, pipeline.SUMMARY_SQL),
    (pipeline.cache_postfilter, pipeline.SUMMARY_SQL),
    (pipeline.cache_release, pipeline.SUMMARY_SQL),
    (pipeline.csv_single_file_sink, pipeline.SUMMARY_SQL),
    (pipeline.sales_job, pipeline.SUMMARY_SQL),
]

RUN_CASES = [
    (runs.run_upsert, runs.RUN_UPSERT_SQL),
    (runs.run_label_parse, runs.RUN_LABEL_PARSE_SQL),
    (runs.run_metric_lookup, runs.RUN_METRIC_LOOKUP_SQL),
    (runs.time_vs_size, runs.TIME_VS_SIZE_SQL),
    (runs.speedup_vs_baseline, runs.SPEEDUP_VS_BASELINE_SQL),
    (runs.cache_placement, runs.CACHE_PLACEMENT_SQL),
    (runs.partition_strategies, runs.PARTITION_STRATEGIES_SQL),
    (runs.step_breakdown, runs.STEP_BREAKDOWN_SQL),
    (runs.peak_heap_vs_size, runs.PEAK_HEAP_VS_SIZE_SQL),
    (runs.heap_by_step, runs.HEAP_BY_STEP_SQL),
    (runs.run_summary, runs.RUN_SUMMARY_SQL),
    (runs.best_variant, runs.BEST_VARIANT_SQL),
    (runs.repeat_run_stats, runs.REPEAT_RUN_STATS_SQL),
    (runs.event_log_ingest, runs.EVENT_LOG_INGEST_SQL),
    (runs.run_regressions, runs.RUN_REGRESSIONS_SQL),
    (runs.option_effects, runs.OPTION_EFFECTS_SQL),
    (runs.layout_comparison, runs.LAYOUT_COMPARISON_SQL),
    (runs.step_log_validation, runs.STEP_LOG_VALIDATION_SQL),
    (runs.run_records, runs.RUN_RECORDS_SQL),
    (runs.history_merge, runs.HISTORY_MERGE_SQL),
    (runs.step_metrics, runs.STEP_METRICS_SQL),
    (runs.event_log_history, runs.EVENT_LOG_HISTORY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES + RUN_CASES, ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_expected_sql(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    expected = duck_for(root).sql(sql).df()
    assert_same_rows(fn(spark, root), expected)
