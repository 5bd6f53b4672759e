"""Queries that run the tunable sales job or exercise one of its execution options."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.jobs.sql_common import FEATURED_CTE, SUMMARY_SELECT
from tillroll.operators import aggregate as agg
from tillroll.operators import enrich as enrich_ops
from tillroll.operators import features as feat
from tillroll.operators.ranking import top_k_per_category
from tillroll.plans.corrections import DailySales, late_corrections
from tillroll.plans.executed import PlanFacts, executed_nodes
from tillroll.plans.sales_job import (
    SalesOptions,
    SalesRun,
    filtered_sales,
    read_summary_csv,
    session_for,
    size_label,
    summary_order,
)
from tillroll.plans.variants import compare_runs, run_variants, variant_options
from tillroll.session import work_dir
from tillroll.sources.csv import write_single_csv
from tillroll.sources.tables import read_table


def loader(root: str):
    """Loads the job's inputs through whatever session the run uses."""
    def load(s: SparkSession) -> tuple[DataFrame, DataFrame]:
        return read_table(s, root, "transactions"), read_table(s, root, "category_meta")
    return load


def _size(spark: SparkSession, root: str) -> str:
    return size_label(read_table(spark, root, "transactions").count())


def repartition(spark: SparkSession, root: str, n: int = 8) -> DataFrame:
    """Discounted featured sales spread round-robin over n partitions after the filter."""
    return filtered_sales(read_table(spark, root, "transactions"), SalesOptions(repartition=n))


def coalesce(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    """Discounted featured sales merged into at most n partitions without a shuffle."""
    return filtered_sales(read_table(spark, root, "transactions"), SalesOptions(coalesce=n))


FILTERED_SQL = f"WITH {FEATURED_CTE} SELECT * FROM discounted"


def _run_summary(spark: SparkSession, root: str, options: SalesOptions, label: str) -> DataFrame:
    with SalesRun(spark, loader(root), options, label=label) as run:
        return run.run().summary


def cache_prefilter(spark: SparkSession, root: str) -> DataFrame:
    """Sales summary of a run that caches the featured rows before the discount filter."""
    return _run_summary(spark, root, SalesOptions(cache_prefilter=True), "cache_prefilter")


def cache_postfilter(spark: SparkSession, root: str) -> DataFrame:
    """Sales summary of a run whose summary and top-3 branches share one cached filtered table."""
    return _run_summary(spark, root, SalesOptions(cache=True), "cache")


def cache_release(spark: SparkSession, root: str) -> DataFrame:
    """Sales summary of a run that caches before and after the filter and releases both."""
    return _run_summary(spark, root, SalesOptions(cache=True, cache_prefilter=True), "cache_release")


def adaptive(spark: SparkSession, root: str, enabled: bool = True) -> DataFrame:
    """Sales summary planned with adaptive execution on (or explicitly off)."""
    s = session_for(spark, SalesOptions(aqe=enabled))
    fact = feat.discount_filter(feat.featured(read_table(s, root, "transactions")))
    dim = enrich_ops.category_dimension(read_table(s, root, "category_meta"))
    return agg.sales_summary(enrich_ops.enrich(fact, dim, broadcast=False))


SUMMARY_SQL = f"""
WITH {FEATURED_CTE}
SELECT category, region, tier, {SUMMARY_SELECT}
FROM enriched GROUP BY category, region, tier
"""


def partition_count(spark: SparkSession, root: str, repartition_n: int = 8,
                    coalesce_n: int = 4) -> DataFrame:
    """Rows, partitions and non-empty partitions of the filtered sales under each setting."""
    tx = read_table(spark, root, "transactions")
    settings = [("none", SalesOptions()), ("repartition", SalesOptions(repartition=repartition_n)),
                ("coalesce", SalesOptions(coalesce=coalesce_n))]
    parts = []
    for name, opts in settings:
        df = filtered_sales(tx, opts)
        n_parts = df.rdd.getNumPartitions()
        per_partition = df.groupBy(F.spark_partition_id().alias("_p")).agg(
            F.count(F.lit(1)).alias("_n"))
        parts.append(per_partition.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
            F.count(F.lit(1)).cast("int").alias("nonempty"))
            .select(F.lit(name).alias("setting"), "rows", F.lit(n_parts).cast("int").alias("partitions"),
                    "nonempty"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stage_row_counts(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Rows surviving each stage of the sales job, from two passes over the feed.

    Stages 1 to 5 come from one pass: every raw row is flagged (complete,
    discounted), looked up in the broadcast dimension and counted
    conditionally, with the summary's group count as a distinct count of the
    discounted rows' keys. The top-3 stage needs its own ranking pass.
    """
    from tillroll.functions.sales import complete_row

    tx = read_table(spark, root, "transactions")
    dim = enrich_ops.category_dimension(read_table(spark, root, "category_meta"))
    complete = complete_row(tx.columns)
    flagged = tx.select("category", "region", complete.alias("_complete"),
                        (complete & (F.col("discount") > 0.1)).alias("_discounted"))
    joined = enrich_ops.enrich_broadcast(flagged, dim)
    groups = F.when(F.col("_discounted"), F.struct("category", "region", "tier"))
    counts = joined.agg(
        F.count(F.lit(1)).alias("1_load"),
        F.count_if("_complete").alias("2_features"),
        F.count_if("_discounted").alias("3_filter"),
        F.count_if("_discounted").alias("4_join"),
        F.count_distinct(groups).alias("5_groupby"),
    )
    first = counts.unpivot([], ["1_load", "2_features", "3_filter", "4_join", "5_groupby"],
                           "stage", "rows")
    top = top_k_per_category(feat.discount_filter(feat.featured(tx)), k)
    last = top.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("6_window_rank").alias("stage"),
                                                           "rows")
    return first.select("stage", F.col("rows").cast("long")).unionByName(
        last.select("stage", F.col("rows").cast("long")))


def csv_single_file_sink(spark: SparkSession, root: str) -> DataFrame:
    """The ordered sales summary written as one headered CSV file, read back."""
    fact = feat.discount_filter(feat.featured(read_table(spark, root, "transactions")))
    dim = enrich_ops.category_dimension(read_table(spark, root, "category_meta"))
    summary = agg.sales_summary(enrich_ops.enrich(fact, dim, broadcast=True))
    path = f"{work_dir(spark, 'sales_output')}/summary/agg"
    write_single_csv(summary, path, summary_order())
    return read_summary_csv(spark, path)


def sales_job(spark: SparkSession, root: str, cluster: str = "local") -> DataFrame:
    """The batch job under baseline options: writes, records the run, returns the summary file."""
    base = work_dir(spark, "sales_job")
    with SalesRun(spark, loader(root), SalesOptions(), output_dir=f"{base}/output",
                  label=lambda rows: f"{size_label(rows)}_{cluster}_baseline", history_dir=f"{base}/history") as run:
        res = run.run()
    return read_summary_csv(spark, res.output_path)


def sales_job_variants(spark: SparkSession, root: str, cluster: str = "local") -> DataFrame:
    """Every named variant's summary, tagged with the variant; all must agree."""
    base = work_dir(spark, "sales_job_variants")
    variants = read_table(spark, root, "variant_options")
    results = run_variants(spark, loader(root), variants, base, _size(spark, root), cluster)
    out = None
    for name, res in results.items():
        tagged = read_summary_csv(spark, res.output_path).select(
            F.lit(name).alias("variant"), "*")
        out = tagged if out is None else out.unionByName(tagged)
    return out


def variant_equivalence(spark: SparkSession, root: str, cluster: str = "local") -> DataFrame:
    """Per variant: summary rows, top-3 rows and whether both equal the baseline's."""
    base = work_dir(spark, "variant_equivalence")
    variants = read_table(spark, root, "variant_options")
    results = run_variants(spark, loader(root), variants, base, _size(spark, root), cluster,
                           keep_results=True)
    rows = compare_runs(spark, results, base)
    schema = T.StructType([
        T.StructField("variant", T.StringType()),
        T.StructField("summary_rows", T.LongType()),
        T.StructField("top_k_rows", T.LongType()),
        T.StructField("same_as_baseline", T.BooleanType()),
    ])
    return spark.createDataFrame(rows, schema)


def variant_plan_check(spark: SparkSession, root: str) -> DataFrame:
    """Per variant: how its run joined, cached and partitioned, and whether its options ask for that."""
    found = []
    for name, options in variant_options(read_table(spark, root, "variant_options")):
        plans: list[PlanFacts] = []
        with SalesRun(spark, loader(root), options, label=name, inspect=lambda summary, ranking: plans.append(
                PlanFacts.read(executed_nodes(summary), executed_nodes(ranking)))) as run:
            run.run()
        found.append((name, *astuple(plans[0]), plans[0].fits(options)))
    return spark.createDataFrame(found, (
        "variant string, join_strategy string, cached_before_filter boolean, cached_after_filter boolean, "
        "partitioning string, adaptive boolean, rank_limited boolean, as_requested boolean"))


VARIANT_PLAN_CHECK_SQL = """
SELECT variant, CASE WHEN broadcast THEN 'broadcast' ELSE 'shuffle' END AS join_strategy,
       cache_prefilter AS cached_before_filter, cache AS cached_after_filter,
       CASE WHEN repartition > 0 THEN 'repartition' WHEN "coalesce" > 0 THEN 'coalesce' ELSE 'none' END AS partitioning,
       aqe AS adaptive, true AS rank_limited, true AS as_requested
FROM variant_options
"""


def summary_merge(spark: SparkSession, root: str) -> DataFrame:
    """The stored sales summary after folding in every sale-date batch exactly once."""
    from tillroll.plans.history import SummaryStore, by_sale_date

    store = SummaryStore(spark, f"{work_dir(spark, 'summary_merge')}/summary")
    fact = feat.discount_filter(feat.featured(read_table(spark, root, "transactions")))
    dim = enrich_ops.category_dimension(read_table(spark, root, "category_meta"))
    store.merge(enrich_ops.enrich(fact, dim, broadcast=True), by_sale_date())
    return store.summary()


def late_sales_corrections(spark: SparkSession, root: str) -> DataFrame:
    """How each arrival day changed the stored daily sales, corrections of earlier days included."""
    sales = DailySales(spark, f"{work_dir(spark, 'late_sales_corrections')}/sales")
    sales.load_new(read_table(spark, root, "transactions"))
    return late_corrections(sales.changes())


LATE_SALES_CORRECTIONS_SQL = f"""
WITH {FEATURED_CTE},
a AS (
  SELECT CAST(tx_ts AS DATE) AS sale_date, category, CAST(ingest_ts AS DATE) AS arrival_date,
         count(*) AS n, sum(CAST(revenue AS DECIMAL(20,2))) AS r
  FROM discounted GROUP BY ALL
)
SELECT sale_date, category, arrival_date, n AS added_count, CAST(r AS DOUBLE) AS added_revenue,
       CAST(sum(n) OVER w AS BIGINT) AS known_count, CAST(sum(r) OVER w AS DOUBLE) AS known_revenue,
       arrival_date > sale_date AS is_correction
FROM a WINDOW w AS (PARTITION BY sale_date, category ORDER BY arrival_date)
"""

STAGE_ROW_COUNTS_SQL = f"""
WITH {FEATURED_CTE},
s AS (SELECT DISTINCT category, region, tier FROM enriched),
r AS (SELECT rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS rk FROM discounted)
SELECT '1_load' AS stage, count(*) AS rows FROM transactions
UNION ALL SELECT '2_features', count(*) FROM featured
UNION ALL SELECT '3_filter', count(*) FROM discounted
UNION ALL SELECT '4_join', count(*) FROM enriched
UNION ALL SELECT '5_groupby', count(*) FROM s
UNION ALL SELECT '6_window_rank', count(*) FROM r WHERE rk <= 3
"""

SALES_JOB_VARIANTS_SQL = f"""
WITH {FEATURED_CTE},
s AS (SELECT category, region, tier, {SUMMARY_SELECT} FROM enriched GROUP BY category, region, tier)
SELECT v.variant, s.* FROM variant_options v, s
"""

VARIANT_EQUIVALENCE_SQL = f"""
WITH {FEATURED_CTE},
s AS (SELECT count(*) AS n FROM (SELECT DISTINCT category, region, tier FROM enriched)),
t AS (SELECT count(*) AS n FROM (
        SELECT rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS rk FROM discounted)
      WHERE rk <= 3)
SELECT v.variant, s.n AS summary_rows, t.n AS top_k_rows, true AS same_as_baseline
FROM variant_options v, s, t
"""
