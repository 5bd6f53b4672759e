"""Grouped summaries of sales.

All of them are hash aggregations with a partial (map-side) step, so a hot key
such as one reseller or one category is combined inside each task before the
shuffle and never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.sales import exact_mean, exact_sum, revenue_total, sale_date
from tillroll.functions.text import normalised_key

SUMMARY_KEYS = ("category", "region", "tier")


def summary_measures() -> list[Column]:
    """Count, exact revenue total and plain means of discount and quantity."""
    return [
        F.count(F.lit(1)).alias("tx_count"),
        revenue_total().cast("double").alias("total_revenue"),
        exact_mean("discount").alias("avg_discount"),
        F.avg("quantity").alias("avg_quantity"),
    ]


def sales_summary(enriched: DataFrame, keys: tuple[str, ...] = SUMMARY_KEYS) -> DataFrame:
    """One row per key combination; a null tier forms its own group.

    Revenue is summed as an exact decimal of the per-row cent values and then
    turned into a double, so the total does not depend on partitioning.
    """
    return enriched.groupBy(*keys).agg(*summary_measures())


def daily_sales_summary(enriched: DataFrame, keys: tuple[str, ...] = SUMMARY_KEYS) -> DataFrame:
    """The sales summary per calendar date of the sale time."""
    return (enriched.withColumn("sale_date", sale_date())
            .groupBy("sale_date", *keys).agg(*summary_measures()))


def summary_sums(enriched: DataFrame, keys: tuple[str, ...] = SUMMARY_KEYS,
                 extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Additive form of the summary (counts and sums) that can be merged later."""
    return enriched.groupBy(*extra_keys, *keys).agg(
        F.count(F.lit(1)).alias("tx_count"),
        revenue_total().cast("decimal(30,2)").alias("revenue_sum"),
        exact_sum("discount", 6, 38, 18).cast("decimal(38,18)").alias("discount_sum"),
        F.sum(F.col("quantity").cast("long")).alias("quantity_sum"),
    )


def summary_from_sums(sums: DataFrame, keys: tuple[str, ...] = SUMMARY_KEYS) -> DataFrame:
    """Means recomputed from merged sums and counts."""
    return sums.select(
        *keys,
        F.col("tx_count"),
        F.col("revenue_sum").cast("double").alias("total_revenue"),
        (F.col("discount_sum").cast("double") / F.col("tx_count")).alias("avg_discount"),
        (F.col("quantity_sum") / F.col("tx_count")).alias("avg_quantity"),
    )


def bucket_mix(featured: DataFrame) -> DataFrame:
    """Rows per (category, price bucket) and their share of the category."""
    counts = featured.groupBy("category", "price_bucket").agg(F.count(F.lit(1)).alias("rows"))
    per_cat = Window.partitionBy("category")
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(per_cat))


def unmatched_categories(complete: DataFrame, dim: DataFrame, key: str = "category") -> DataFrame:
    """Category values with no dimension row, their volume and the key they probably meant.

    Rows are aggregated per distinct value before anything is joined, so the
    suggestion lookup touches one row per value rather than one per sale.
    """
    keys = dim.select(key)
    missing = complete.join(keys, on=key, how="left_anti")
    volume = missing.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        revenue_total().cast("double").alias("revenue"),
    )
    suggestions = (keys.withColumn("_norm", normalised_key(key))
                   .groupBy("_norm").agg(F.min(key).alias("near_match")))
    return (volume.withColumn("_norm", normalised_key(key))
            .join(suggestions, on="_norm", how="left")
            .select(key, "rows", "revenue", "near_match"))


def top_users_by_revenue(featured: DataFrame, k: int = 10) -> DataFrame:
    """Buyers whose revenue rank is at most k, ties at the cut included.

    Per-user totals are a partial aggregation, so one reseller holding a large
    share of the rows is combined inside each task. The rank filter sits
    directly on the rank, so Spark keeps only each task's top k (plus ties)
    before the single final task ranks them: one pass, and a shuffle of at most
    tasks x (k + ties) rows.
    """
    per_user = featured.groupBy("user_id").agg(
        revenue_total().cast("double").alias("revenue"),
        F.count(F.lit(1)).alias("tx_count"),
    )
    w = Window.orderBy(F.desc("revenue"))
    return per_user.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= k)


def late_arrival_report(transactions: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Per sale date: rows, rows arriving more than ``late_after_s`` late, share and worst lag."""
    lag_us = F.timestamp_diff("MICROSECOND", F.col("tx_ts"), F.col("ingest_ts"))
    return (transactions
            .select(sale_date().alias("sale_date"), lag_us.alias("_lag_us"))
            .groupBy("sale_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("_lag_us") > late_after_s * 1_000_000).alias("late_rows"),
                 (F.max("_lag_us") / F.lit(1e6)).alias("max_lag_s"))
            .withColumn("late_share", F.col("late_rows") / F.col("rows"))
            .select("sale_date", "rows", "late_rows", "late_share", "max_lag_s"))


def approx_distinct_users(complete: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per (category, region), with exact row counts."""
    return complete.groupBy("category", "region").agg(
        F.approx_count_distinct("user_id", rsd).alias("users"),
        F.count(F.lit(1)).alias("tx_count"),
    )


def approx_revenue_quantiles(discounted: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, p90 and p99 of revenue per category from mergeable quantile sketches."""
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    return (discounted.groupBy("category")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("category", "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def top_products(complete: DataFrame, k: int = 20) -> DataFrame:
    """The k products with the most rows, in one aggregation pass.

    Counting per product is a partial aggregation, so a product holding a large
    share of the feed is combined inside each task; the k largest are then taken
    with a distributed take-ordered. The counts are exact, which is within any
    estimation error bound.
    """
    counts = complete.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_rows"))
    return counts.orderBy(F.desc("est_rows"), F.asc("product_id")).limit(k)


def sampled_sales_summary(enriched_sample: DataFrame, fraction: float,
                          keys: tuple[str, ...] = SUMMARY_KEYS) -> DataFrame:
    """Sales summary of a Bernoulli sample, counts and sums scaled up by 1 / fraction."""
    return enriched_sample.groupBy(*keys).agg(
        F.round(F.count(F.lit(1)) / F.lit(fraction)).cast("long").alias("est_tx_count"),
        (revenue_total().cast("double") / F.lit(fraction)).alias("est_total_revenue"),
        exact_mean("discount").alias("avg_discount"),
        F.avg("quantity").alias("avg_quantity"),
    )


def skew_report(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Per column: distinct keys, rows, and the largest key with its rows and share.

    Each column is counted per key with a partial aggregation; a null key counts
    as a key of its own. The result says whether a join or grouping on that
    column needs salting (a key with a large share) before a job is sized.
    """
    parts = []
    for c in columns:
        per_key = df.groupBy(F.col(c).cast("string").alias("key")).agg(
            F.count(F.lit(1)).alias("n"))
        parts.append(per_key.agg(
            F.count(F.lit(1)).alias("keys"),
            F.sum("n").alias("rows"),
            F.max_by("key", F.struct("n", F.col("key"))).alias("top_key"),
            F.max("n").alias("top_rows"),
        ).select(F.lit(c).alias("column"), "keys", F.col("rows").cast("long"), "top_key",
                 "top_rows", (F.col("top_rows") / F.col("rows")).alias("top_share")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
