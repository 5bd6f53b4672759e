"""Estimates stay within their error bounds of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.jobs import runs, sales
from tillroll.operators.features import discount_filter, drop_incomplete, featured
from tillroll.sources.tables import read_table


@pytest.fixture(scope="module", params=["small", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_distinct_users_within_bound(spark, root):
    est = sales.approx_distinct_users(spark, root)
    exact = drop_incomplete(read_table(spark, root, "transactions")).groupBy("category", "region").agg(
        F.count_distinct("user_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    rows = est.join(exact, ["category", "region"], "full_outer").collect()
    for r in rows:
        assert r.tx_count == r.n
        tol = 5 if r.exact < 100 else 0.05 * r.exact
        assert abs(r.users - r.exact) <= tol


def _rank_ok(spark, values_df, group_cols, est_df, quantiles):
    """Each estimate is a value of its group whose rank is within 0.01 n of q n."""
    w = Window.partitionBy(*group_cols).orderBy("v")
    ranked = values_df.withColumn("pos", F.row_number().over(w)).withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy(*group_cols)))
    for col, q in quantiles:
        j = est_df.select(*group_cols, F.col(col).alias("v")).join(ranked, group_cols + ["v"])
        bad = j.groupBy(*group_cols).agg(
            F.min(F.abs(F.col("pos") - F.lit(q) * F.col("n")) - F.lit(0.01) * F.col("n") - 1)
            .alias("slack")).where("slack > 0")
        assert bad.isEmpty(), col
        assert j.select(*group_cols).distinct().count() == est_df.count()


def test_revenue_quantiles_within_bound(spark, root):
    est = sales.approx_revenue_quantiles(spark, root)
    vals = discount_filter(featured(read_table(spark, root, "transactions"))).select(
        "category", F.col("revenue").alias("v"))
    _rank_ok(spark, vals, ["category"], est, [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)])
    assert est.where("p50 > p90 OR p90 > p99").isEmpty()


def test_step_time_quantiles_within_bound(spark, root):
    est = runs.approx_step_time_quantiles(spark, root)
    vals = (read_table(spark, root, "run_history")
            .select(F.get(F.split("experiment", "_", 2), 0).alias("size"),
                    F.explode("checkpoints").alias("step", "m"))
            .where(F.col("m.elapsed_s").isNotNull())
            .select("size", "step", F.col("m.elapsed_s").alias("v")))
    _rank_ok(spark, vals, ["size", "step"], est, [("p50", 0.5), ("p95", 0.95)])


def test_top_products_are_the_most_sold(spark, root):
    got = sales.approx_top_products(spark, root, k=20).collect()
    exact = (drop_incomplete(read_table(spark, root, "transactions"))
             .groupBy("product_id").count().orderBy(F.desc("count")).collect())
    counts = {r.product_id: r["count"] for r in exact}
    n = sum(counts.values())
    kth = exact[19]["count"]
    assert len(got) == 20
    for r in got:
        assert abs(r.est_rows - counts[r.product_id]) <= 0.001 * n
        assert counts[r.product_id] >= kth - 0.002 * n
    chosen = {r.product_id for r in got}
    assert all(p in chosen for p, c in counts.items() if c > kth + 0.002 * n)


def test_sample_is_repeatable(spark, root):
    a = sales.sampled_sales_summary(spark, root, seed=7)
    b = sales.sampled_sales_summary(spark, root, seed=7)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_sample_does_not_depend_on_how_files_are_split(spark, tmp_path, root):
    for name in ("transactions", "category_meta"):
        table = spark.read.parquet(f"{root}/{name}.parquet").coalesce(1)
        table.write.option("parquet.block.size", 32 * 1024).parquet(f"{tmp_path}/{name}.parquet")
    split = spark.newSession()
    split.conf.set("spark.sql.files.maxPartitionBytes", 32 * 1024)
    assert split.read.parquet(f"{tmp_path}/transactions.parquet").rdd.getNumPartitions() > 1
    a, b = (sales.sampled_sales_summary(s, str(tmp_path), fraction=0.2, seed=7).collect() for s in (spark, split))
    assert a and sorted(a, key=str) == sorted(b, key=str)


def test_sample_estimates_large_groups(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    est = sales.sampled_sales_summary(spark, root, fraction=0.3, seed=1)
    exact = sales.sales_summary(spark, root)
    j = est.join(exact, ["category", "region", "tier"]).where("tx_count >= 1000").collect()
    assert j
    for r in j:
        assert abs(r.est_tx_count - r.tx_count) <= 0.1 * r.tx_count
        assert abs(r.est_total_revenue - r.total_revenue) <= 0.15 * r.total_revenue
