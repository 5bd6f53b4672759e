"""Statistics over recorded runs: a learned runtime model and bootstrap speed-up intervals."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.runs import BASELINE, CLUSTERS, SIZES, grid, parse_labels

OPTION_FEATURES = ("cache", "cache_prefilter", "broadcast", "repartition", "coalesce", "aqe")


def _known_runs(runs: DataFrame, variants: DataFrame, sizes: tuple[str, ...],
                clusters: tuple[str, ...]) -> DataFrame:
    """Records with a known size, cluster and variant and a positive total."""
    known = grid(variants, sizes, clusters).select("variant", "cluster", "size")
    return (parse_labels(runs).join(known, on=["variant", "cluster", "size"])
            .where(F.col("total_s") > 0))


def _features(df: DataFrame, variants: DataFrame, sizes: tuple[str, ...],
              clusters: tuple[str, ...]) -> DataFrame:
    opts = variants.select("variant", *[F.col(c).cast("double").alias(f"o_{c}")
                                        for c in OPTION_FEATURES])
    size_idx = F.array_position(F.array(*[F.lit(s) for s in sizes]), F.col("size")).cast("double")
    cluster_idx = F.array_position(F.array(*[F.lit(c) for c in clusters]),
                                   F.col("cluster")).cast("double")
    return (df.join(opts, on="variant")
            .withColumn("f_size", size_idx).withColumn("f_cluster", cluster_idx))


def runtime_model(runs: DataFrame, variants: DataFrame, sizes: tuple[str, ...] = SIZES,
                  clusters: tuple[str, ...] = CLUSTERS, seed: int = 42) -> DataFrame:
    """Predicted total seconds for every (cluster, variant, size) of the grid.

    A gradient-boosted tree ensemble (Spark ML, absolute loss, so it tracks the
    median) learns log(total_s) from the size, the storage layout and the
    variant's six options, using every repeated run as a training row.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    train = _features(_known_runs(runs, variants, sizes, clusters), variants, sizes, clusters)
    train = train.withColumn("label", F.log(F.col("total_s")))
    n_train = train.count()
    cols = ["f_size", "f_cluster"] + [f"o_{c}" for c in OPTION_FEATURES]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="label", lossType="absolute",
                     maxDepth=6, maxIter=40, stepSize=0.25, seed=seed),
    ]).fit(train)
    cells = _features(grid(variants, sizes, clusters), variants, sizes, clusters)
    return (model.transform(cells)
            .select("cluster", "variant", "size", F.exp("prediction").alias("predicted_s"),
                    F.lit(n_train).cast("long").alias("train_rows")))


# Cumulative probabilities of a Poisson(1) count from its formula, up to k = 17: what
# remains is less than the resolution of a uniform double.
POISSON1_CDF = tuple(sum(math.exp(-1) / math.factorial(j) for j in range(k + 1)) for k in range(18))


def poisson1(u: Column) -> Column:
    """A Poisson(1) count from a uniform number, by its inverse distribution function."""
    expr = F.lit(len(POISSON1_CDF))
    for k in reversed(range(len(POISSON1_CDF))):
        expr = F.when(u < F.lit(POISSON1_CDF[k]), F.lit(k)).otherwise(expr)
    return expr


def speedup_bootstrap(runs: DataFrame, variants: DataFrame, replicates: int = 200,
                      confidence: float = 0.95, seed: int = 42, sizes: tuple[str, ...] = SIZES,
                      clusters: tuple[str, ...] = CLUSTERS) -> DataFrame:
    """Speed-up of each variant over the baseline with a bootstrap confidence interval.

    Uses every repeated run. Resampling is the Poisson bootstrap: in replicate
    b each run is counted w ~ Poisson(1) times, w drawn from a hash of (seed,
    run, b), so replicates are independent of partitioning and no group is ever
    collected. Each run is expanded to its replicates inside the task that reads
    it and summed there at once (partial aggregation per cell and replicate), so
    only cells x replicates rows reach the shuffle. Per replicate, speed-up =
    mean baseline time / mean variant time of the same size and layout; the
    interval takes the replicate quantiles.
    """
    known = _known_runs(runs, variants, sizes, clusters).select(
        "run_id", "size", "cluster", "variant", "total_s")
    reps = known.select("*", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("b"))
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("run_id"), F.col("b")), F.lit(2 ** 53)) / F.lit(2.0 ** 53)
    weighted = reps.withColumn("w", poisson1(u))
    means = (weighted.groupBy("size", "cluster", "variant", "b")
             .agg(F.try_divide(F.sum(F.col("w") * F.col("total_s")), F.sum("w")).alias("m")))
    base = means.where(F.col("variant") == BASELINE).select("size", "cluster", "b",
                                                            F.col("m").alias("base_m"))
    ratios = (means.join(base, on=["size", "cluster", "b"])
              .withColumn("r", F.try_divide(F.col("base_m"), F.col("m"))))
    lo, hi = (1 - confidence) / 2, 1 - (1 - confidence) / 2
    ci = (ratios.where(F.col("r").isNotNull()).groupBy("size", "cluster", "variant")
          .agg(F.percentile_approx("r", [lo, hi], 10_000).alias("_q"),
               F.count(F.lit(1)).alias("replicates")))
    counts = known.groupBy("size", "cluster", "variant").agg(
        F.count(F.lit(1)).alias("runs"), F.avg("total_s").alias("mean_s"))
    base_counts = counts.where(F.col("variant") == BASELINE).select(
        "size", "cluster", F.col("runs").alias("baseline_runs"), F.col("mean_s").alias("base_mean_s"))
    return (counts.join(base_counts, on=["size", "cluster"])
            .join(ci, on=["size", "cluster", "variant"], how="left")
            .select("cluster", "variant", "size", "runs", "baseline_runs",
                    (F.col("base_mean_s") / F.col("mean_s")).alias("speedup"),
                    F.col("_q")[0].alias("ci_low"), F.col("_q")[1].alias("ci_high"),
                    F.coalesce("replicates", F.lit(0)).alias("replicates")))
