"""Run-history analytics: latest record per label, label parsing and the comparison grids.

A run record is ``(run_id, experiment, timestamp, total_s, peak_ram_mb, opts,
checkpoints)`` where ``checkpoints`` maps a step name to ``(elapsed_s, ram_mb)``.
Labels read ``<size>_<cluster>_<variant>``. Reductions use aggregates with a
partial step (``max_by``), so a label with very many re-runs is combined inside
each task rather than sorted in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.labels import has_three_parts, label_cluster, label_size, label_variant
from tillroll.operators.ranking import with_position
from tillroll.sources.schemas import OPTIONS, RUN_HISTORY

# Data sizes of the benchmark, in size order.
SIZES = ("100k", "1M", "3M")

# Storage layouts: one and three data nodes.
CLUSTERS = ("1dn", "3dn")

# Steps of a run, in execution order.
STEPS = ("1_load", "2_features", "2_cache_prefilter", "3_filter", "3_cache",
         "4_join", "5_groupby", "6_window_rank", "7_write")

# Variants compared for cache placement and for partition strategies.
CACHE_VARIANTS = ("baseline", "cache", "cache_prefilter")
PARTITION_VARIANTS = ("baseline", "repartition", "coalesce", "aqe")

BASELINE = "baseline"


def latest_per_label(runs: DataFrame, label: str = "experiment") -> DataFrame:
    """One record per label (exact text): latest timestamp, ties to the larger run_id."""
    cols = runs.columns
    newest = F.max_by(F.struct(*cols), F.struct("timestamp", "run_id"))
    return runs.groupBy(label).agg(newest.alias("_r")).select("_r.*")


def parse_labels(runs: DataFrame) -> DataFrame:
    """Records whose label has three parts, with size, cluster and variant added."""
    return (runs.where(has_three_parts())
            .withColumn("size", label_size())
            .withColumn("cluster", label_cluster())
            .withColumn("variant", label_variant()))


def run_label_parse(runs: DataFrame) -> DataFrame:
    return parse_labels(runs).select("run_id", "experiment", "size", "cluster", "variant")


def _values(name: str, values: tuple[str, ...]) -> Column:
    return F.explode(F.array(*[F.lit(v) for v in values])).alias(name)


def size_order(sizes: tuple[str, ...] = SIZES) -> Column:
    return F.array_position(F.array(*[F.lit(s) for s in sizes]), F.col("size")).cast("int") - 1


def grid(variants: DataFrame, sizes: tuple[str, ...] = SIZES,
         clusters: tuple[str, ...] = CLUSTERS, steps: tuple[str, ...] | None = None) -> DataFrame:
    """The experiment grid built by expanding small literal lists per variant row."""
    g = (variants.select("variant").distinct()
         .select("variant", _values("cluster", clusters))
         .select("variant", "cluster", _values("size", sizes)))
    if steps is not None:
        g = g.select("*", _values("step", steps))
    return g


def step_numbers(steps: tuple[str, ...] = STEPS) -> Column:
    return F.array_position(F.array(*[F.lit(s) for s in steps]), F.col("step")).cast("int")


def latest_parsed(runs: DataFrame) -> DataFrame:
    return parse_labels(latest_per_label(runs))


def _measure_vs_size(runs: DataFrame, variants: DataFrame, measure: str,
                     sizes: tuple[str, ...] = SIZES, clusters: tuple[str, ...] = CLUSTERS) -> DataFrame:
    rec = latest_parsed(runs).where(F.col(measure).isNotNull()).select(
        "size", "cluster", "variant", measure)
    return (grid(variants, sizes, clusters).join(rec, on=["variant", "cluster", "size"])
            .select("cluster", "variant", "size", size_order(sizes).alias("size_order"), measure))


def time_vs_size(runs: DataFrame, variants: DataFrame, sizes: tuple[str, ...] = SIZES,
                 clusters: tuple[str, ...] = CLUSTERS) -> DataFrame:
    """Total seconds per (cluster, variant, size) where a run with a total exists."""
    return _measure_vs_size(runs, variants, "total_s", sizes, clusters)


def peak_heap_vs_size(runs: DataFrame, variants: DataFrame, sizes: tuple[str, ...] = SIZES,
                      clusters: tuple[str, ...] = CLUSTERS) -> DataFrame:
    """Peak heap per (cluster, variant, size) where a run with a peak exists."""
    return _measure_vs_size(runs, variants, "peak_ram_mb", sizes, clusters)


def focus_table(runs: DataFrame, variant_names: tuple[str, ...], sizes: tuple[str, ...] = SIZES,
                clusters: tuple[str, ...] = CLUSTERS) -> DataFrame:
    """``time_vs_size`` restricted to a fixed list of variants."""
    spark = runs.sparkSession
    names = spark.createDataFrame([(v,) for v in variant_names], "variant string")
    return time_vs_size(runs, names, sizes, clusters)


def speedup_vs_baseline(runs: DataFrame, variants: DataFrame, sizes: tuple[str, ...] = SIZES,
                        clusters: tuple[str, ...] = CLUSTERS) -> DataFrame:
    """Baseline total / variant total on the full grid.

    Null when the variant's total is missing or zero; a missing baseline counts
    as zero and gives 0.0.
    """
    rec = latest_parsed(runs).select("size", "cluster", "variant", "total_s")
    base = rec.where(F.col("variant") == BASELINE).select(
        "size", "cluster", F.col("total_s").alias("_base"))
    g = grid(variants, sizes, clusters).join(rec, on=["variant", "cluster", "size"], how="left").join(
        base, on=["cluster", "size"], how="left")
    speedup = F.when(F.col("total_s").isNull() | (F.col("total_s") == 0), F.lit(None)).otherwise(
        F.try_divide(F.coalesce(F.col("_base"), F.lit(0.0)), F.col("total_s")))
    return g.select("cluster", "variant", "size", speedup.cast("double").alias("speedup"))


def step_breakdown(runs: DataFrame, variants: DataFrame, size: str = "3M",
                   clusters: tuple[str, ...] = CLUSTERS) -> DataFrame:
    """Every variant's nine steps at one size, zero-filled, with running and run totals."""
    rec = latest_parsed(runs).where(F.col("size") == size).select(
        "cluster", "variant", "total_s", "checkpoints")
    g = grid(variants, sizes=(size,), clusters=clusters, steps=STEPS).drop("size")
    j = g.join(rec, on=["cluster", "variant"], how="left")
    elapsed = F.coalesce(F.try_element_at(F.col("checkpoints"), F.col("step")).getField("elapsed_s"),
                         F.lit(0.0))
    w = (Window.partitionBy("cluster", "variant").orderBy("step_no")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (j.select("cluster", "variant", step_numbers().alias("step_no"), "step",
                     elapsed.alias("elapsed_s"), "total_s")
            .withColumn("cumulative_s", F.sum("elapsed_s").over(w))
            .select("cluster", "variant", "step_no", "step", "elapsed_s", "cumulative_s", "total_s"))


def heap_by_step(runs: DataFrame, size: str = "3M",
                 variant_names: tuple[str, ...] = CACHE_VARIANTS,
                 clusters: tuple[str, ...] = CLUSTERS) -> DataFrame:
    """Heap after each known step for a few variants at one size; absent steps omitted."""
    rec = (latest_parsed(runs)
           .where((F.col("size") == size) & F.col("variant").isin(*variant_names))
           .where(F.col("cluster").isin(*clusters))
           .select("cluster", "variant", F.explode("checkpoints").alias("step", "m")))
    return (rec.where(F.col("step").isin(*STEPS) & F.col("m.ram_mb").isNotNull())
            .select("cluster", "variant", step_numbers().alias("step_no"), "step",
                    F.col("m.ram_mb").alias("ram_mb")))


def heap_steps(heap: DataFrame) -> DataFrame:
    """Per cluster, the steps any of the variants has, in step order."""
    return heap.select("cluster", "step_no", "step").distinct()


def run_summary(runs: DataFrame) -> DataFrame:
    """Latest record per label, rounded for reading, with its position in label order."""
    latest = latest_per_label(runs).select(
        "experiment", F.round("total_s", 2).alias("total_s"),
        F.round("peak_ram_mb", 0).alias("peak_ram_mb"))
    return with_position(latest, [F.asc("experiment")]).select(
        "position", "experiment", "total_s", "peak_ram_mb")


def best_variant(runs: DataFrame, variants: DataFrame) -> DataFrame:
    """Fastest known variant per (cluster, size), ties to the first name; with the baseline time."""
    rec = latest_parsed(runs).select("size", "cluster", "variant", "total_s")
    known = grid(variants).select("variant", "cluster", "size")
    cand = rec.join(known, on=["variant", "cluster", "size"]).where(F.col("total_s") > 0)
    best = cand.groupBy("cluster", "size").agg(
        F.min(F.struct("total_s", "variant")).alias("_b"))
    base = rec.where(F.col("variant") == BASELINE).select(
        "cluster", "size", F.col("total_s").alias("baseline_total_s"))
    return (best.join(base, on=["cluster", "size"], how="left")
            .select("cluster", "size", F.col("_b.variant").alias("variant"),
                    F.col("_b.total_s").alias("total_s"), "baseline_total_s"))


def exact_medians(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """The exact median of a column per group: the mean of the middle two of an even number.

    Rows are counted per distinct value before the shuffle, and the middle is found on the
    running total of these counts, which Spark can spill; no group's values are held in memory.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*keys)
    upto = F.sum("_n").over(group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = counts.select(*keys, value, "_n", upto.alias("_upto"), F.sum("_n").over(group).alias("_all"))

    def holds(place: str) -> Column:
        return F.expr(f"_upto - _n < {place} AND {place} <= _upto")

    lower, upper = (F.min(F.when(holds(p), F.col(value))) for p in ("(_all + 1) div 2", "_all div 2 + 1"))
    return placed.groupBy(*keys).agg(((lower + upper) / 2).alias(name))


def with_positive(df: DataFrame, value: str) -> DataFrame:
    """Rows where a measure is above zero, and neither null nor NaN."""
    return df.where((F.col(value) > 0) & ~F.isnan(value))


def repeat_run_stats(runs: DataFrame) -> DataFrame:
    """Count, exact median, min and max of positive totals per label over all records."""
    ok = runs.where(F.col("total_s").isNotNull() & (F.col("total_s") > 0)).select("experiment", "total_s")
    stats = ok.groupBy("experiment").agg(
        F.count(F.lit(1)).alias("runs"), F.min("total_s").alias("min_s"), F.max("total_s").alias("max_s"))
    return (stats.join(exact_medians(ok, ["experiment"], "total_s", "median_s"), "experiment")
            .select("experiment", "runs", "median_s", "min_s", "max_s"))


def run_regressions(runs: DataFrame) -> DataFrame:
    """Each label's newest run against the median of its earlier ones, and the step that slowed most.

    A step's delay is its time in the newest run less its median over the earlier runs that have it.
    """
    runs = with_positive(runs, "total_s").select("run_id", "experiment", "timestamp", "total_s", "checkpoints")
    newest = latest_per_label(runs)
    earlier = runs.join(newest.select("experiment", F.col("run_id").alias("_newest")), "experiment").where(
        F.col("run_id") != F.col("_newest"))
    totals = earlier.groupBy("experiment").agg(F.count(F.lit(1)).alias("earlier_runs")).join(
        exact_medians(earlier, ["experiment"], "total_s", "earlier_median_s"), "experiment")

    def step_times(records: DataFrame) -> DataFrame:
        steps = records.select("experiment", F.explode("checkpoints").alias("step", "_m"))
        steps = steps.select("experiment", "step", F.col("_m.elapsed_s").alias("_s"))
        return steps.where(F.col("_s").isNotNull() & ~F.isnan("_s"))

    usual = exact_medians(step_times(earlier), ["experiment", "step"], "_s", "_usual")
    delay = F.round(F.col("_s") - F.col("_usual"), 4)
    slowed = (step_times(newest).join(usual, ["experiment", "step"])
              .select("experiment", "step", delay.alias("_delay")).where(F.col("_delay") > 0)
              .groupBy("experiment").agg(F.min(F.struct((-F.col("_delay")).alias("d"), "step")).alias("_worst")))
    return (newest.join(totals, "experiment").join(slowed, "experiment", "left")
            .select("experiment", "run_id", "total_s", "earlier_runs", "earlier_median_s",
                    (F.col("total_s") / F.col("earlier_median_s")).alias("ratio"),
                    F.col("_worst.step").alias("slowed_step"), (-F.col("_worst.d")).alias("delay_s")))


def option_pairs(variants: DataFrame) -> DataFrame:
    """(option, without_variant, with_variant) for variants that differ in one option, off in the first.

    Each variant is listed once per option, keyed by all its other options, so that an
    equality join finds the pairs.
    """
    options = OPTIONS.fieldNames()

    def is_on(option: str) -> Column:
        return F.coalesce(F.col(option).cast("int") > 0, F.lit(False))

    listed = F.array(*[F.struct(F.lit(o).alias("option"), is_on(o).alias("on"), F.to_json(
        F.struct(*[c for c in options if c != o]), {"ignoreNullFields": "false"}).alias("others")) for o in options])
    each = variants.select("variant", F.explode(listed).alias("_o")).select("variant", "_o.*")
    off = each.where(~F.col("on")).select("option", "others", F.col("variant").alias("without_variant"))
    on = each.where("on").select("option", "others", F.col("variant").alias("with_variant"))
    return off.join(on, ["option", "others"]).drop("others")


def option_effects(runs: DataFrame, variants: DataFrame, sizes: tuple[str, ...] = SIZES,
                   clusters: tuple[str, ...] = CLUSTERS) -> DataFrame:
    """What switching on one option did to the total time, whatever else was on."""
    rec = with_positive(latest_parsed(runs), "total_s").where(
        F.col("size").isin(*sizes) & F.col("cluster").isin(*clusters))

    def side(name: str) -> DataFrame:
        return rec.select("cluster", "size", F.col("variant").alias(f"{name}_variant"), F.col("total_s").alias(f"{name}_s"))

    return (option_pairs(variants).join(side("without"), "without_variant")
            .join(side("with"), ["cluster", "size", "with_variant"])
            .select("cluster", "size", "option", "without_variant", "with_variant", "without_s", "with_s",
                    (F.col("without_s") / F.col("with_s")).alias("speedup")))


def layout_comparison(runs: DataFrame, variants: DataFrame, sizes: tuple[str, ...] = SIZES) -> DataFrame:
    """Each step's time with one storage node and with three, and how many times faster three are."""
    steps = (latest_parsed(runs).where(F.col("size").isin(*sizes))
             .join(variants.select("variant").distinct(), "variant")
             .select("size", "variant", "cluster", F.explode("checkpoints").alias("step", "_m"))
             .where(F.col("step").isin(*STEPS)).withColumn("_s", F.col("_m.elapsed_s")))
    one, three = (with_positive(steps, "_s").where(F.col("cluster") == c).select(
        "size", "variant", "step", F.col("_s").alias(name)) for c, name in zip(CLUSTERS, ("one_node_s", "three_nodes_s")))
    return one.join(three, ["size", "variant", "step"]).withColumn("speedup", F.col("one_node_s") / F.col("three_nodes_s"))


def approx_step_time_quantiles(runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated p50 and p95 of step seconds per (size, step) over every record."""
    steps = runs.select(F.get(F.split("experiment", "_", 2), 0).alias("size"),
                        F.explode("checkpoints").alias("step", "m"))
    vals = steps.where(F.col("m.elapsed_s").isNotNull()).select(
        "size", "step", F.col("m.elapsed_s").alias("v"))
    q = F.percentile_approx("v", [0.5, 0.95], accuracy)
    return (vals.groupBy("size", "step").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("size", "step", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def metric_lookup(runs: DataFrame, variants: DataFrame) -> DataFrame:
    """Totals and per-step measures on the full (size, cluster, variant, step) grid.

    A missing step time reads as 0.0; missing totals, peaks and step heaps stay null.
    """
    rec = latest_parsed(runs).select("size", "cluster", "variant", "total_s", "peak_ram_mb",
                                     "checkpoints")
    g = grid(variants, steps=STEPS).join(rec, on=["variant", "cluster", "size"], how="left")
    m = F.try_element_at(F.col("checkpoints"), F.col("step"))
    elapsed = F.when(m.isNull(), F.lit(0.0)).otherwise(m.getField("elapsed_s"))
    return g.select("size", "cluster", "variant", "step", "total_s", "peak_ram_mb",
                    elapsed.alias("step_elapsed_s"), m.getField("ram_mb").alias("step_ram_mb"))


def options_for_labels(records: DataFrame, variants: DataFrame) -> DataFrame:
    """Attach ``opts``: the variant_options row named by the label's third part, else null."""
    opts = variants.select(F.col("variant").alias("_variant"),
                           F.struct("cache", "cache_prefilter", "broadcast", "repartition",
                                    "coalesce", "aqe").alias("opts"))
    keyed = records.withColumn("_variant", label_variant())
    return keyed.join(opts, on="_variant", how="left").drop("_variant")


def as_history(records: DataFrame) -> DataFrame:
    """Columns in run-history order."""
    return records.select(*RUN_HISTORY.fieldNames())


def merge_latest(*histories: DataFrame) -> DataFrame:
    """Union histories and keep the newest record per label."""
    out = as_history(histories[0])
    for h in histories[1:]:
        out = out.unionByName(as_history(h))
    return latest_per_label(out)
