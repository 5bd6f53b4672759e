"""Ranking, top-k and ordered positions that stay distributed under skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_in_category(df: DataFrame, by: str = "category", order: str = "revenue",
                     name: str = "rank_in_cat") -> DataFrame:
    """Competition rank of ``order``, highest first, within ``by``; ties share a rank.

    rank = 1 + number of rows in the same group with a strictly greater value.
    Instead of sorting every row of a group in one task (a category can hold a
    third of the data), rows are first counted per distinct value, then per
    whole-number block of the value. Running totals are taken over the blocks of
    a group and over the values of a block, both far smaller than the rows, and
    the resulting rank is joined back on (group, value). The per-value counts
    feed both running totals, so they are checkpointed once (into the session's
    checkpoint folder) and the input is read twice in all: once to count, once
    to attach ranks.
    """
    fine = (df.groupBy(by, order).agg(F.count(F.lit(1)).alias("_n"))
            .withColumn("_blk", F.floor(F.col(order)))
            .checkpoint(eager=True))
    coarse = fine.groupBy(by, "_blk").agg(F.sum("_n").alias("_bn"))
    above_blocks = Window.partitionBy(by).orderBy(F.desc("_blk")).rowsBetween(
        Window.unboundedPreceding, -1)
    coarse = coarse.select(by, "_blk", F.coalesce(F.sum("_bn").over(above_blocks), F.lit(0))
                           .alias("_above_blk"))
    above_values = Window.partitionBy(by, "_blk").orderBy(F.desc(order)).rowsBetween(
        Window.unboundedPreceding, -1)
    fine = fine.select(by, order, "_blk", F.coalesce(F.sum("_n").over(above_values), F.lit(0))
                       .alias("_above_val"))
    ranks = (fine.join(coarse, on=[by, "_blk"])
             .select(F.col(by).alias("_rk_by"), F.col(order).alias("_rk_val"),
                     (F.lit(1) + F.col("_above_blk") + F.col("_above_val")).cast("int").alias(name)))
    joined = df.join(ranks, df[by].eqNullSafe(ranks["_rk_by"]) & (df[order] == ranks["_rk_val"]))
    return joined.select(*df.columns, name)


# Groups of each category whose largest values bound its top k, and categories that get such a bound.
VALUE_GROUPS, BOUNDED_CATEGORIES = 64, 10_000


def near_the_top(df: DataFrame, k: int, by: str, order: str) -> DataFrame:
    """``df`` without most rows that at least k others of their category exceed.

    The rows of a category are dealt into groups by their value. The largest values of k
    groups belong to k different rows, so whatever is below the k-th of them can't be among
    the top k. This takes a sum-like pass instead of a sort of all rows. Categories with
    fewer groups than k, and those beyond the largest BOUNDED_CATEGORIES, keep all rows.
    """
    groups = df.groupBy(by, F.pmod(F.hash(order), F.lit(VALUE_GROUPS)).alias("_group")).agg(
        F.max(order).alias("_max"), F.count(F.lit(1)).alias("_n"))
    bounds = (groups.groupBy(F.col(by).alias("_by"))
              .agg(F.get(F.sort_array(F.collect_list("_max"), asc=False), F.lit(k - 1)).alias("_bound"), F.sum("_n").alias("_n"))
              .where(F.col("_bound").isNotNull()).orderBy(F.desc("_n")).limit(BOUNDED_CATEGORIES).drop("_n"))
    joined = df.join(F.broadcast(bounds), F.col(by).eqNullSafe(F.col("_by")), "left")
    return joined.where(F.col("_bound").isNull() | (F.col(order) >= F.col("_bound"))).select(*df.columns)


def top_k_per_category(df: DataFrame, k: int = 3, by: str = "category", order: str = "revenue",
                       name: str = "rank_in_cat") -> DataFrame:
    """Rows whose competition rank within ``by`` is at most k, ties at the cut included.

    Rows far from the top are left out first, so few are sorted. The filter sits
    directly on the rank, so Spark plans a partial ``WindowGroupLimit`` before the
    shuffle: each task forwards only its own top-k (plus ties) per group, and a hot
    group never moves all its rows.
    """
    w = Window.partitionBy(by).orderBy(F.desc(order))
    return near_the_top(df, k, by, order).withColumn(name, F.rank().over(w)).where(F.col(name) <= k)


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  partitions: int | None = None, kind: str = "int") -> DataFrame:
    """Add 1-based positions in a total order without gathering the rows in one task.

    The rows are range-partitioned and sorted within partitions; each partition
    counts its rows, and a running total over the (few) partition counts gives
    every partition its offset. The partitioned rows are checkpointed once so
    that the counts and the rows come from the same partitioning. ``order`` must
    be a total order for positions to be reproducible. ``kind`` is the positions' type.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    pid = F.spark_partition_id()
    tagged = ranged.select("*", pid.alias("_pid"),
                           (F.monotonically_increasing_id()
                            - F.shiftleft(pid.cast("long"), 33)).alias("_row")).checkpoint(eager=True)
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    placed = tagged.join(F.broadcast(offsets), on="_pid")
    return placed.select(*df.columns,
                         (F.col("_offset") + F.col("_row") + 1).cast(kind).alias(name))


def counts_below(df: DataFrame, value: str, name: str = "n_below") -> DataFrame:
    """Each distinct value with the number of rows whose value is strictly lower.

    Rows are counted per value first. The values are then range-partitioned, so
    the running total needs no task that sees them all: each partition adds up its
    own counts and the totals of the partitions before it. Nulls are left out.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    tagged = counts.repartitionByRange(F.asc(value)).select("*", F.spark_partition_id().alias("_pid")).checkpoint(eager=True)
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tagged.groupBy("_pid").agg(F.sum("_n").alias("_rows")).select(
        "_pid", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    lower = Window.partitionBy("_pid").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return (tagged.withColumn("_lower", F.coalesce(F.sum("_n").over(lower), F.lit(0)))
            .join(F.broadcast(offsets), "_pid")  # one row a partition
            .select(value, (F.col("_offset") + F.col("_lower")).alias(name)))


def sorted_summary(summary: DataFrame, keys: tuple[str, ...] = ("category", "region", "tier")) -> DataFrame:
    """The summary with positions: total revenue descending, then keys ascending (nulls first)."""
    order = [F.desc("total_revenue")] + [F.asc_nulls_first(k) for k in keys]
    out = with_position(summary, order)
    return out.select("position", *summary.columns)
