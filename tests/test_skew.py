"""A category holding a third of the rows is spread over tasks and still ranked exactly."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators.enrich import MAX_BROADCAST_BYTES, enrich_broadcast, enrich_shuffle, hot_keys
from tillroll.operators.ranking import near_the_top, rank_in_category, top_k_per_category
from tillroll.sources.schemas import CATEGORY_META


def _skewed(spark, n: int = 30_000):
    """Made-up sales: 'Hot' holds about 40% of rows; revenues repeat to create ties."""
    return spark.range(0, n, 1, 6).select(
        F.when(F.col("id") % 5 < 2, F.lit("Hot"))
        .otherwise(F.concat(F.lit("c"), (F.col("id") % 7).cast("string"))).alias("category"),
        (F.round((F.col("id") * 7919 % 2003) / 7.0, 2) - 20).alias("revenue"),
        F.col("id").alias("user_id"))


def test_salted_join_spreads_a_hot_category(spark):
    s = spark.newSession()
    s.conf.set("spark.sql.adaptive.enabled", "false")
    s.conf.set("spark.sql.shuffle.partitions", "16")
    fact = _skewed(s)
    dim = s.createDataFrame([("Hot", "v", "A"), ("c1", "w", "B")], CATEGORY_META)
    joined = enrich_shuffle(fact, dim, salt_buckets=16)
    parts = (joined.where(F.col("category") == "Hot")
             .select(F.spark_partition_id().alias("p")).distinct().count())
    assert parts >= 8
    assert joined.count() == fact.count()
    assert joined.where((F.col("category") == "Hot") & (F.col("tier") != "A")).isEmpty()


def test_only_hot_categories_are_repeated(spark):
    assert set(hot_keys(_skewed(spark), "category", 8)) == {"Hot"}
    assert set(hot_keys(_skewed(spark), "category", 16)) == {"Hot"} | {f"c{i}" for i in range(7)}
    assert hot_keys(_skewed(spark).limit(0), "category", 8) == {}


def test_too_large_a_table_is_not_broadcast(spark):
    dim = spark.createDataFrame([("Hot", "v", "A")], CATEGORY_META)
    assert enrich_broadcast(_skewed(spark), dim).where("tier = 'A'").count() == 12_000
    with pytest.raises(ValueError, match="enrich_shuffle"):
        enrich_broadcast(_skewed(spark), dim, dim_bytes=MAX_BROADCAST_BYTES + 1)


def test_rank_of_a_hot_category_is_exact(spark):
    df = _skewed(spark)
    mine = rank_in_category(df).select("user_id", F.col("rank_in_cat").alias("a"))
    w = Window.partitionBy("category").orderBy(F.desc("revenue"))
    ref = df.select("user_id", F.rank().over(w).alias("b"))
    diff = mine.join(ref, "user_id").where(F.col("a") != F.col("b"))
    assert diff.isEmpty()
    assert mine.count() == df.count()


def test_top_k_keeps_ties_of_a_hot_category(spark):
    df = _skewed(spark)
    got = top_k_per_category(df, 3)
    w = Window.partitionBy("category").orderBy(F.desc("revenue"))
    ref = df.withColumn("rank_in_cat", F.rank().over(w)).where("rank_in_cat <= 3")
    assert got.exceptAll(ref).isEmpty() and ref.exceptAll(got).isEmpty()


def test_sessions_of_a_busy_buyer_cross_chunks_exactly(spark):
    import datetime as dt
    import random

    from tillroll.operators.sessions import sessionize

    rnd = random.Random(3)
    t0 = dt.datetime(2026, 3, 1)
    rows = []
    # Made-up purchases: buyer 1 holds about 40% of rows, with gaps around the 30-minute limit,
    # repeated times and null quantities.
    for i in range(6000):
        user = 1 if i % 5 < 2 else rnd.randint(2, 40)
        rows.append((user, t0 + dt.timedelta(seconds=rnd.choice([0, 1799, 1800, 1801, 7200]) * (i // 7)
                                             + rnd.randint(0, 600)), rnd.choice([None, 1, 3])))
    rows += [(1, t0, 2), (1, t0, 2), (1, t0 + dt.timedelta(minutes=30), 1)]
    df = spark.createDataFrame(rows, "user_id long, tx_ts timestamp_ntz, quantity int")
    got = sorted(tuple(r) for r in sessionize(df, gap_s=1800, chunk_s=300).collect())

    want = []
    by_user: dict = {}
    for u, t, q in rows:
        by_user.setdefault(u, []).append((t, q))
    for u, items in by_user.items():
        items.sort(key=lambda x: x[0])
        start = prev = items[0][0]
        n, qty = 0, 0
        for t, q in items:
            if (t - prev).total_seconds() > 1800:
                want.append((u, start, prev, n, qty))
                start, n, qty = t, 0, 0
            n += 1
            qty += q or 0
            prev = t
        want.append((u, start, prev, n, qty))
    assert got == sorted(want)


def test_only_rows_near_the_top_are_sorted(spark):
    rows = spark.range(20_000).select(
        F.when(F.col("id") % 4 > 0, F.concat(F.lit("c"), F.col("id") % 4)).alias("category"),
        F.when(F.col("id") % 7 > 0, F.floor(F.col("id") / 8) / 4).alias("revenue"), "id")
    few = spark.createDataFrame([("few", 1.0, -1), ("few", 1.0, -2), ("few", None, -3), ("none", None, -4)], rows.schema)
    df = rows.unionByName(few)
    assert near_the_top(df, 3, "category", "revenue").count() < 1000

    groups = {}
    for r in df.collect():
        groups.setdefault(r.category, []).append((float("-inf") if r.revenue is None else r.revenue, r.id))
    expected = {(i, 1 + sum(w > v for w, _ in g)) for g in groups.values() for v, i in g}
    got = top_k_per_category(df, 3).collect()
    assert {(r.id, r.rank_in_cat) for r in got} == {(i, rank) for i, rank in expected if rank <= 3}


def test_sums_of_whole_units_equal_decimal_sums(spark):
    from tillroll.functions.sales import exact_sum, net_revenue

    values = [0.1, -0.25, 1.005, 1e-9, 0.1234567, 999.999999, 5e8, -0.0, None, 1 / 3]
    df = spark.createDataFrame([(i % 3, v) for i, v in enumerate(values * 7)] + [(3, None), (4, 0.5), (5, 1 / 3)], "g int, x double")
    plain = F.sum(F.col("x").cast("decimal(38,18)"))
    for r in df.groupBy("g").agg(exact_sum("x", 6, 38, 18).alias("a"), plain.alias("b")).collect():
        assert r.a == r.b

    # half cents, where only the decimal text tells which way to round
    prices = spark.range(-20_000, 20_000).select((F.col("id") / 1000).alias("price"), F.lit(1).alias("quantity"), F.lit(0.0).alias("discount"))
    assert prices.where(~net_revenue().eqNullSafe(F.round("price", 2))).isEmpty()


def test_more_purchases_are_sessionized_in_more_tasks(spark, monkeypatch):
    from tillroll.operators import sessions

    df = spark.range(2000).select(
        (F.col("id") % 50).alias("user_id"), F.lit(1).alias("quantity"),
        F.timestamp_add("MINUTE", F.col("id"), F.expr("TIMESTAMP_NTZ'2024-01-01 00:00:00'")).alias("tx_ts"))
    usual = sessions.sessionize(df)
    monkeypatch.setattr(sessions, "ROWS_PER_TASK", 50)
    many = sessions.sessionize(df)
    assert many.rdd.getNumPartitions() >= 40 > usual.rdd.getNumPartitions()
    assert sorted(many.collect()) == sorted(usual.collect())
