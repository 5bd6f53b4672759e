"""Hand-built rows at the boundaries of the sales rules and of the run-history rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.operators import aggregate as agg
from tillroll.operators import runs as R
from tillroll.operators.enrich import category_dimension, enrich_broadcast, enrich_shuffle
from tillroll.operators.features import discount_filter, featured
from tillroll.operators.ranking import rank_in_category, top_k_per_category, with_position
from tillroll.sources.schemas import CATEGORY_META, RUN_HISTORY, TRANSACTIONS

T0 = dt.datetime(2026, 3, 1, 12, 0, 0, 123456)

# Made-up sales rows: discount at the filter bound, prices at the bucket bounds, a three-way
# revenue tie, a half-cent revenue, an unknown category and rows with null or NaN.
EDGE_ROWS = [
    (1, 1, 1, 49.99, 0.1, "Stationery", "card", "Alpine"),
    (2, 2, 2, 50.0, 0.101, "Stationery", "card", "Alpine"),
    (3, 3, 1, 299.99, 0.2, "Outdoor", "invoice", "Iberia"),
    (4, 4, 1, 300.0, 0.5, "Outdoor", "invoice", "Iberia"),
    (5, 5, 2, 150.0, 0.5, "Outdoor", "invoice", "Iberia"),
    (6, 6, 3, 100.0, 0.5, "Outdoor", "card", "Baltics"),
    (7, 7, 1, 100.0, 0.5, "Outdoor", "card", "Baltics"),
    (8, 8, 1, 2.01, 0.5, "Unlisted", "card", "Alpine"),
    (9, 9, 1, None, 0.3, "Board Games", "card", "Alpine"),
    (10, 10, 1, 10.0, 0.3, "Board Games", None, "Alpine"),
    (11, 11, 1, float("nan"), 0.3, "Board Games", "card", "Alpine"),
]

DIM = [("Stationery", "office", "C"), ("Outdoor", "leisure", "B"), ("Board Games", "leisure", "C")]


@pytest.fixture(scope="module")
def edge(spark):
    rows = [r + (T0, T0) for r in EDGE_ROWS]
    return spark.createDataFrame(rows, TRANSACTIONS).repartition(3)


@pytest.fixture(scope="module")
def dim(spark):
    return spark.createDataFrame(DIM, CATEGORY_META)


def test_revenue_bucket_and_filter(edge):
    out = {r.user_id: r for r in featured(edge).collect()}
    assert set(out) == {1, 2, 3, 4, 5, 6, 7, 8}
    assert out[1].revenue == 44.99 and out[1].price_bucket == "low"
    assert out[2].revenue == 89.9 and out[2].price_bucket == "mid"
    assert out[3].revenue == 239.99 and out[3].price_bucket == "mid"
    assert out[4].revenue == 150.0 and out[4].price_bucket == "high"
    assert out[8].revenue == 1.01
    kept = {r.user_id for r in discount_filter(featured(edge)).collect()}
    assert 1 not in kept and 2 in kept


def test_rank_ties_and_top_k(edge):
    disc = discount_filter(featured(edge))
    ranks = {r.user_id: r.rank_in_cat for r in rank_in_category(disc).collect()}
    assert ranks == {2: 1, 3: 1, 4: 2, 5: 2, 6: 2, 7: 5, 8: 1}
    top = {r.user_id for r in top_k_per_category(disc, 3).collect()}
    assert top == {2, 3, 4, 5, 6, 8}


def test_rank_matches_window_rank_on_random_data(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 7).cast("string").alias("category"),
        (F.round(F.rand(3) * 50, 1) - 10).alias("revenue"))
    mine = rank_in_category(df).withColumnRenamed("rank_in_cat", "a")
    from pyspark.sql import Window
    ref = df.withColumn("b", F.rank().over(Window.partitionBy("category").orderBy(F.desc("revenue"))))
    assert mine.groupBy("category", "revenue", "a").count().exceptAll(
        ref.groupBy("category", "revenue", F.col("b").alias("a")).count()).isEmpty()


def test_summary_both_joins(edge, dim):
    disc = discount_filter(featured(edge))
    for joined in (enrich_broadcast(disc, dim), enrich_shuffle(disc, dim, salt_buckets=4)):
        rows = {(r.category, r.region, r.tier): r for r in agg.sales_summary(joined).collect()}
        assert set(rows) == {("Outdoor", "Iberia", "B"), ("Outdoor", "Baltics", "B"),
                             ("Stationery", "Alpine", "C"), ("Unlisted", "Alpine", None)}
        eu = rows[("Outdoor", "Iberia", "B")]
        assert eu.tx_count == 3 and eu.total_revenue == 539.99
        assert abs(eu.avg_discount - 0.4) < 1e-12 and abs(eu.avg_quantity - 4 / 3) < 1e-12
        assert rows[("Unlisted", "Alpine", None)].total_revenue == 1.01


def test_duplicate_dimension_is_rejected(spark, edge):
    bad = category_dimension(spark.createDataFrame(DIM + [("Stationery", "other", "A")], CATEGORY_META))
    with pytest.raises(Exception, match="repeats the category value: Stationery"):
        bad.collect()
    disc = discount_filter(featured(edge))
    for join in (enrich_broadcast, enrich_shuffle):
        with pytest.raises(Exception, match="repeats the category value"):
            agg.sales_summary(join(disc, bad)).collect()
    good = category_dimension(spark.createDataFrame(DIM, CATEGORY_META))
    assert sorted(good.collect()) == sorted(spark.createDataFrame(DIM, CATEGORY_META).collect())


def test_positions_are_a_total_order(spark):
    df = spark.range(0, 2000).select((F.col("id") * 7919 % 2000).alias("v"))
    out = with_position(df, [F.desc("v")], partitions=5).collect()
    assert sorted(r.position for r in out) == list(range(1, 2001))
    assert all(r.position == 2000 - r.v for r in out)


def _run(run_id, label, ts, total, steps):
    return (run_id, label, ts, total, None, None,
            {k: {"elapsed_s": v, "ram_mb": 100.0} for k, v in steps.items()})


@pytest.fixture(scope="module")
def history(spark):
    t = dt.datetime(2026, 3, 1)
    # Made-up run records: a replaced baseline, a zero total, a missing baseline and an odd label.
    rows = [
        _run(1, "3M_1dn_baseline", t, 40.0, {"1_load": 10.0}),
        _run(2, "3M_1dn_baseline", t + dt.timedelta(hours=1), 30.0, {"1_load": 12.0, "4_join": 3.0}),
        _run(3, "3M_1dn_cache_broadcast", t, 20.0, {"1_load": 5.0}),
        _run(4, "3M_1dn_aqe", t, 0.0, {}),
        _run(5, "1M_3dn_cache", t, 10.0, {"1_load": 2.0}),
        _run(6, "experiment", t, 5.0, {}),
    ]
    return spark.createDataFrame(rows, RUN_HISTORY)


@pytest.fixture(scope="module")
def variants(spark):
    names = ["baseline", "cache", "cache_prefilter", "broadcast", "repartition", "coalesce", "aqe",
             "cache_broadcast", "cache_coalesce", "all_repart", "all_coalesce", "all_aqe"]
    return spark.createDataFrame([(n, False, False, False, 0, 0, False) for n in names],
                                 "variant string, cache boolean, cache_prefilter boolean, "
                                 "broadcast boolean, repartition int, coalesce int, aqe boolean")


def test_upsert_and_speedups(history, variants):
    latest = {r.experiment: r.total_s for r in R.latest_per_label(history).collect()}
    assert latest["3M_1dn_baseline"] == 30.0 and len(latest) == 5
    sp = {(r.cluster, r.variant, r.size): r.speedup
          for r in R.speedup_vs_baseline(history, variants).collect()}
    assert len(sp) == 72
    assert sp[("1dn", "baseline", "3M")] == 1.0
    assert sp[("1dn", "cache_broadcast", "3M")] == 1.5
    assert sp[("1dn", "aqe", "3M")] is None
    assert sp[("3dn", "cache", "1M")] == 0.0


def test_step_breakdown_and_summary(history, variants):
    bd = {(r.cluster, r.variant, r.step): r for r in R.step_breakdown(history, variants).collect()}
    assert len(bd) == 216
    base = bd[("1dn", "baseline", "4_join")]
    assert base.elapsed_s == 3.0 and base.cumulative_s == 15.0 and base.total_s == 30.0
    assert bd[("1dn", "baseline", "3_cache")].elapsed_s == 0.0
    summary = [r.experiment for r in R.run_summary(history).orderBy("position").collect()]
    assert summary[-1] == "experiment" and len(summary) == 5
    parsed = {r.experiment for r in R.run_label_parse(history).collect()}
    assert "experiment" not in parsed


def test_revenue_rounds_half_away_from_zero_on_the_shortest_decimal(spark):
    import random
    from decimal import ROUND_HALF_UP, Decimal

    from tillroll.functions.sales import net_revenue

    rnd = random.Random(7)
    rows = [(round(rnd.uniform(0, 2000), 2), rnd.choice([rnd.randint(-5, 20), rnd.randint(200, 1000)]),
             round(rnd.uniform(0, 0.9), 3)) for _ in range(40_000)]
    rows += [(1.005, 1, 0.0), (-1.005, 1, 0.0), (2.675, 1, 0.0), (0.0, -3, 0.5)]
    df = spark.createDataFrame(rows, "price double, quantity int, discount double")
    for r in df.withColumn("revenue", net_revenue()).collect():
        product = r.price * r.quantity * (1.0 - r.discount)
        want = float(Decimal(repr(product)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        assert r.revenue == want, (r, repr(product))


def test_positions_under_any_partitioning(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=8, deadline=None)
    @given(values=st.lists(st.tuples(st.integers(-5, 5), st.text(max_size=3)), min_size=1,
                           max_size=60, unique=True),
           parts=st.integers(1, 7))
    def check(values, parts):
        df = spark.createDataFrame(values, "a int, b string")
        out = with_position(df, [F.desc("a"), F.asc("b")], partitions=parts).collect()
        want = sorted(values, key=lambda v: (-v[0], v[1].encode("utf-8")))
        assert [(r.a, r.b) for r in sorted(out, key=lambda r: r.position)] == want
        assert sorted(r.position for r in out) == list(range(1, len(values) + 1))

    check()
