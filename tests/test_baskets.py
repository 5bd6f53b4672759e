"""Pairs in baskets against plain counting, and values below others; the rows are made up for the tests."""

from __future__ import annotations

import datetime
import random
from collections import Counter
from itertools import combinations

from tillroll.operators.baskets import bought_together
from tillroll.operators.ranking import counts_below
from tillroll.operators.runs import exact_medians


def test_pairs_are_whole_however_small_the_blocks(spark):
    rng = random.Random(1)
    day = datetime.datetime(2026, 3, 1)
    rows = [(u, rng.randint(1, 30), 1, day + datetime.timedelta(days=rng.randint(0, 3))) for u in range(30) for _ in range(8)]
    rows += [(99, p, 1, day) for p in range(1, 31)] * 2  # one buyer takes everything, twice
    rows += [(None, 1, 1, day), (5, None, 1, day), (5, 1, 0, day), (5, 2, -1, day), (5, 3, None, day)]
    rng.shuffle(rows)
    baskets = {}
    for user, product, quantity, ts in rows:
        if None not in (user, product) and (quantity or 0) > 0:
            baskets.setdefault((user, ts), set()).add(product)
    single = Counter(p for b in baskets.values() for p in b)
    both = Counter(pair for b in baskets.values() for pair in combinations(sorted(b), 2))
    want = {(a, b, n, single[a], single[b]) for (a, b), n in both.items() if n >= 0.03 * len(baskets)}
    df = spark.createDataFrame(rows, "user_id long, product_id long, quantity int, tx_ts timestamp_ntz")
    for block in (3, 500):
        found = bought_together(df, min_share=0.03, block_products=block).collect()
        assert {tuple(r)[:5] for r in found} == want and len(found) == len(want)
        assert all(abs(r.lift - r.baskets * len(baskets) / (r.baskets_a * r.baskets_b)) < 1e-9 for r in found)


def test_values_below_and_medians(spark):
    rng = random.Random(2)
    values = [float(rng.randint(0, 9)) for _ in range(101)] + [float(i) for i in range(100, 200)]
    df = spark.createDataFrame([(i % 2, v) for i, v in enumerate(values)] + [(0, None)], "g int, v double").repartition(4)
    assert {r.v: r.n_below for r in counts_below(df, "v").collect()} == {v: sum(x < v for x in values) for v in values}
    medians = {r.g: r.m for r in exact_medians(df.where("v is not null"), ["g"], "v", "m").collect()}
    for g in (0, 1):
        own = sorted(v for i, v in enumerate(values) if i % 2 == g)
        assert medians[g] == (own[(len(own) - 1) // 2] + own[len(own) // 2]) / 2
