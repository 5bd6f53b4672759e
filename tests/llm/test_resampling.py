"""Importance resampling against a plain Python version, on texts made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from zlib import crc32

from pyspark.sql import functions as F

from tillroll.llm import resampling

DOCS = "doc_id long, text string, score string, rank string"  # extra columns whose names the operator uses too


def plain_features(text: str | None, buckets: int) -> tuple[int, list[int]]:
    words = re.findall(r"[^\x00-/:-`{-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [crc32(x.encode()) % buckets for x in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def test_weights_and_draw_match_a_full_sort(spark):
    rng = random.Random(4)
    kinds = [["ash", "Birch", "cedar", "élm", "x-1"], ["zinc", "iron", "TIN", "lead's"]]
    texts = [" ".join(rng.choices(kinds[i % 2] + ["the"], k=rng.randint(0, 60))) for i in range(400)] + [None, "", "İ ẞ"]
    texts += [texts[0]] * 30
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS).repartition(5)
    target = ["zinc iron tin the " * 9, "the lead lead's iron zinc " * 9, None]
    wanted = spark.createDataFrame([(t,) for t in target], "text string")

    found = {i: plain_features(t, 50) for i, t in enumerate(texts)}
    corpus = Counter(b for _, f in found.values() for b in f)
    goal = Counter(b for t in target for b in plain_features(t, 50)[1])
    s, t = corpus.total() + 50, goal.total() + 50
    gains = [math.floor(1000 * math.log((goal[b] + 1) * s / ((corpus[b] + 1) * t))) for b in range(50)]
    weights = {i: sum(gains[b] for b in f) // len(f) if f else 0 for i, (_, f) in found.items()}
    scores = {i: w + resampling.gumbel_noise(i, 7) for i, w in weights.items()}
    best = sorted((i for i, (n, _) in found.items() if n >= 20), key=lambda i: (-scores[i], i))
    ranks = {i: r for r, i in enumerate(best[:len(best) * 30 // 100], 1)}
    rows = resampling.resample(docs, wanted, percent=30, buckets=50).collect()
    assert sorted(map(tuple, rows)) == [(i, len(found[i][1]), weights[i], scores[i], ranks.get(i)) for i in range(len(texts))]
    own = [i % 2 for i in ranks if i < 400]  # 1: of the target's kind
    assert sum(own) > 0.6 * len(own)


def test_every_cut_is_exact(spark):
    rng = random.Random(9)
    keys = [(rng.randint(0, 9), i) for i in range(40)]  # many ties
    df = spark.createDataFrame(keys, "score long, doc_id long").repartition(6).cache()
    in_order = sorted(keys, key=lambda k: (-k[0], k[1]))
    for wanted in (1, 2, 7, 20, 39, 40):
        assert resampling.cut_after(df, wanted) == resampling.Cut(*in_order[wanted - 1])
    df.unpersist()
    assert resampling.cut_after(df, 0) is None


def test_repeated_and_missing_rows(spark):
    rows = [(1, "a b " * 20, "", "")] * 8 + [(None, "a b " * 20, "", ""), (2, "short", "", "")]
    docs = spark.createDataFrame(rows, DOCS)
    found = resampling.resample(docs, docs.limit(0)).collect()
    assert len(found) == 10 and {r.doc_id for r in found if r["rank"]} == {1}
    assert resampling.resample(docs.where(F.lit(False)), docs).count() == 0
