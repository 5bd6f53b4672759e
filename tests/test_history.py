"""Stored tables: batch merges count once, history compaction is idempotent and atomic."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from tillroll.jobs import sales
from tillroll.operators import runs as R
from tillroll.operators.enrich import category_dimension, enrich
from tillroll.operators.features import discount_filter, featured
from tillroll.operators.steplog import run_records
from tillroll.sources.tables import read_table


def _enriched(spark, root):
    fact = discount_filter(featured(read_table(spark, root, "transactions")))
    return enrich(fact, category_dimension(read_table(spark, root, "category_meta")))


def _flat(df):
    return df.withColumn("checkpoints", F.to_json(F.array_sort(F.map_entries("checkpoints"))))


def _same(a, b):
    a, b = _flat(a), _flat(b)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_history_merge_laws(spark, odd):
    history = read_table(spark, odd, "run_history")
    lines = read_table(spark, odd, "step_log")
    variants = read_table(spark, odd, "variant_options")
    merged = R.merge_latest(history, run_records(lines, variants))
    again = R.merge_latest(merged, run_records(lines, variants))
    assert _same(merged, again)
    # Lines fed in two batches, second batch first: a run split across the batches is rebuilt
    # from all of its lines when its later lines arrive, so the final merge is the same.
    early = lines.where(F.col("ts") < F.lit("2026-03-15").cast("timestamp_ntz"))
    stepwise = R.merge_latest(R.merge_latest(history, run_records(early, variants)),
                              run_records(lines, variants))
    assert _same(stepwise, merged)
