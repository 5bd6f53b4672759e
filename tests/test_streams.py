"""Streaming jobs over a feed split into several files: many micro-batches and restarts."""

from __future__ import annotations

import math
import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.conftest import duck_for
from tests.helpers import assert_same_rows
from tillroll.jobs import sales, streams
from tillroll.operators.enrich import category_dimension
from tillroll.operators.runs import latest_per_label
from tillroll.operators.steplog import run_records
from tillroll.sources.schemas import RUN_HISTORY, STEP_LOG
from tillroll.sources.tables import read_table
from tillroll.streaming import batches, windows
from tillroll.streaming.feed import file_stream
from tillroll.streaming.ingest import IngestPaths, read_ingested, read_quarantine, run_ingest


def split_feed(src: str, order: str, parts: int, folder: str) -> list[str]:
    """Write a table as ``parts`` files in ``order``; returns their paths (not yet visible)."""
    table = pq.read_table(src).to_pandas()
    table = table.sort_values(order, kind="stable").reset_index(drop=True)
    schema = pq.read_schema(src)
    paths = []
    for i in range(parts):
        chunk = table.iloc[i * len(table) // parts:(i + 1) * len(table) // parts]
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        paths.append((path, pa.Table.from_pandas(chunk, schema=schema, preserve_index=False)))
    return paths


def land(files, upto: int) -> None:
    for path, tbl in files[:upto]:
        if not os.path.exists(path):
            pq.write_table(tbl, path)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tillroll-stream-test-")


def test_ingest_survives_restart_and_rerun(spark, small, scratch):
    feed_dir = os.path.join(scratch, "feed")
    os.makedirs(feed_dir)
    files = split_feed(f"{small}/transactions.parquet", "ingest_ts", 4, feed_dir)
    paths = IngestPaths(f"{scratch}/t", f"{scratch}/q", f"{scratch}/ck")
    land(files, 2)
    run_ingest(file_stream(spark, feed_dir, max_files_per_trigger=1), paths)
    land(files, 4)
    run_ingest(file_stream(spark, feed_dir, max_files_per_trigger=1), paths)
    run_ingest(file_stream(spark, feed_dir, max_files_per_trigger=1), paths)
    assert_same_rows(read_ingested(spark, paths), duck_for(small).sql(streams.INGEST_SQL).df())
    total = read_ingested(spark, paths).count() + read_quarantine(spark, paths).count()
    assert total == read_table(spark, small, "transactions").count()


def test_hourly_summary_over_many_batches(spark, small, scratch):
    feed_dir = os.path.join(scratch, "feed")
    os.makedirs(feed_dir)
    land(split_feed(f"{small}/transactions.parquet", "ingest_ts", 5, feed_dir), 5)
    dim = category_dimension(read_table(spark, small, "category_meta"))
    n = dim.count()
    got = windows.run_bounded(file_stream(spark, feed_dir, max_files_per_trigger=1),
                              lambda f: windows.hourly_summary(f, dim, "1 hour", n),
                              f"{scratch}/job", streams.END_OF_FEED)
    assert_same_rows(got, duck_for(small).sql(streams.STREAM_HOURLY_SUMMARY_SQL).df())


def test_sessions_over_many_batches(spark, small, scratch):
    feed_dir = os.path.join(scratch, "feed")
    os.makedirs(feed_dir)
    land(split_feed(f"{small}/transactions.parquet", "ingest_ts", 5, feed_dir), 5)
    got = windows.run_bounded(file_stream(spark, feed_dir, max_files_per_trigger=1),
                              lambda f: windows.purchase_sessions(f), f"{scratch}/job",
                              streams.END_OF_FEED)
    assert_same_rows(got, duck_for(small).sql(streams.PURCHASE_SESSIONS_SQL).df())


def test_top_k_over_many_batches(spark, odd, scratch):
    feed_dir = os.path.join(scratch, "feed")
    os.makedirs(feed_dir)
    land(split_feed(f"{odd}/transactions.parquet", "user_id", 4, feed_dir), 4)
    batches.start_top_k(file_stream(spark, feed_dir, max_files_per_trigger=1), f"{scratch}/t",
                        f"{scratch}/ck").awaitTermination()
    got = batches.read_table_version(spark, f"{scratch}/t")
    assert_same_rows(got, duck_for(odd).sql(sales.TOP_K_PER_CATEGORY_SQL).df())


def brute_force_dedup(pdf: pd.DataFrame, horizon_s: float) -> pd.DataFrame:
    """Row by row in arrival order: keep a row unless a kept copy arrived within the horizon."""
    keys = [c for c in pdf.columns if c != "ingest_ts"]
    pdf = pdf.sort_values("ingest_ts", kind="stable")
    last_kept: dict = {}
    kept = []
    for row in pdf.itertuples(index=False):
        d = row._asdict()
        k = tuple("NaN" if isinstance(d[c], float) and math.isnan(d[c]) else
                  (None if pd.isna(d[c]) else d[c]) for c in keys)
        t = d["ingest_ts"]
        prev = last_kept.get(k)
        if prev is not None and (t - prev).total_seconds() <= horizon_s:
            continue
        last_kept[k] = t
        kept.append(d)
    return pd.DataFrame(kept, columns=pdf.columns)


@pytest.mark.parametrize("horizon_s", [600, 6 * 3600])
def test_dedup_matches_brute_force(spark, odd, scratch, horizon_s):
    feed_dir = os.path.join(scratch, "feed")
    os.makedirs(feed_dir)
    land(split_feed(f"{odd}/transactions.parquet", "ingest_ts", 4, feed_dir), 4)
    batches.start_dedup(file_stream(spark, feed_dir, max_files_per_trigger=1), f"{scratch}/out",
                        f"{scratch}/state", f"{scratch}/ck", horizon_s).awaitTermination()
    got = batches.read_dedup_output(spark, f"{scratch}/out")
    want = brute_force_dedup(pq.read_table(f"{odd}/transactions.parquet").to_pandas(), horizon_s)
    assert_same_rows(got, want)


def test_dedup_moves_new_sales_once(spark, scratch):
    # made-up sales: copies, re-sends within and beyond ten minutes, and one without arrival time
    t = [pd.Timestamp("2026-03-01") + pd.Timedelta(minutes=m) for m in (0, 0, 5, 11, 12, 30)]
    rows = [(1, x) for x in [*t, None]] + [(2, None), (2, None), (None, t[0])]
    feed = spark.createDataFrame([(u, None if x is None else x.to_pydatetime()) for u, x in rows],
                                 "user_id long, ingest_ts timestamp_ntz")
    feed.coalesce(1).write.parquet(f"{scratch}/feed")
    shuffles = spark.sparkContext._jsc.sc().newShuffleId
    first = shuffles()
    batches.start_dedup(file_stream(spark, f"{scratch}/feed", schema=feed.schema), f"{scratch}/out",
                        f"{scratch}/state", f"{scratch}/ck", 600).awaitTermination()
    used = shuffles() - first - 1
    got = {(r.user_id, r.ingest_ts) for r in batches.read_dedup_output(spark, f"{scratch}/out").collect()}
    assert got == {(1, t[0]), (1, t[3]), (1, t[5]), (2, None), (None, t[0])}
    assert used < 10  # three rounds, each with one move


def _flat(df):
    from pyspark.sql import functions as F
    return df.withColumn("checkpoints", F.to_json(F.array_sort(F.map_entries("checkpoints"))))


def test_run_upsert_in_any_order_and_after_replay(spark, odd, scratch):
    feed_dir = os.path.join(scratch, "feed")
    os.makedirs(feed_dir)
    files = split_feed(f"{odd}/run_history.parquet", "total_s", 3, feed_dir)
    land(files, 2)
    def once():
        batches.start_run_upsert(file_stream(spark, feed_dir, schema=RUN_HISTORY,
                                             max_files_per_trigger=1),
                                 f"{scratch}/t", f"{scratch}/ck").awaitTermination()
    once()
    land(files, 3)
    once()
    got = _flat(batches.read_table_version(spark, f"{scratch}/t", RUN_HISTORY))
    want = _flat(latest_per_label(read_table(spark, odd, "run_history")))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_run_records_with_late_lines(spark, odd, scratch):
    feed_dir = os.path.join(scratch, "feed")
    os.makedirs(feed_dir)
    land(split_feed(f"{odd}/step_log.parquet", "line_id", 4, feed_dir)[::-1], 4)
    variants = read_table(spark, odd, "variant_options")
    batches.start_run_records(file_stream(spark, feed_dir, schema=STEP_LOG, max_files_per_trigger=1),
                              variants, f"{scratch}/t", f"{scratch}/ck").awaitTermination()
    got = _flat(batches.read_table_version(spark, f"{scratch}/t", RUN_HISTORY))
    want = _flat(run_records(read_table(spark, odd, "step_log"), variants))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()

