"""Streaming and incremental queries over a folder of tables, ``(spark, root)``.

Each treats a table file in ``root`` as a feed landing in that folder, runs its
streaming job over everything available (``availableNow``) with checkpoints
under the session's shared checkpoint folder, and returns the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.enrich import category_dimension, table_bytes
from tillroll.session import work_dir
from tillroll.sources.schemas import RUN_HISTORY, STEP_LOG, TRANSACTIONS
from tillroll.sources.tables import read_table
from tillroll.streaming import batches, windows
from tillroll.streaming.feed import FAR_FUTURE, file_stream
from tillroll.streaming.ingest import IngestPaths, read_ingested, run_ingest


def _feed(spark: SparkSession, root: str, table: str = "transactions", schema=TRANSACTIONS):
    # as a glob, the path may be one file or a folder of part files
    return file_stream(spark, f"{root.rstrip('/')}/{table}[.]parquet", schema=schema)


def _paths(spark: SparkSession, name: str) -> IngestPaths:
    base = work_dir(spark, name)
    return IngestPaths(f"{base}/table", f"{base}/quarantine", f"{base}/checkpoints")


def ingest_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Valid feed rows appended exactly once to a table split by sale date."""
    paths = _paths(spark, "ingest")
    run_ingest(_feed(spark, root), paths)
    return read_ingested(spark, paths)


def stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The feed ingested as a stream: valid rows by sale date, invalid rows to quarantine."""
    paths = _paths(spark, "stream_ingest")
    run_ingest(_feed(spark, root), paths)
    return read_ingested(spark, paths)


# Marker that closes a bounded feed: complete, on time, discounted, far in the future.
END_OF_FEED = {
    "user_id": -1, "product_id": -1, "quantity": 1, "price": 1.0, "discount": 0.5,
    "category": "end of feed", "payment_method": "none", "region": "none",
    "tx_ts": FAR_FUTURE, "ingest_ts": FAR_FUTURE,
}


def _run_closed(spark: SparkSession, name: str, build, root: str) -> DataFrame:
    return windows.run_bounded(_feed(spark, root), build, work_dir(spark, name), END_OF_FEED)


def stream_hourly_summary(spark: SparkSession, root: str, lateness: str = "1 hour") -> DataFrame:
    """Hourly sales summaries by category, region and tier, emitted once each hour is closed."""
    dim = category_dimension(read_table(spark, root, "category_meta"))
    size = table_bytes(dim)
    return _run_closed(spark, "stream_hourly_summary",
                       lambda feed: windows.hourly_summary(feed, dim, lateness, size), root)


def purchase_sessions(spark: SparkSession, root: str, gap_minutes: int = 30,
                      lateness: str = "1 hour") -> DataFrame:
    """Each buyer's purchase sessions, split by more than ``gap_minutes`` of inactivity."""
    return _run_closed(spark, "purchase_sessions",
                       lambda feed: windows.purchase_sessions(feed, gap_minutes, lateness), root)


def stream_top_k_per_category(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Top three discounted sales per category, kept current as the feed arrives."""
    base = work_dir(spark, "stream_top_k")
    batches.start_top_k(_feed(spark, root), f"{base}/table", f"{base}/checkpoint",
                        k).awaitTermination()
    return batches.read_table_version(spark, f"{base}/table")


def stream_dedup(spark: SparkSession, root: str, horizon_s: int = 6 * 3600) -> DataFrame:
    """The feed without re-delivered sales, each sale remembered for ``horizon_s`` seconds."""
    base = work_dir(spark, "stream_dedup")
    batches.start_dedup(_feed(spark, root), f"{base}/out", f"{base}/state",
                        f"{base}/checkpoint", horizon_s).awaitTermination()
    return batches.read_dedup_output(spark, f"{base}/out")


def stream_run_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The run history kept at the newest record per label as records stream in."""
    base = work_dir(spark, "stream_run_upsert")
    records = _feed(spark, root, "run_history", RUN_HISTORY)
    batches.start_run_upsert(records, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return batches.read_table_version(spark, f"{base}/table", RUN_HISTORY)


def stream_run_records(spark: SparkSession, root: str) -> DataFrame:
    """Run records kept current as step lines stream in."""
    base = work_dir(spark, "stream_run_records")
    lines = _feed(spark, root, "step_log", STEP_LOG)
    variants = read_table(spark, root, "variant_options")
    batches.start_run_records(lines, variants, f"{base}/table",
                              f"{base}/checkpoint").awaitTermination()
    return batches.read_table_version(spark, f"{base}/table", RUN_HISTORY)


# -- SQL stating the final results ------------------------------------------

INGEST_SQL = """
SELECT *, CAST(tx_ts AS DATE) AS sale_date FROM transactions
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
  AND price IS NOT NULL AND discount IS NOT NULL AND category IS NOT NULL
  AND payment_method IS NOT NULL AND region IS NOT NULL AND tx_ts IS NOT NULL
  AND ingest_ts IS NOT NULL AND NOT isnan(price) AND NOT isnan(discount)
  AND price >= 0 AND discount BETWEEN 0 AND 1
"""

STREAM_HOURLY_SUMMARY_SQL = """
WITH f AS (
  SELECT *, CAST(round(CAST(CAST(price * quantity * (1 - discount) AS VARCHAR)
                 AS DECIMAL(38,18)), 2) AS DOUBLE) AS revenue
  FROM transactions
  WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
    AND price IS NOT NULL AND discount IS NOT NULL AND category IS NOT NULL
    AND payment_method IS NOT NULL AND region IS NOT NULL AND tx_ts IS NOT NULL
    AND ingest_ts IS NOT NULL AND NOT isnan(price) AND NOT isnan(discount)
    AND ingest_ts <= tx_ts + INTERVAL 1 HOUR AND discount > 0.1
)
SELECT date_trunc('hour', f.tx_ts) AS window_start, f.category, f.region, m.tier,
       count(*) AS tx_count, CAST(sum(CAST(revenue AS DECIMAL(20,2))) AS DOUBLE) AS total_revenue,
       avg(discount) AS avg_discount, avg(quantity) AS avg_quantity
FROM f LEFT JOIN category_meta m ON f.category = m.category
GROUP BY ALL
"""

PURCHASE_SESSIONS_SQL = """
WITH r AS (
  SELECT user_id, tx_ts, quantity FROM transactions
  WHERE user_id IS NOT NULL AND ingest_ts <= tx_ts + INTERVAL 1 HOUR
), g AS (
  SELECT *, CASE WHEN lag(tx_ts) OVER w IS NULL
                   OR tx_ts - lag(tx_ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session
  FROM r WINDOW w AS (PARTITION BY user_id ORDER BY tx_ts)
), s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY tx_ts
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM g
)
SELECT user_id, min(tx_ts) AS session_start, max(tx_ts) AS session_end, count(*) AS rows,
       coalesce(sum(quantity), 0) AS items
FROM s GROUP BY user_id, sid
"""


def purchase_sessions_backfill(spark: SparkSession, root: str, gap_minutes: int = 30,
                               lateness: str = "1 hour") -> DataFrame:
    """Buyers' purchase sessions over the whole stored feed, with the streaming job's rules."""
    from pyspark.sql import functions as F

    from tillroll.operators.sessions import sessionize

    rows = windows.on_time(read_table(spark, root, "transactions")
                           .where(F.col("user_id").isNotNull()), lateness)
    return sessionize(rows, gap_s=gap_minutes * 60)
