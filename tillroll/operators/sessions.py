"""Purchase sessions over a stored feed, without sorting a busy buyer's rows in one task.

A session ends when a buyer's next purchase comes more than ``gap`` after the
previous one. Sessions are first found inside short time chunks per buyer
(many small sorts), then the chunk-level pieces are merged across chunk
boundaries with the same gap rule; a busy buyer has far fewer pieces than rows.
Both steps sort and add up within tasks, so there are more tasks for more rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Purchases that one task sorts and adds up, on average.
ROWS_PER_TASK = 500_000


def _gap_exceeded(prev_end: str, start: str, gap_s: int):
    diff = F.timestamp_diff("MICROSECOND", F.col(prev_end), F.col(start))
    return F.col(prev_end).isNull() | (diff > F.lit(gap_s * 1_000_000))


def sessionize(rows: DataFrame, gap_s: int = 1800, chunk_s: int = 600,
               user: str = "user_id", ts: str = "tx_ts", qty: str = "quantity") -> DataFrame:
    """(user, session_start, session_end, rows, items) for every session in ``rows``.

    ``rows`` holds one purchase per row; a null quantity counts as no items.
    """
    chunk = F.floor(F.timestamp_diff("SECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"),
                                     F.col(ts)) / F.lit(chunk_s))
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    tasks = max(usual, -(-rows.count() // ROWS_PER_TASK))
    local = rows.select(user, ts, qty, chunk.alias("_chunk")).repartition(tasks, user, "_chunk")
    w = Window.partitionBy(user, "_chunk").orderBy(ts)
    pieces = (local.withColumn("_prev", F.lag(ts).over(w))
              .withColumn("_new", _gap_exceeded("_prev", ts, gap_s).cast("int"))
              .withColumn("_sid", F.sum("_new").over(
                  w.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
              .groupBy(user, "_chunk", "_sid")
              .agg(F.min(ts).alias("_start"), F.max(ts).alias("_end"),
                   F.count(F.lit(1)).alias("_rows"),
                   F.coalesce(F.sum(qty), F.lit(0)).cast("long").alias("_items"))
              .repartition(tasks, user))
    w2 = Window.partitionBy(user).orderBy("_start", "_end")
    merged = (pieces.withColumn("_prev_end", F.max("_end").over(
                  w2.rowsBetween(Window.unboundedPreceding, -1)))
              .withColumn("_new", _gap_exceeded("_prev_end", "_start", gap_s).cast("int"))
              .withColumn("_session", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0))))
    return (merged.groupBy(user, "_session")
            .agg(F.min("_start").alias("session_start"), F.max("_end").alias("session_end"),
                 F.sum("_rows").alias("rows"), F.sum("_items").cast("long").alias("items"))
            .select(user, "session_start", "session_end", "rows", "items"))
