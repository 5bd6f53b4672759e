"""Event-time streaming jobs: hourly sales summaries and purchase sessions.

Both drop rows that arrive more than ``lateness`` after their sale time, set a
watermark of the same delay on the sale time, and write in append mode to a
file sink, so a window or session is emitted once, when no further on-time row
can reach it, and a restart neither loses nor repeats output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.sales import instant_as_ntz, ntz_as_instant, revenue_decimal
from tillroll.operators.enrich import enrich_broadcast
from tillroll.operators.features import discount_filter, featured


def _interval(duration: str) -> Column:
    return F.expr(f"INTERVAL {duration}")


def on_time(feed: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Rows not known to have arrived more than ``lateness`` after their sale time."""
    late = F.col("ingest_ts") > F.col("tx_ts") + _interval(lateness)
    return feed.where(~F.coalesce(late, F.lit(False)))


def hourly_summary(feed: DataFrame, dim: DataFrame, lateness: str = "1 hour",
                   dim_bytes: int | None = None) -> DataFrame:
    """Streaming sales summary per (hour of sale, category, region, tier).

    The sums are plain decimals: a running stream's checkpoint holds them in that form.
    """
    rows = enrich_broadcast(discount_filter(featured(on_time(feed, lateness))), dim,
                            dim_bytes=dim_bytes)
    return (rows.withColumn("_event", ntz_as_instant("tx_ts"))
            .withWatermark("_event", lateness)
            .groupBy(F.window("_event", "1 hour").alias("w"), "category", "region", "tier")
            .agg(F.count(F.lit(1)).alias("tx_count"),
                 F.sum(revenue_decimal()).cast("double").alias("total_revenue"),
                 (F.sum(F.col("discount").cast("decimal(38,18)")).cast("double") / F.count("discount")).alias("avg_discount"),
                 F.avg("quantity").alias("avg_quantity"))
            .select(instant_as_ntz(F.col("w.start")).alias("window_start"), "category", "region", "tier",
                    "tx_count", "total_revenue", "avg_discount", "avg_quantity"))


def purchase_sessions(feed: DataFrame, gap_minutes: int = 30, lateness: str = "1 hour") -> DataFrame:
    """Streaming sessions per buyer: a gap of more than ``gap_minutes`` starts a new one.

    Spark's session windows start a new session once the gap reaches the
    window's length, so the window is one microsecond longer than the gap; a
    purchase exactly ``gap_minutes`` after the previous one stays in its session.
    """
    rows = on_time(feed.where(F.col("user_id").isNotNull()), lateness)
    gap = f"{gap_minutes * 60_000_000 + 1} microseconds"
    return (rows.withColumn("_event", ntz_as_instant("tx_ts"))
            .withWatermark("_event", lateness)
            .groupBy("user_id", F.session_window("_event", gap).alias("s"))
            .agg(F.min("tx_ts").alias("session_start"), F.max("tx_ts").alias("session_end"),
                 F.count(F.lit(1)).alias("rows"),
                 F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("items"))
            .select("user_id", "session_start", "session_end", "rows", "items"))


def start_append(result: DataFrame, path: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Append closed windows to a file sink with its own checkpoint."""
    w = (result.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start(path)


def run_bounded(feed: DataFrame, build, base: str, end_marker: dict,
                control_schema=None) -> DataFrame:
    """Run an append-mode event-time job over a bounded feed to completion.

    ``build`` turns the feed into the job's result. The job first processes
    everything available; then the feed is closed with ``end_marker`` (a row far
    in the future that passes the job's filters), which moves the watermark past
    every real window, and the job runs again from its checkpoint to emit them.
    The marker's own window never closes, so it never reaches the output.
    """
    from tillroll.sources.schemas import TRANSACTIONS
    from tillroll.streaming.feed import with_end_marker, write_end_marker

    spark = feed.sparkSession
    schema = control_schema or TRANSACTIONS
    control = f"{base}/control"
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(control)
    result = build(with_end_marker(feed, control, schema))
    out, ckpt = f"{base}/out", f"{base}/checkpoint"
    start_append(result, out, ckpt).awaitTermination()
    write_end_marker(spark, control, end_marker, schema)
    start_append(result, out, ckpt).awaitTermination()
    return spark.read.parquet(out)
