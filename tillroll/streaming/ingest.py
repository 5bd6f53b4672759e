"""Exactly-once ingest of the transactions feed into a date-split table and a quarantine.

Each output is a Structured Streaming file sink with its own checkpoint. The
file sink commits the list of files of every micro-batch to its metadata log,
and readers of the table honour that log, so a restart or a replayed batch
never adds a row twice and a failed attempt's files are never read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.cleaning import quarantined, valid_with_date


@dataclass(frozen=True)
class IngestPaths:
    table: str
    quarantine: str
    checkpoints: str


def start_ingest(feed: DataFrame, paths: IngestPaths, available_now: bool = True,
                 processing_time: str | None = None) -> list[StreamingQuery]:
    """Start the two sinks: valid rows partitioned by sale_date, invalid rows with a reason."""
    def trig(w):
        if available_now:
            return w.trigger(availableNow=True)
        return w.trigger(processingTime=processing_time or "1 minute")

    valid = trig(valid_with_date(feed).writeStream.format("parquet").partitionBy("sale_date")
                 .option("checkpointLocation", f"{paths.checkpoints}/valid"))
    bad = trig(quarantined(feed).writeStream.format("parquet")
               .option("checkpointLocation", f"{paths.checkpoints}/quarantine"))
    return [valid.start(paths.table), bad.start(paths.quarantine)]


def run_ingest(feed: DataFrame, paths: IngestPaths) -> None:
    """Ingest everything available now and wait for both sinks to finish."""
    for q in start_ingest(feed, paths, available_now=True):
        q.awaitTermination()


def read_ingested(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The valid rows committed so far, with sale_date from the partition folders."""
    return spark.read.parquet(paths.table)


def read_quarantine(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    return spark.read.parquet(paths.quarantine)
