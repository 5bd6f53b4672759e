"""Streaming sources over folders of files, and an end-of-feed marker for bounded runs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.sources.schemas import TRANSACTIONS


def file_stream(spark: SparkSession, folder: str, pattern: str | None = None,
                schema: T.StructType = TRANSACTIONS, max_files_per_trigger: int | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Files landing in ``folder`` as a stream with a declared schema.

    ``folder`` may be a glob; ``pattern`` keeps only files whose own names match it.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def with_end_marker(feed: DataFrame, control_folder: str, schema: T.StructType = TRANSACTIONS,
                    fmt: str = "parquet") -> DataFrame:
    """The feed together with a control folder where an end-of-feed marker can land.

    Event-time operators only close a window once a later event moves the
    watermark past it. A bounded feed has no such later event, so the job
    writes one marker row far in the future into the control folder; the marker
    itself never leaves an open window and so never reaches the output.
    """
    control = feed.sparkSession.readStream.schema(schema).format(fmt).load(control_folder)
    return feed.unionByName(control)


def write_end_marker(spark: SparkSession, control_folder: str, row: dict,
                     schema: T.StructType = TRANSACTIONS) -> None:
    """Append the one-row end-of-feed marker to the control folder."""
    spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(control_folder)


FAR_FUTURE = _dt.datetime(9000, 1, 1)
