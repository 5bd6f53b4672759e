"""Spark event logs read as listener-event rows, one row per event of interest.

Runs of the sales job tag each step's jobs with a job group; with event logging
on (``spark.eventLog.enabled``, uncompressed) the logs of many applications can
be read in parallel and fed to ``operators.events``. Heap figures need
``spark.eventLog.logStageExecutorMetrics`` and a short
``spark.executor.metrics.pollingInterval`` (for example 100 ms); otherwise
short stages may report none.

Each application is identified from its log file name (``<app id>`` for a
single file, ``events_<n>_<app id>`` for rolled logs), since only the start
event carries the id. A stage's peak heap is the largest ``JVMHeapMemory`` any
executor reported for that stage attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.sales import instant_as_ntz
from tillroll.operators.events import APP_END, APP_START, JOB_END, JOB_START, STAGE_DONE

STAGE_METRICS = "SparkListenerStageExecutorMetrics"

# Fields of the logged events that the step measurements need.
EVENT_LOG = T.StructType([
    T.StructField("Event", T.StringType()),
    T.StructField("App Name", T.StringType()),
    T.StructField("App ID", T.StringType()),
    T.StructField("Timestamp", T.LongType()),
    T.StructField("Job ID", T.IntegerType()),
    T.StructField("Submission Time", T.LongType()),
    T.StructField("Completion Time", T.LongType()),
    T.StructField("Stage IDs", T.ArrayType(T.IntegerType())),
    T.StructField("Properties", T.MapType(T.StringType(), T.StringType())),
    T.StructField("Job Result", T.StructType([T.StructField("Result", T.StringType())])),
    T.StructField("Stage Info", T.StructType([
        T.StructField("Stage ID", T.IntegerType()),
        T.StructField("Stage Attempt ID", T.IntegerType()),
        T.StructField("Completion Time", T.LongType()),
    ])),
    T.StructField("Stage ID", T.IntegerType()),
    T.StructField("Stage Attempt ID", T.IntegerType()),
    T.StructField("Executor Metrics", T.MapType(T.StringType(), T.LongType())),
])

APP_FROM_FILE = r"^(?:events_\d+_)?(.+?)(?:\.inprogress)?$"


def _ntz_from_millis(col: str) -> F.Column:
    return instant_as_ntz(F.timestamp_millis(F.col(col)))


def read_event_logs(spark: SparkSession, path: str) -> DataFrame:
    """Listener-event rows from the event logs under ``path`` (searched recursively)."""
    raw = (spark.read.schema(EVENT_LOG).option("recursiveFileLookup", "true")
           .json(path)
           .withColumn("_file", F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1))
           .withColumn("app_id", F.regexp_extract("_file", APP_FROM_FILE, 1)))
    wanted = raw.where(F.col("Event").isin(APP_START, APP_END, JOB_START, JOB_END, STAGE_DONE))
    ts = (F.when(F.col("Event").isin(APP_START, APP_END), _ntz_from_millis("Timestamp"))
          .when(F.col("Event") == JOB_START, _ntz_from_millis("Submission Time"))
          .when(F.col("Event") == JOB_END, _ntz_from_millis("Completion Time"))
          .otherwise(_ntz_from_millis("Stage Info.Completion Time")))
    events = wanted.select(
        F.xxhash64("_metadata.file_path", F.to_json(F.struct(*EVENT_LOG.fieldNames())))
        .alias("event_id"),
        "app_id",
        F.when(F.col("Event") == APP_START, F.col("App Name")).alias("app_name"),
        F.col("Event").alias("event"),
        ts.alias("ts"),
        F.when(F.col("Event").isin(JOB_START, JOB_END), F.col("Job ID")).alias("job_id"),
        F.when(F.col("Event") == JOB_START,
               F.nullif(F.col("Properties").getItem("spark.jobGroup.id"), F.lit(""))).alias("job_group"),
        F.when(F.col("Event") == JOB_START, F.col("Stage IDs")).alias("stage_ids"),
        F.when(F.col("Event") == STAGE_DONE, F.col("Stage Info.Stage ID")).alias("stage_id"),
        F.when(F.col("Event") == STAGE_DONE, F.col("Stage Info.Stage Attempt ID")).alias("_attempt"),
        F.when(F.col("Event") == JOB_END, F.col("Job Result.Result")).alias("job_result"),
    )
    heap = (raw.where(F.col("Event") == STAGE_METRICS)
            .groupBy("app_id", F.col("Stage ID").alias("stage_id"),
                     F.col("Stage Attempt ID").alias("_attempt"))
            .agg(F.max(F.col("Executor Metrics").getItem("JVMHeapMemory")).alias("peak_heap_bytes")))
    return (events.join(heap, on=["app_id", "stage_id", "_attempt"], how="left")
            .select("event_id", "app_id", "app_name", "event", "ts", "job_id", "job_group",
                    "stage_ids", "stage_id", "peak_heap_bytes", "job_result"))
