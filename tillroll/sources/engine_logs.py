"""Raw engine event logs, read line by line and tolerant of what crashed runs leave behind.

Logs of crashed applications stop inside a line, unfinished copies of a log lie beside the
finished one, and lines may repeat. Every line that is one complete JSON object counts,
wherever it stands; the rest is left out. A file belongs to the application that its start line
names, and files without a start line to none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.sales import instant_as_ntz
from tillroll.operators.events import APP_END, APP_START, JOB_END, JOB_START, STAGE_DONE
from tillroll.sources.event_log import EVENT_LOG, STAGE_METRICS
from tillroll.sources.schemas import LISTENER_EVENTS


def read_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the log files below a folder, with the name of its file: log_file, line."""
    return (spark.read.option("recursiveFileLookup", "true").text(folder)
            .select(F.col("_metadata.file_name").alias("log_file"), F.col("value").alias("line")))


def log_events(lines: DataFrame) -> DataFrame:
    """Listener-event rows from (log_file, line), ready for the step measurements.

    Heap comes from the executors' metrics of a stage; such a line becomes a
    completion of the stage without a time. Lines of other kinds, most of all the
    many about single tasks, are dropped by their text before anything is parsed.
    """
    wanted = (APP_START, APP_END, JOB_START, JOB_END, STAGE_METRICS)
    # inside brackets, a line parses only if it holds complete objects and nothing else
    parsed = F.from_json(F.concat(F.lit("["), F.col("line"), F.lit("\n]")), T.ArrayType(EVENT_LOG))
    rows = (lines.where(F.col("line").rlike("|".join(wanted)))
            .select("log_file", F.xxhash64("line").alias("event_id"), parsed.alias("_e"))
            .where(F.size("_e") == 1).select("log_file", "event_id", F.get("_e", 0).alias("_e"))
            .where(F.col("_e.Event").isin(*wanted)).select("log_file", "event_id", "_e.*"))
    owner = (rows.where((F.col("Event") == APP_START) & F.col("App ID").isNotNull())
             .groupBy("log_file").agg(F.min("App ID").alias("app_id")))
    event = F.when(F.col("Event") == STAGE_METRICS, F.lit(STAGE_DONE)).otherwise(F.col("Event"))
    millis = (F.when(F.col("Event").isin(APP_START, APP_END), F.col("Timestamp"))
              .when(F.col("Event") == JOB_START, F.col("Submission Time"))
              .when(F.col("Event") == JOB_END, F.col("Completion Time")))
    found = rows.join(owner, "log_file").select(
        "event_id", "app_id", F.col("App Name").alias("app_name"), event.alias("event"),
        instant_as_ntz(F.timestamp_millis(millis)).alias("ts"), F.col("Job ID").alias("job_id"),
        F.col("Properties").getItem("spark.jobGroup.id").alias("job_group"), F.col("Stage IDs").alias("stage_ids"),
        F.col("Stage ID").alias("stage_id"), F.col("Executor Metrics").getItem("JVMHeapMemory").alias("peak_heap_bytes"),
        F.col("Job Result.Result").alias("job_result"))
    return found.select(*LISTENER_EVENTS.fieldNames())
