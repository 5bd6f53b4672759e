"""Step measurements and run records from engine listener events.

Jobs are tagged with the step they belong to (the job group). A step's time
spans its jobs' first start to last end; its heap is the largest peak of the
stages those jobs ran. Ids are unique only within an application, so every
join includes ``app_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.runs import as_history, options_for_labels

APP_START = "SparkListenerApplicationStart"
APP_END = "SparkListenerApplicationEnd"
JOB_START = "SparkListenerJobStart"
JOB_END = "SparkListenerJobEnd"
STAGE_DONE = "SparkListenerStageCompleted"

MIB = 1048576.0


def _seconds(start: str, end: str):
    return F.round(F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / F.lit(1e6), 3)


def app_names(events: DataFrame) -> DataFrame:
    """Label of each application from its start event."""
    return (events.where(F.col("event") == APP_START)
            .groupBy("app_id").agg(F.max_by("app_name", F.struct("ts", "event_id")).alias("experiment")))


def step_metrics(events: DataFrame) -> DataFrame:
    """(app_id, experiment, step, elapsed_s, ram_mb) for every tagged step."""
    starts = (events.where((F.col("event") == JOB_START) & F.col("job_id").isNotNull()
                           & F.col("job_group").isNotNull())
              .groupBy("app_id", "job_id")
              .agg(F.min_by(F.struct(F.col("job_group").alias("step"), F.col("ts").alias("start_ts"),
                                     "stage_ids"), F.struct("ts", "event_id")).alias("_j"))
              .select("app_id", "job_id", "_j.*"))
    ends = (events.where((F.col("event") == JOB_END) & F.col("job_id").isNotNull())
            .groupBy("app_id", "job_id").agg(F.max("ts").alias("end_ts")))
    jobs = starts.join(ends, on=["app_id", "job_id"], how="left")
    timing = jobs.groupBy("app_id", "step").agg(
        F.min("start_ts").alias("_first"), F.max("end_ts").alias("_last"),
        F.count(F.lit(1)).alias("_jobs"), F.count("end_ts").alias("_ended"))
    stage_steps = (jobs.select("app_id", "step", F.explode("stage_ids").alias("stage_id"))
                   .distinct())
    stages = (events.where((F.col("event") == STAGE_DONE) & F.col("stage_id").isNotNull())
              .groupBy("app_id", "stage_id").agg(F.max("peak_heap_bytes").alias("_peak")))
    heap = (stage_steps.join(stages, on=["app_id", "stage_id"])
            .groupBy("app_id", "step").agg(F.max("_peak").alias("_peak")))
    elapsed = F.when(F.col("_ended") == F.col("_jobs"), _seconds("_first", "_last"))
    return (timing.join(heap, on=["app_id", "step"], how="left")
            .join(app_names(events), on="app_id", how="left")
            .select("app_id", "experiment", "step", elapsed.alias("elapsed_s"),
                    F.round(F.col("_peak") / F.lit(MIB), 1).alias("ram_mb")))


def app_records(events: DataFrame, variants: DataFrame, steps: DataFrame | None = None) -> DataFrame:
    """One run record per application, keyed by app_id; ``steps`` may pass its stored step metrics."""
    steps = step_metrics(events) if steps is None else steps
    step_maps = steps.groupBy("app_id").agg(
        F.map_from_entries(F.collect_list(F.struct("step", F.struct("elapsed_s", "ram_mb"))))
        .alias("checkpoints"),
        F.max("ram_mb").alias("peak_ram_mb"))
    bounds = events.groupBy("app_id").agg(
        F.max("ts").alias("timestamp"),
        F.min(F.when(F.col("event") == APP_START, F.col("ts"))).alias("_start"),
        F.max(F.when(F.col("event") == APP_END, F.col("ts"))).alias("_end"))
    empty = F.create_map().cast("map<string,struct<elapsed_s:double,ram_mb:double>>")
    recs = (bounds.join(app_names(events), on="app_id", how="left")
            .join(step_maps, on="app_id", how="left")
            .select("app_id", "experiment", "timestamp",
                    F.when(F.col("_end").isNotNull() & F.col("_start").isNotNull(),
                           _seconds("_start", "_end")).alias("total_s"),
                    "peak_ram_mb", F.coalesce("checkpoints", empty).alias("checkpoints")))
    return options_for_labels(recs, variants).select(
        "app_id", "experiment", "timestamp", "total_s", "peak_ram_mb", "opts", "checkpoints")


def as_history_records(app_recs: DataFrame) -> DataFrame:
    """Application records in run-history form; run_id is a hash of the app id."""
    return as_history(app_recs.withColumn("run_id", F.xxhash64("app_id")))
