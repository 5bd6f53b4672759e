"""Run records from logged step lines, and validation of those lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.runs import STEPS, as_history, options_for_labels


def latest_step_lines(lines: DataFrame) -> DataFrame:
    """One line per (run_id, step text): the latest ts, ties to the larger line_id.

    Its measurements are kept even when null. A partial aggregate, so retried
    or re-sent lines collapse inside each task before the shuffle.
    """
    pick = F.max_by(F.struct("elapsed_s", "ram_mb", "experiment", "ts", "line_id"),
                    F.struct("ts", "line_id"))
    return (lines.groupBy("run_id", "step").agg(pick.alias("_l"))
            .select("run_id", "step", "_l.*"))


def records_from_steps(steps: DataFrame, variants: DataFrame) -> DataFrame:
    """Roll per-step lines (already one per run and step) up into run records."""
    per_run = steps.groupBy("run_id").agg(
        F.max_by("experiment", F.struct("ts", "line_id")).alias("experiment"),
        F.max("ts").alias("timestamp"),
        F.round(F.sum("elapsed_s"), 3).alias("total_s"),
        F.max("ram_mb").alias("peak_ram_mb"),
        F.map_from_entries(F.collect_list(F.struct(
            "step", F.struct("elapsed_s", "ram_mb")))).alias("checkpoints"),
    )
    return as_history(options_for_labels(per_run, variants))


def run_records(lines: DataFrame, variants: DataFrame) -> DataFrame:
    """One run record per run_id from its step lines.

    The step map holds at most one entry per distinct step text of a run, so
    collecting it per run is bounded by the number of steps, not by lines.
    """
    return records_from_steps(latest_step_lines(lines), variants)


def step_line_reason():
    """First failing check of a step line, or null when the line can feed a record."""
    return (F.when(F.col("step").isNull() | ~F.col("step").isin(*STEPS), F.lit("unknown_step"))
            .when(F.col("elapsed_s").isNull(), F.lit("elapsed_missing"))
            .when(F.col("elapsed_s") < 0, F.lit("elapsed_negative"))
            .when(F.col("ram_mb").isNull(), F.lit("ram_missing"))
            .when(F.col("ram_mb") < 0, F.lit("ram_negative")))


def invalid_step_lines(lines: DataFrame) -> DataFrame:
    """Lines that fail validation, with the first reason."""
    return lines.withColumn("reason", step_line_reason()).where(F.col("reason").isNotNull())
