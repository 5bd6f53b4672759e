"""Raw engine logs with the damage that crashed runs leave; the log lines are made up for the tests."""

from __future__ import annotations

import json

from tillroll.jobs.runs import ingest_logs
from tillroll.sources.engine_logs import log_events, read_log_lines

VARIANTS = ("variant string, cache boolean, cache_prefilter boolean, broadcast boolean, repartition int, "
            "`coalesce` int, aqe boolean")


def job(number: int, step: str | None, start: int, end: int | None, stage: int) -> list[str]:
    lines = [{"Event": "SparkListenerJobStart", "Job ID": number, "Submission Time": start, "Stage IDs": [stage],
              "Properties": {"spark.jobGroup.id": step} if step else {}}]
    lines.append({"Event": "SparkListenerStageExecutorMetrics", "Stage ID": stage, "Stage Attempt ID": 0,
                  "Executor Metrics": {"JVMHeapMemory": (stage + 1) * 1048576}})
    if end:
        lines.append({"Event": "SparkListenerJobEnd", "Job ID": number, "Completion Time": end, "Job Result": {"Result": "JobSucceeded"}})
    return [json.dumps(line) for line in lines]


def application(name: str, app: str, start: int) -> str:
    return json.dumps({"Event": "SparkListenerApplicationStart", "App Name": name, "App ID": app, "Timestamp": start})


def logs() -> dict[str, list[str | None]]:
    end = json.dumps({"Event": "SparkListenerApplicationEnd", "Timestamp": 9500})
    load, join = job(0, "1_load", 1000, 2500, 0), job(1, "4_join", 3000, 5000, 1)
    other = job(2, "7_write", 6000, 7000, 2)
    return {
        "app-1": [*join, *load, application("3M_1dn_cache", "app-1", 500), end, end, None, "", "[]", "5", "null"],
        "app-1.inprogress": [application("3M_1dn_cache", "app-1", 500), *load, join[0][:-9]],
        "app-2.inprogress": [application("mine", "app-2", 100), *job(0, "1_load", 200, None, 0), *job(1, None, 300, 400, 1),
                             other[0] + other[2], other[0] + " and more", other[2][:40]],
        "no-start": load,
    }


def test_damaged_and_unfinished_logs(spark, tmp_path):
    lines = spark.createDataFrame([(f, line) for f, all_ in logs().items() for line in all_], "log_file string, line string")
    variants = spark.createDataFrame([("cache", True, False, False, 0, 0, False)], VARIANTS)
    found = {r.app_id: r for r in ingest_logs(spark, lines.repartition(3), variants, str(tmp_path / "a")).collect()}
    assert set(found) == {"app-1", "app-2"}
    whole, crashed = found["app-1"], found["app-2"]
    assert (whole.experiment, whole.total_s, whole.peak_ram_mb, whole.opts.cache) == ("3M_1dn_cache", 9.0, 2.0, True)
    assert {k: tuple(v) for k, v in whole.checkpoints.items()} == {"1_load": (1.5, 1.0), "4_join": (2.0, 2.0)}
    assert (crashed.total_s, crashed.opts, crashed.timestamp.microsecond) == (None, None, 400_000)
    assert {k: tuple(v) for k, v in crashed.checkpoints.items()} == {"1_load": (None, 1.0)}
    steps = spark.read.parquet(str(tmp_path / "a/step_metrics"))
    assert {(r.app_id, r.step) for r in steps.collect()} == {("app-1", "1_load"), ("app-1", "4_join"), ("app-2", "1_load")}


def test_a_folder_of_files_gives_the_same_events(spark, tmp_path):
    kept = {f: [line for line in lines if line is not None] for f, lines in logs().items()}
    for name, lines in kept.items():
        folder = tmp_path / "logs" / name[:5]
        folder.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text("\n".join(lines))
    table = spark.createDataFrame([(f, line) for f, lines in kept.items() for line in lines], "log_file string, line string")
    from_files, from_table = log_events(read_log_lines(spark, str(tmp_path / "logs"))), log_events(table)
    assert from_table.count() > 10
    assert from_files.exceptAll(from_table).isEmpty() and from_table.exceptAll(from_files).isEmpty()
