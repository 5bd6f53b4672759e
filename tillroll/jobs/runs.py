"""Run-history queries over a folder of tables: one function per query, ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import events as ev
from tillroll.operators import runs as R
from tillroll.operators import steplog
from tillroll.session import work_dir
from tillroll.plans.history import HistoryLocation
from tillroll.sources.engine_logs import log_events
from tillroll.sources.schemas import LISTENER_EVENTS, RUN_HISTORY
from tillroll.sources.tables import read_table, table_path
from tillroll.sources.versioned import VersionedTable


def _runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_history")


def _variants(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "variant_options")


# DuckDB building blocks: the newest record per label, with its label split.
LATEST_SQL = """
latest AS (
  SELECT * FROM run_history
  QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY timestamp DESC, run_id DESC) = 1
),
parsed AS (
  SELECT *, split_part(experiment, '_', 1) AS size, split_part(experiment, '_', 2) AS cluster,
         regexp_extract(experiment, '^[^_]*_[^_]*_(.*)$', 1) AS variant
  FROM latest WHERE len(string_split(experiment, '_')) >= 3
),
sizes AS (SELECT * FROM (VALUES ('100k', 0), ('1M', 1), ('3M', 2)) t(size, size_order)),
clusters AS (SELECT * FROM (VALUES ('1dn'), ('3dn')) t(cluster)),
steps AS (SELECT * FROM (VALUES (1, '1_load'), (2, '2_features'), (3, '2_cache_prefilter'),
          (4, '3_filter'), (5, '3_cache'), (6, '4_join'), (7, '5_groupby'), (8, '6_window_rank'),
          (9, '7_write')) t(step_no, step))
"""


def run_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The run history with only the newest record of each label."""
    return R.latest_per_label(_runs(spark, root))


RUN_UPSERT_SQL = f"WITH {LATEST_SQL} SELECT * FROM latest"


def run_label_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every record whose label has three parts, split into size, cluster and variant."""
    return R.run_label_parse(_runs(spark, root))


RUN_LABEL_PARSE_SQL = """
SELECT run_id, experiment, split_part(experiment, '_', 1) AS size,
       split_part(experiment, '_', 2) AS cluster,
       regexp_extract(experiment, '^[^_]*_[^_]*_(.*)$', 1) AS variant
FROM run_history WHERE len(string_split(experiment, '_')) >= 3
"""


def time_vs_size(spark: SparkSession, root: str) -> DataFrame:
    """Each variant's total seconds per data size and storage layout."""
    return R.time_vs_size(_runs(spark, root), _variants(spark, root))


TIME_VS_SIZE_SQL = f"""
WITH {LATEST_SQL}
SELECT p.cluster, p.variant, p.size, CAST(s.size_order AS INTEGER) AS size_order, p.total_s
FROM parsed p JOIN sizes s USING (size) JOIN clusters c USING (cluster)
WHERE p.variant IN (SELECT variant FROM variant_options) AND p.total_s IS NOT NULL
"""


def peak_heap_vs_size(spark: SparkSession, root: str) -> DataFrame:
    """Each variant's peak heap per data size and storage layout."""
    return R.peak_heap_vs_size(_runs(spark, root), _variants(spark, root))


PEAK_HEAP_VS_SIZE_SQL = f"""
WITH {LATEST_SQL}
SELECT p.cluster, p.variant, p.size, CAST(s.size_order AS INTEGER) AS size_order, p.peak_ram_mb
FROM parsed p JOIN sizes s USING (size) JOIN clusters c USING (cluster)
WHERE p.variant IN (SELECT variant FROM variant_options) AND p.peak_ram_mb IS NOT NULL
"""


def cache_placement(spark: SparkSession, root: str) -> DataFrame:
    """Total time per size and layout for baseline, cache after and cache before the filter."""
    return R.focus_table(_runs(spark, root), R.CACHE_VARIANTS)


CACHE_PLACEMENT_SQL = f"""
WITH {LATEST_SQL}
SELECT p.cluster, p.variant, p.size, CAST(s.size_order AS INTEGER) AS size_order, p.total_s
FROM parsed p JOIN sizes s USING (size) JOIN clusters c USING (cluster)
WHERE p.variant IN ('baseline', 'cache', 'cache_prefilter') AND p.total_s IS NOT NULL
"""


def partition_strategies(spark: SparkSession, root: str) -> DataFrame:
    """Total time per size and layout for baseline, repartition, coalesce and adaptive."""
    return R.focus_table(_runs(spark, root), R.PARTITION_VARIANTS)


PARTITION_STRATEGIES_SQL = f"""
WITH {LATEST_SQL}
SELECT p.cluster, p.variant, p.size, CAST(s.size_order AS INTEGER) AS size_order, p.total_s
FROM parsed p JOIN sizes s USING (size) JOIN clusters c USING (cluster)
WHERE p.variant IN ('baseline', 'repartition', 'coalesce', 'aqe') AND p.total_s IS NOT NULL
"""


def speedup_vs_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Every variant's speed-up over the baseline on the full grid."""
    return R.speedup_vs_baseline(_runs(spark, root), _variants(spark, root))


SPEEDUP_VS_BASELINE_SQL = f"""
WITH {LATEST_SQL},
grid AS (SELECT c.cluster, v.variant, s.size FROM clusters c, variant_options v, sizes s)
SELECT g.cluster, g.variant, g.size,
       CASE WHEN p.total_s IS NULL OR p.total_s = 0 THEN NULL
            ELSE coalesce(b.total_s, 0) / p.total_s END AS speedup
FROM grid g
LEFT JOIN parsed p ON p.cluster = g.cluster AND p.variant = g.variant AND p.size = g.size
LEFT JOIN parsed b ON b.cluster = g.cluster AND b.size = g.size AND b.variant = 'baseline'
"""


def step_breakdown(spark: SparkSession, root: str, size: str = "3M") -> DataFrame:
    """Each variant's nine steps at one size with running and run totals."""
    return R.step_breakdown(_runs(spark, root), _variants(spark, root), size)


STEP_BREAKDOWN_SQL = f"""
WITH {LATEST_SQL},
grid AS (SELECT c.cluster, v.variant, st.step_no, st.step FROM clusters c, variant_options v, steps st),
j AS (
  SELECT g.cluster, g.variant, CAST(g.step_no AS INTEGER) AS step_no, g.step,
         coalesce(p.checkpoints[g.step].elapsed_s, 0.0) AS elapsed_s, p.total_s
  FROM grid g LEFT JOIN parsed p ON p.cluster = g.cluster AND p.variant = g.variant AND p.size = '3M')
SELECT cluster, variant, step_no, step, elapsed_s,
       sum(elapsed_s) OVER (PARTITION BY cluster, variant ORDER BY step_no) AS cumulative_s, total_s
FROM j
"""


def heap_by_step(spark: SparkSession, root: str, size: str = "3M") -> DataFrame:
    """Heap per step at one size for the baseline and the two cache placements."""
    return R.heap_by_step(_runs(spark, root), size)


def heap_steps(spark: SparkSession, root: str, size: str = "3M") -> DataFrame:
    """The steps that the heap-by-step comparison shows, per storage layout and in step order."""
    return R.heap_steps(heap_by_step(spark, root, size)).orderBy("cluster", "step_no")


HEAP_BY_STEP_SQL = f"""
WITH {LATEST_SQL},
e AS (SELECT p.cluster, p.variant, unnest(map_entries(p.checkpoints)) AS kv FROM parsed p
      WHERE p.size = '3M' AND p.variant IN ('baseline', 'cache', 'cache_prefilter')
        AND p.cluster IN ('1dn', '3dn'))
SELECT e.cluster, e.variant, CAST(st.step_no AS INTEGER) AS step_no, st.step, kv.value.ram_mb AS ram_mb
FROM e JOIN steps st ON st.step = kv.key WHERE kv.value.ram_mb IS NOT NULL
"""

HEAP_STEPS_SQL = f"SELECT DISTINCT cluster, step_no, step FROM ({HEAP_BY_STEP_SQL})"


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Every label's latest total and peak heap, rounded, in label order."""
    return R.run_summary(_runs(spark, root))


RUN_SUMMARY_SQL = f"""
WITH {LATEST_SQL}
SELECT CAST(row_number() OVER (ORDER BY experiment COLLATE "C") AS INTEGER) AS position, experiment,
       CAST(round(CAST(CAST(total_s AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) AS total_s,
       CAST(round(CAST(CAST(peak_ram_mb AS VARCHAR) AS DECIMAL(38,10)), 0) AS DOUBLE) AS peak_ram_mb
FROM latest
"""


def best_variant(spark: SparkSession, root: str) -> DataFrame:
    """The fastest variant per size and layout, with its time and the baseline's."""
    return R.best_variant(_runs(spark, root), _variants(spark, root))


BEST_VARIANT_SQL = f"""
WITH {LATEST_SQL},
cand AS (SELECT p.* FROM parsed p JOIN sizes USING (size) JOIN clusters USING (cluster)
         WHERE p.variant IN (SELECT variant FROM variant_options) AND p.total_s > 0),
best AS (SELECT cluster, size, arg_min(variant, (total_s, variant)) AS variant, min(total_s) AS total_s
         FROM cand GROUP BY cluster, size)
SELECT b.cluster, b.size, b.variant, b.total_s, p.total_s AS baseline_total_s
FROM best b LEFT JOIN parsed p ON p.cluster = b.cluster AND p.size = b.size AND p.variant = 'baseline'
"""


def repeat_run_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, median, min and max total time over repeated runs of each label."""
    return R.repeat_run_stats(_runs(spark, root))


REPEAT_RUN_STATS_SQL = """
SELECT experiment, count(*) AS runs, quantile_cont(total_s, 0.5) AS median_s,
       min(total_s) AS min_s, max(total_s) AS max_s
FROM run_history WHERE total_s > 0 GROUP BY experiment
"""


def approx_step_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median and p95 of each step's seconds per data size."""
    return R.approx_step_time_quantiles(_runs(spark, root))


def run_metric_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Total, peak, step time and step heap for every cell of the full grid."""
    return R.metric_lookup(_runs(spark, root), _variants(spark, root))


RUN_METRIC_LOOKUP_SQL = f"""
WITH {LATEST_SQL},
grid AS (SELECT s.size, c.cluster, v.variant, st.step FROM sizes s, clusters c, variant_options v, steps st)
SELECT g.size, g.cluster, g.variant, g.step, p.total_s, p.peak_ram_mb,
       CASE WHEN p.checkpoints[g.step] IS NULL THEN 0.0 ELSE p.checkpoints[g.step].elapsed_s END
         AS step_elapsed_s,
       p.checkpoints[g.step].ram_mb AS step_ram_mb
FROM grid g LEFT JOIN parsed p ON p.size = g.size AND p.cluster = g.cluster AND p.variant = g.variant
"""


def run_regressions(spark: SparkSession, root: str) -> DataFrame:
    """Each label's newest run against its earlier ones, and the step behind a slowdown."""
    return R.run_regressions(_runs(spark, root))


RUN_REGRESSIONS_SQL = """
WITH ok AS (SELECT * FROM run_history WHERE total_s > 0 AND NOT isnan(total_s)),
placed AS (SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY timestamp DESC, run_id DESC) AS k FROM ok),
newest AS (SELECT * FROM placed WHERE k = 1),
earlier AS (SELECT experiment, count(*) AS n, quantile_cont(total_s, 0.5) AS m FROM placed WHERE k > 1 GROUP BY experiment),
steps AS (
  SELECT experiment, k, e.key AS step, e.value.elapsed_s AS s
  FROM (SELECT experiment, k, unnest(map_entries(checkpoints)) AS e FROM placed)
  WHERE e.value.elapsed_s IS NOT NULL AND NOT isnan(e.value.elapsed_s)
),
usual AS (SELECT experiment, step, quantile_cont(s, 0.5) AS m FROM steps WHERE k > 1 GROUP BY ALL),
delays AS (SELECT s.experiment, s.step, round(s.s - u.m, 4) AS d
           FROM steps s JOIN usual u ON u.experiment = s.experiment AND u.step = s.step WHERE s.k = 1),
worst AS (SELECT * FROM delays WHERE d > 0
          QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY d DESC, step COLLATE "C") = 1)
SELECT n.experiment, n.run_id, n.total_s, e.n AS earlier_runs, e.m AS earlier_median_s, n.total_s / e.m AS ratio,
       w.step AS slowed_step, w.d AS delay_s
FROM newest n JOIN earlier e USING (experiment) LEFT JOIN worst w USING (experiment)
"""


def option_effects(spark: SparkSession, root: str) -> DataFrame:
    """What each tuning option does by itself and on top of others."""
    return R.option_effects(_runs(spark, root), _variants(spark, root))


_OPTIONS = ("cache", "cache_prefilter", "broadcast", "repartition", "coalesce", "aqe")

OPTION_EFFECTS_SQL = f"WITH {LATEST_SQL}, pairs AS (" + " UNION ALL ".join(
    f"""SELECT '{o}' AS option, a.variant AS without_variant, b.variant AS with_variant
FROM variant_options a JOIN variant_options b
  ON CAST(a."{o}" AS INTEGER) <= 0 AND CAST(b."{o}" AS INTEGER) > 0"""
    + "".join(f' AND a."{x}" = b."{x}"' for x in _OPTIONS if x != o) for o in _OPTIONS) + """)
SELECT a.cluster, a.size, p.*, a.total_s AS without_s, b.total_s AS with_s, a.total_s / b.total_s AS speedup
FROM pairs p JOIN parsed a ON a.variant = p.without_variant
JOIN parsed b ON b.variant = p.with_variant AND b.cluster = a.cluster AND b.size = a.size
WHERE a.size IN (SELECT size FROM sizes) AND a.cluster IN (SELECT cluster FROM clusters)
  AND a.total_s > 0 AND b.total_s > 0 AND NOT isnan(a.total_s) AND NOT isnan(b.total_s)
"""


def layout_comparison(spark: SparkSession, root: str) -> DataFrame:
    """How much faster each step runs on three storage nodes than on one."""
    return R.layout_comparison(_runs(spark, root), _variants(spark, root))


LAYOUT_COMPARISON_SQL = f"""
WITH {LATEST_SQL},
s AS (
  SELECT p.size, p.variant, p.cluster, st.step, p.checkpoints[st.step].elapsed_s AS s
  FROM parsed p, steps st
  WHERE p.size IN (SELECT size FROM sizes) AND p.variant IN (SELECT variant FROM variant_options)
)
SELECT a.size, a.variant, a.step, a.s AS one_node_s, b.s AS three_nodes_s, a.s / b.s AS speedup
FROM s a JOIN s b USING (size, variant, step)
WHERE a.cluster = '1dn' AND b.cluster = '3dn' AND a.s > 0 AND b.s > 0 AND NOT isnan(a.s) AND NOT isnan(b.s)
"""


# -- step lines and listener events -----------------------------------------

def run_records(spark: SparkSession, root: str) -> DataFrame:
    """One run record per logged run, built from its step lines."""
    return steplog.run_records(read_table(spark, root, "step_log"), _variants(spark, root))


def step_log_validation(spark: SparkSession, root: str) -> DataFrame:
    """Step lines that cannot feed a run record, with the first reason, stored and read back."""
    bad = steplog.invalid_step_lines(read_table(spark, root, "step_log"))
    path = f"{work_dir(spark, 'step_log_quarantine')}/lines"
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


STEP_LOG_VALIDATION_SQL = """
SELECT *, CASE
  WHEN step NOT IN ('1_load', '2_features', '2_cache_prefilter', '3_filter', '3_cache', '4_join',
                    '5_groupby', '6_window_rank', '7_write') THEN 'unknown_step'
  WHEN elapsed_s IS NULL THEN 'elapsed_missing' WHEN elapsed_s < 0 THEN 'elapsed_negative'
  WHEN ram_mb IS NULL THEN 'ram_missing' WHEN ram_mb < 0 THEN 'ram_negative' END AS reason
FROM step_log WHERE reason IS NOT NULL
"""


def step_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Seconds and peak heap per tagged step of every benchmark application."""
    return ev.step_metrics(read_table(spark, root, "listener_events"))


def event_log_history(spark: SparkSession, root: str) -> DataFrame:
    """One run record per application from listener events, merged into a history table."""
    recs = ev.app_records(read_table(spark, root, "listener_events"), _variants(spark, root))
    table = VersionedTable(spark, f"{work_dir(spark, 'event_log_history')}/history")
    table.publish(R.merge_latest(_runs(spark, root), ev.as_history_records(recs)))
    return recs


def ingest_logs(spark: SparkSession, lines: DataFrame, variants: DataFrame, path: str) -> DataFrame:
    """One run record per application from log lines; events and step metrics are stored below ``path``."""
    ev_path, step_path = f"{path}/events", f"{path}/step_metrics"
    log_events(lines).write.mode("overwrite").parquet(ev_path)  # logs are large and parsed once
    events = spark.read.schema(LISTENER_EVENTS).parquet(ev_path)
    ev.step_metrics(events).write.mode("overwrite").parquet(step_path)
    return ev.app_records(events, variants, spark.read.parquet(step_path))


def event_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """One run record per application from the engine's raw logs, unfinished ones included."""
    lines = spark.read.parquet(table_path(root, "engine_log_lines")).select("log_file", "line")
    return ingest_logs(spark, lines, _variants(spark, root), work_dir(spark, "event_log_ingest"))


EVENT_LOG_INGEST_SQL = """
WITH e AS (
  SELECT DISTINCT log_file, j->>'Event' AS event, j FROM (
    SELECT log_file, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j FROM engine_log_lines)
  WHERE json_type(j) = 'OBJECT'
),
owner AS (SELECT log_file, min(j->>'App ID') AS app_id FROM e
          WHERE event = 'SparkListenerApplicationStart' GROUP BY log_file),
a AS (
  SELECT o.app_id, e.event, e.j, CAST(CASE
    WHEN event IN ('SparkListenerApplicationStart', 'SparkListenerApplicationEnd') THEN j->>'Timestamp'
    WHEN event = 'SparkListenerJobStart' THEN j->>'Submission Time'
    WHEN event = 'SparkListenerJobEnd' THEN j->>'Completion Time' END AS BIGINT) AS ms
  FROM e JOIN owner o USING (log_file) WHERE o.app_id IS NOT NULL
),
apps AS (
  SELECT app_id, max(j->>'App Name') FILTER (WHERE event = 'SparkListenerApplicationStart') AS experiment, max(ms) AS last,
         min(ms) FILTER (WHERE event = 'SparkListenerApplicationStart') AS s,
         max(ms) FILTER (WHERE event = 'SparkListenerApplicationEnd') AS t
  FROM a GROUP BY app_id
),
ends AS (SELECT app_id, j->>'Job ID' AS job, max(ms) AS t FROM a WHERE event = 'SparkListenerJobEnd' GROUP BY ALL),
jobs AS (
  SELECT a.app_id, a.j->>'Job ID' AS job, a.j->'Properties'->>'spark.jobGroup.id' AS step, min(a.ms) AS s, max(e.t) AS t,
         any_value(CAST(a.j->'Stage IDs' AS BIGINT[])) AS stages
  FROM a LEFT JOIN ends e ON e.app_id = a.app_id AND e.job = a.j->>'Job ID'
  WHERE a.event = 'SparkListenerJobStart' GROUP BY ALL
),
heap AS (
  SELECT app_id, CAST(j->>'Stage ID' AS BIGINT) AS stage, max(CAST(j->'Executor Metrics'->>'JVMHeapMemory' AS BIGINT)) AS b
  FROM a WHERE event = 'SparkListenerStageExecutorMetrics' GROUP BY ALL
),
ram AS (
  SELECT j.app_id, j.step, max(h.b) AS b FROM (SELECT app_id, step, unnest(stages) AS stage FROM jobs) j
  JOIN heap h USING (app_id, stage) GROUP BY ALL
),
steps AS (
  SELECT j.app_id, j.step, CASE WHEN count(j.t) = count(*) THEN (max(j.t) - min(j.s)) / 1000.0 END AS elapsed_s,
         CAST(round(CAST(any_value(r.b) / 1048576.0 AS DECIMAL(38,18)), 1) AS DOUBLE) AS ram_mb
  FROM jobs j LEFT JOIN ram r ON r.app_id = j.app_id AND r.step = j.step WHERE j.step IS NOT NULL GROUP BY j.app_id, j.step
),
maps AS (
  SELECT app_id, max(ram_mb) AS peak_ram_mb,
         map_from_entries(list({'key': step, 'value': {'elapsed_s': elapsed_s, 'ram_mb': ram_mb}})) AS checkpoints
  FROM steps GROUP BY app_id
)
SELECT p.app_id, p.experiment, make_timestamp(p.last * 1000) AS timestamp, (p.t - p.s) / 1000.0 AS total_s, m.peak_ram_mb,
       CASE WHEN v.variant IS NULL THEN NULL ELSE
         {'cache': v.cache, 'cache_prefilter': v.cache_prefilter, 'broadcast': v.broadcast,
          'repartition': v.repartition, 'coalesce': v."coalesce", 'aqe': v.aqe} END AS opts,
       coalesce(m.checkpoints, MAP {}::MAP(VARCHAR, STRUCT(elapsed_s DOUBLE, ram_mb DOUBLE))) AS checkpoints
FROM apps p LEFT JOIN maps m USING (app_id)
LEFT JOIN variant_options v ON v.variant = regexp_extract(p.experiment, '^[^_]*_[^_]*_(.*)$', 1)
 AND len(string_split(p.experiment, '_')) >= 3
"""


def history_merge(spark: SparkSession, root: str) -> DataFrame:
    """Run records from step lines merged into the run history, newest record per label."""
    recs = steplog.run_records(read_table(spark, root, "step_log"), _variants(spark, root))
    table = VersionedTable(spark, f"{work_dir(spark, 'history_merge')}/history")
    table.publish(R.merge_latest(_runs(spark, root), recs))
    return table.read(RUN_HISTORY)


def run_history_sink(spark: SparkSession, root: str) -> DataFrame:
    """Run records appended as JSON to a fresh history location, read back."""
    location = HistoryLocation(spark, f"{work_dir(spark, 'run_history')}/history")
    location.append(_runs(spark, root))
    return location.read()


RUN_HISTORY_SINK_SQL = "SELECT * FROM run_history"


RUN_RECORDS_SQL = """
WITH l AS (
  SELECT * FROM step_log
  QUALIFY row_number() OVER (PARTITION BY run_id, step ORDER BY ts DESC, line_id DESC) = 1
),
r AS (
  SELECT run_id, arg_max(experiment, (ts, line_id)) AS experiment, max(ts) AS timestamp,
         round(sum(elapsed_s), 3) AS total_s, max(ram_mb) AS peak_ram_mb,
         map_from_entries(list({'key': step, 'value': {'elapsed_s': elapsed_s, 'ram_mb': ram_mb}}))
           AS checkpoints
  FROM l GROUP BY run_id
)
SELECT r.run_id, r.experiment, r.timestamp, r.total_s, r.peak_ram_mb,
       CASE WHEN v.variant IS NULL THEN NULL ELSE
         {'cache': v.cache, 'cache_prefilter': v.cache_prefilter, 'broadcast': v.broadcast,
          'repartition': v.repartition, 'coalesce': v."coalesce", 'aqe': v.aqe} END AS opts,
       r.checkpoints
FROM r LEFT JOIN variant_options v
  ON v.variant = regexp_extract(r.experiment, '^[^_]*_[^_]*_(.*)$', 1)
 AND len(string_split(r.experiment, '_')) >= 3
"""

HISTORY_MERGE_SQL = f"""
WITH recs AS ({RUN_RECORDS_SQL}),
allrecs AS (SELECT * FROM recs UNION ALL SELECT * FROM run_history)
SELECT * FROM allrecs
QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY timestamp DESC, run_id DESC) = 1
"""

STEP_METRICS_SQL = """
WITH starts AS (
  SELECT app_id, job_id, arg_min(job_group, (ts, event_id)) AS step, min(ts) AS start_ts,
         arg_min(stage_ids, (ts, event_id)) AS stage_ids
  FROM listener_events
  WHERE event = 'SparkListenerJobStart' AND job_id IS NOT NULL AND job_group IS NOT NULL
  GROUP BY app_id, job_id
),
ends AS (
  SELECT app_id, job_id, max(ts) AS end_ts FROM listener_events
  WHERE event = 'SparkListenerJobEnd' AND job_id IS NOT NULL GROUP BY app_id, job_id
),
jobs AS (SELECT s.*, e.end_ts FROM starts s LEFT JOIN ends e USING (app_id, job_id)),
timing AS (
  SELECT app_id, step, min(start_ts) AS f, max(end_ts) AS l, count(*) AS n, count(end_ts) AS ne
  FROM jobs GROUP BY app_id, step
),
stage_steps AS (SELECT DISTINCT app_id, step, unnest(stage_ids) AS stage_id FROM jobs),
stages AS (
  SELECT app_id, stage_id, max(peak_heap_bytes) AS p FROM listener_events
  WHERE event = 'SparkListenerStageCompleted' AND stage_id IS NOT NULL GROUP BY app_id, stage_id
),
heap AS (
  SELECT ss.app_id, ss.step, max(st.p) AS p FROM stage_steps ss JOIN stages st USING (app_id, stage_id)
  GROUP BY ss.app_id, ss.step
),
names AS (
  SELECT app_id, arg_max(app_name, (ts, event_id)) AS experiment FROM listener_events
  WHERE event = 'SparkListenerApplicationStart' GROUP BY app_id
)
SELECT t.app_id, n.experiment, t.step,
       CASE WHEN t.ne = t.n THEN round((epoch_us(t.l) - epoch_us(t.f)) / 1000.0) / 1000.0 END
         AS elapsed_s,
       CAST(round(CAST(CAST(h.p / 1048576.0 AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS ram_mb
FROM timing t LEFT JOIN heap h USING (app_id, step) LEFT JOIN names n USING (app_id)
"""

EVENT_LOG_HISTORY_SQL = f"""
WITH sm AS ({STEP_METRICS_SQL}),
bounds AS (
  SELECT app_id, max(ts) AS timestamp,
         min(ts) FILTER (WHERE event = 'SparkListenerApplicationStart') AS s,
         max(ts) FILTER (WHERE event = 'SparkListenerApplicationEnd') AS e
  FROM listener_events GROUP BY app_id
),
names AS (
  SELECT app_id, arg_max(app_name, (ts, event_id)) AS experiment FROM listener_events
  WHERE event = 'SparkListenerApplicationStart' GROUP BY app_id
),
maps AS (
  SELECT app_id, max(ram_mb) AS peak_ram_mb,
         map_from_entries(list({{'key': step, 'value': {{'elapsed_s': elapsed_s, 'ram_mb': ram_mb}}}}))
           AS checkpoints
  FROM sm GROUP BY app_id
)
SELECT b.app_id, n.experiment, b.timestamp,
       CASE WHEN b.e IS NOT NULL AND b.s IS NOT NULL
            THEN round((epoch_us(b.e) - epoch_us(b.s)) / 1000.0) / 1000.0 END AS total_s,
       m.peak_ram_mb,
       CASE WHEN v.variant IS NULL THEN NULL ELSE
         {{'cache': v.cache, 'cache_prefilter': v.cache_prefilter, 'broadcast': v.broadcast,
          'repartition': v.repartition, 'coalesce': v."coalesce", 'aqe': v.aqe}} END AS opts,
       coalesce(m.checkpoints, MAP {{}}::MAP(VARCHAR, STRUCT(elapsed_s DOUBLE, ram_mb DOUBLE)))
         AS checkpoints
FROM bounds b LEFT JOIN names n USING (app_id) LEFT JOIN maps m USING (app_id)
LEFT JOIN variant_options v
  ON v.variant = regexp_extract(n.experiment, '^[^_]*_[^_]*_(.*)$', 1)
 AND len(string_split(n.experiment, '_')) >= 3
"""
