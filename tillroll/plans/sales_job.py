"""The tunable sales job.

clean -> revenue and price bucket -> [cache] -> discount filter ->
[repartition | coalesce] -> [cache] -> category lookup (broadcast or shuffle)
-> summary -> ordered single-file CSV, plus a top-3-per-category branch.

Options change how Spark executes the job, never the rows it returns. Each step
is forced with an action, timed, tagged as a job group (so engine listener
events can be attributed to steps) and recorded as a run record.
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Callable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.sales import DISCOUNT_ABOVE
from tillroll.operators.aggregate import summary_from_sums, summary_sums
from tillroll.operators.enrich import category_dimension, enrich
from tillroll.operators.features import discount_filter, drop_incomplete, featured, with_price_bucket, with_revenue
from tillroll.operators.ranking import top_k_per_category
from tillroll.sources.csv import read_csv, write_single_csv
from tillroll.sources.schemas import RUN_HISTORY, SALES_SUMMARY

# Steps of a run, in order; the two cache steps occur only when enabled.
STEPS = ("1_load", "2_features", "2_cache_prefilter", "3_filter", "3_cache",
         "4_join", "5_groupby", "6_window_rank", "7_write")

def summary_order() -> list:
    """Total revenue descending, then category, region and tier ascending, nulls first."""
    return [F.desc("total_revenue"), F.asc_nulls_first("category"),
            F.asc_nulls_first("region"), F.asc_nulls_first("tier")]


@dataclass(frozen=True)
class SalesOptions:
    """Execution options of one run. Counts of 0 or less mean off."""

    cache: bool = False
    cache_prefilter: bool = False
    broadcast: bool = False
    repartition: int = 0
    coalesce: int = 0
    aqe: bool = False

    @classmethod
    def from_row(cls, row) -> "SalesOptions":
        d = row.asDict() if hasattr(row, "asDict") else dict(row)
        return cls(**{k: d[k] for k in cls.__dataclass_fields__})


def session_for(spark: SparkSession, options: SalesOptions) -> SparkSession:
    """A sibling session whose SQL settings follow ``options``.

    It shares the SparkContext and cache with ``spark`` and starts from the
    caller's SQL settings, but has its own configuration, so the caller's settings stay as they were. Tables the run
    reads must be loaded through this session.
    """
    s = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            s.conf.set(key, value)
    flag = "true" if options.aqe else "false"
    s.conf.set("spark.sql.adaptive.enabled", flag)
    s.conf.set("spark.sql.adaptive.coalescePartitions.enabled", flag)
    return s


def apply_partitioning(df: DataFrame, repartition: int = 0, coalesce: int = 0) -> DataFrame:
    """Round-robin into ``repartition`` partitions, else merge into ``coalesce``.

    Repartition wins when both are set; values of 0 or less are off.
    """
    if repartition and repartition > 0:
        return df.repartition(repartition)
    if coalesce and coalesce > 0:
        return df.coalesce(coalesce)
    return df


def filtered_sales(transactions: DataFrame, options: SalesOptions = SalesOptions(),
                   above: float = DISCOUNT_ABOVE) -> DataFrame:
    """Featured transactions after the discount filter and the partitioning option.

    Revenue and price bucket are worked out in the new partitions, so they needn't be sent there.
    """
    kept = discount_filter(drop_incomplete(transactions), above)
    return with_price_bucket(with_revenue(apply_partitioning(kept, options.repartition, options.coalesce)))


def partition_count(df: DataFrame) -> int | None:
    """Partitions of ``df`` as planned; None where the RDD view is not available."""
    try:
        return df.rdd.getNumPartitions()
    except Exception:
        return None


def heap_used_mb(spark: SparkSession) -> float | None:
    """Heap in use by the session's JVM, in MiB; None where the JVM is not reachable."""
    try:
        rt = spark.sparkContext._jvm.java.lang.Runtime.getRuntime()
        return round((rt.totalMemory() - rt.freeMemory()) / 1048576.0, 1)
    except Exception:
        return None


@dataclass
class SalesResult:
    """What a run leaves behind once its caches are released."""

    label: str
    summary: DataFrame
    top_k: DataFrame
    stage_rows: dict[str, int]
    partitions: int
    checkpoints: dict[str, tuple[float, float | None]]
    total_s: float
    output_path: str | None = None
    record: dict = field(default_factory=dict)

    @property
    def peak_ram_mb(self) -> float | None:
        vals = [r for _, r in self.checkpoints.values() if r is not None]
        return max(vals) if vals else None


class SalesRun:
    """One run of the sales job; a context manager that releases every cache it made.

    ``load`` is called with the run's session and returns the transactions and
    the category table; loading through the run's session is what makes the
    adaptive-execution option apply. With ``history_dir`` the run's record is
    stored in that history location; with ``replace_label`` the history is then
    compacted so the record replaces earlier records of the same label. A label
    that depends on the input's size may be a function of the rows loaded.
    ``inspect`` is shown the executed summary and ranking while their caches exist.
    """

    def __init__(self, spark: SparkSession,
                 load: Callable[[SparkSession], tuple[DataFrame, DataFrame]],
                 options: SalesOptions = SalesOptions(), label: str | Callable[[int], str] = "run", k: int = 3,
                 output_dir: str | None = None, history_dir: str | None = None,
                 replace_label: bool = True, inspect: Callable[[DataFrame, DataFrame], None] | None = None):
        self.spark = session_for(spark, options)
        self.load = load
        self.options = options
        self.label = label
        self.k = k
        self.output_dir = output_dir
        self.history_dir = history_dir
        self.replace_label = replace_label
        self.inspect = inspect
        self._cached: list[DataFrame] = []
        self._metrics: dict[str, tuple[float, float | None]] = {}

    def __enter__(self) -> "SalesRun":
        return self

    def __exit__(self, *exc) -> None:
        self.release()

    def release(self) -> None:
        for df in self._cached:
            df.unpersist()
        self._cached.clear()

    def _step(self, name: str, action: Callable[[], object]):
        try:
            sc = self.spark.sparkContext
        except Exception:
            sc = None
        if sc is not None:
            sc.setJobGroup(name, name if callable(self.label) else f"{self.label} {name}")
        else:
            self.spark.addTag(name)
        t0 = time.perf_counter()
        try:
            out = action()
        finally:
            if sc is not None:
                sc.setLocalProperty("spark.jobGroup.id", None)
                sc.setLocalProperty("spark.job.description", None)
            else:
                self.spark.removeTag(name)
        self._metrics[name] = (round(time.perf_counter() - t0, 3), heap_used_mb(self.spark))
        return out

    def _cache(self, df: DataFrame) -> DataFrame:
        df = df.cache()
        self._cached.append(df)
        return df

    def run(self) -> SalesResult:
        t_start = time.perf_counter()
        o = self.options
        transactions, dim_raw = self.load(self.spark)
        rows: dict[str, int] = {}

        rows["1_load"] = self._step("1_load", transactions.count)
        if callable(self.label):
            self.label = self.label(rows["1_load"])
        feat = featured(transactions)
        rows["2_features"] = self._step("2_features", feat.count)
        if o.cache_prefilter:
            feat = self._cache(feat)
            self._step("2_cache_prefilter", feat.count)

        filtered = apply_partitioning(discount_filter(feat), o.repartition, o.coalesce)
        rows["3_filter"] = self._step("3_filter", filtered.count)
        partitions = partition_count(filtered)
        if o.cache:
            filtered = self._cache(filtered)
            self._step("3_cache", filtered.count)

        dim = category_dimension(dim_raw)
        enriched = enrich(filtered, dim, broadcast=o.broadcast)
        rows["4_join"] = self._step("4_join", enriched.count)

        # a category has one tier, so its sums can be looked up instead of all rows once more
        sums = enrich(summary_sums(filtered, ("category", "region")), dim, broadcast=o.broadcast, hot={})
        summed = summary_from_sums(sums).orderBy(*summary_order())
        summary = self._step("5_groupby", lambda: summed.checkpoint(eager=True))
        rows["5_groupby"] = summary.count()

        ranked = top_k_per_category(filtered, self.k)
        top = self._step("6_window_rank", lambda: ranked.checkpoint(eager=True))
        rows["6_window_rank"] = top.count()
        if self.inspect:
            self.inspect(summed, ranked)

        out_path = None
        if self.output_dir:
            out_path = f"{self.output_dir.rstrip('/')}/{self.label}/agg"
            self._step("7_write", lambda: write_single_csv(summary, out_path, summary_order()))

        self.release()
        total = round(time.perf_counter() - t_start, 3)
        result = SalesResult(self.label, summary, top, rows, partitions, dict(self._metrics),
                             total, out_path)
        result.record = run_record(self.label, total, result.peak_ram_mb, o, self._metrics)
        if self.history_dir:
            from tillroll.plans.history import HistoryLocation

            history = HistoryLocation(self.spark, self.history_dir)
            history.append(self.spark.createDataFrame([result.record], RUN_HISTORY))
            if self.replace_label:
                history.compact()
        return result


def run_record(label: str, total_s: float, peak_ram_mb: float | None, options: SalesOptions,
               metrics: dict[str, tuple[float, float | None]], run_id: int | None = None) -> dict:
    """One run-history record for a finished run."""
    return {
        "run_id": run_id if run_id is not None else time.time_ns() // 1000,
        "experiment": label,
        "timestamp": _dt.datetime.now().replace(tzinfo=None),
        "total_s": total_s,
        "peak_ram_mb": peak_ram_mb,
        "opts": asdict(options),
        "checkpoints": {k: {"elapsed_s": v[0], "ram_mb": v[1]} for k, v in metrics.items()},
    }


def read_summary_csv(spark: SparkSession, path: str) -> DataFrame:
    """The written summary read back with its declared schema, in file order."""
    return read_csv(spark, path, SALES_SUMMARY)


def size_label(rows: int) -> str:
    """Human size label of a row count, as used in run labels: 100k, 1M, 3M."""
    if rows >= 1_000_000 and rows % 1_000_000 == 0:
        return f"{rows // 1_000_000}M"
    if rows >= 1_000_000:
        return f"{rows / 1_000_000:.1f}M"
    if rows >= 1000:
        return f"{round(rows / 1000)}k"
    return str(rows)


__all__ = ["STEPS", "summary_order", "SalesOptions", "SalesRun", "SalesResult", "session_for",
           "apply_partitioning", "filtered_sales", "run_record", "read_summary_csv",
           "size_label"]
