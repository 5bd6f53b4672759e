"""Streaming jobs that keep a stored table current, one micro-batch at a time.

Each micro-batch writes a new version of its table under the batch id and
commits it (see ``VersionedTable``). A replayed batch rewrites the same
version from the same inputs, and the stream's checkpoint records which
batches are done, so a restart neither loses nor doubles rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.features import discount_filter, featured
from tillroll.operators.ranking import top_k_per_category
from tillroll.operators.runs import as_history
from tillroll.operators.steplog import records_from_steps
from tillroll.sources.schemas import RUN_HISTORY
from tillroll.sources.versioned import VersionedTable


def _start(df_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = df_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


# -- top-k per category ------------------------------------------------------

def start_top_k(feed: DataFrame, table_path: str, checkpoint: str, k: int = 3,
                available_now: bool = True) -> StreamingQuery:
    """Keep the top k discounted sales per category (ties kept) in a stored table.

    The top k of all rows equals the top k of (stored top k + new rows): a row
    that had k greater rows before keeps them. So each batch only ranks its own
    rows together with the stored leaders.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        table = VersionedTable(batch.sparkSession, table_path)
        fresh = discount_filter(featured(batch))
        stored = table.read(before=batch_id)
        merged = fresh if stored is None else stored.drop("rank_in_cat").unionByName(fresh)
        table.publish(top_k_per_category(merged, k), version=batch_id)

    return _start(feed.writeStream.foreachBatch(process), checkpoint, available_now)


# -- de-duplication with a bounded memory -----------------------------------

def sale_columns(df: DataFrame, arrival: str = "ingest_ts") -> list[str]:
    return [c for c in df.columns if c != arrival]


def start_dedup(feed: DataFrame, out_path: str, state_path: str, checkpoint: str,
                horizon_s: int = 6 * 3600, available_now: bool = True) -> StreamingQuery:
    """Drop re-deliveries of a sale seen at most ``horizon_s`` earlier; write kept rows.

    Rows are taken in arrival order. A row is kept when no kept row of the same
    sale arrived at most ``horizon_s`` before it (or at the same time). Kept
    arrivals are remembered per sale and forgotten once the horizon after them
    has passed. Within a batch the kept rows of a sale are found by rounds:
    the earliest remaining arrival is kept, and every row within the horizon
    after it is dropped; rounds repeat only for sales re-sent much later.
    A sale is identified by a struct of all its columns but the arrival time
    (nulls equal nulls, NaN equals NaN) together with a hash of it.
    """
    horizon = F.expr(f"INTERVAL {int(horizon_s)} SECONDS")

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        keys = sale_columns(batch)
        state = VersionedTable(spark, state_path)
        rows = batch.select(F.xxhash64(*keys).alias("_k"), F.struct(*keys).alias("_key"),
                            "ingest_ts")
        remembered = state.read(before=batch_id)
        if remembered is not None:
            rows = rows.join(remembered, on=["_k", "_key"], how="left")
        else:
            rows = rows.withColumn("_last", F.lit(None).cast("timestamp_ntz"))
        cand = rows.where(F.col("_last").isNull()
                          | (F.col("ingest_ts") > F.col("_last") + horizon)).drop("_last")
        kept_parts = []
        arrivals = Window.partitionBy("_k", "_key").orderBy(F.asc_nulls_last("ingest_ts"))
        while True:
            # the earliest arrival of each sale, and those too late for it to drop
            found = (cand.withColumns({"_a": F.first("ingest_ts").over(arrivals),
                                       "_n": F.row_number().over(arrivals)})
                     .where((F.col("_n") == 1) | (F.col("ingest_ts") > F.col("_a") + horizon))
                     .checkpoint(eager=True))
            kept_parts.append(found.where("_n = 1").select("_k", "_key", "_a"))
            cand = found.where("_n > 1").select("_k", "_key", "ingest_ts")
            if cand.isEmpty():
                break
        kept = kept_parts[0]
        for p in kept_parts[1:]:
            kept = kept.unionByName(p)
        (kept.select("_key.*", F.col("_a").alias("ingest_ts"))
         .write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}"))
        newest = batch.agg(F.max("ingest_ts")).first()[0]
        memory = kept.select("_k", "_key", F.col("_a").alias("_last"))
        if remembered is not None:
            memory = remembered.unionByName(memory)
        if newest is not None:
            memory = memory.where(F.col("_last") + horizon >= F.lit(newest))
        memory = memory.groupBy("_k", "_key").agg(F.max("_last").alias("_last"))
        state.publish(memory, version=batch_id)

    return _start(feed.writeStream.foreachBatch(process), checkpoint, available_now)


def read_dedup_output(spark, out_path: str) -> DataFrame:
    return spark.read.parquet(out_path).drop("batch")


# -- run history -------------------------------------------------------------

def start_run_upsert(records: DataFrame, table_path: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Keep the newest record per label as records stream in.

    The streaming aggregate keeps one record per label in Spark's state store;
    each batch's complete result is published as a table version.
    """
    cols = RUN_HISTORY.fieldNames()
    newest = (records.groupBy("experiment")
              .agg(F.max_by(F.struct(*cols), F.struct("timestamp", "run_id")).alias("_r")))

    def process(batch: DataFrame, batch_id: int) -> None:
        VersionedTable(batch.sparkSession, table_path).publish(batch.select("_r.*"),
                                                               version=batch_id)

    w = newest.writeStream.outputMode("complete").foreachBatch(process)
    return _start(w, checkpoint, available_now)


def start_run_records(lines: DataFrame, variants: DataFrame, table_path: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Keep run records current as step lines stream in, late and retried lines included.

    The streaming aggregate keeps, per (run, step), the line with the latest
    time (ties: larger line id); each batch rolls the current steps up into
    run records and publishes them.
    """
    pick = F.max_by(F.struct("elapsed_s", "ram_mb", "experiment", "ts", "line_id"),
                    F.struct("ts", "line_id"))
    steps = lines.groupBy("run_id", "step").agg(pick.alias("_l"))

    def process(batch: DataFrame, batch_id: int) -> None:
        current = batch.select("run_id", "step", "_l.*")
        recs = as_history(records_from_steps(current, variants))
        VersionedTable(batch.sparkSession, table_path).publish(recs, version=batch_id)

    w = steps.writeStream.outputMode("complete").foreachBatch(process)
    return _start(w, checkpoint, available_now)


def read_table_version(spark, table_path: str, schema: T.StructType | None = None) -> DataFrame:
    return VersionedTable(spark, table_path).read(schema)
