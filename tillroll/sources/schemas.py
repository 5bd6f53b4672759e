"""Declared schemas of the tables the jobs read and write.

Reading with a declared schema skips inference passes and keeps types stable
across files; the run-history schema must be explicit because a JSON reader
would otherwise infer the step map as a struct with one field per step.
"""

from __future__ import annotations

from pyspark.sql import types as T

TRANSACTIONS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("discount", T.DoubleType()),
    T.StructField("category", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("tx_ts", T.TimestampNTZType()),
    T.StructField("ingest_ts", T.TimestampNTZType()),
])

CATEGORY_META = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("vertical", T.StringType()),
    T.StructField("tier", T.StringType()),
])

PRICE_BANDS = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("price_low", T.DoubleType()),
    T.StructField("price_high", T.DoubleType()),
])

OPTIONS = T.StructType([
    T.StructField("cache", T.BooleanType()),
    T.StructField("cache_prefilter", T.BooleanType()),
    T.StructField("broadcast", T.BooleanType()),
    T.StructField("repartition", T.IntegerType()),
    T.StructField("coalesce", T.IntegerType()),
    T.StructField("aqe", T.BooleanType()),
])

VARIANT_OPTIONS = T.StructType([T.StructField("variant", T.StringType())] + list(OPTIONS.fields))

STEP_MEASURE = T.StructType([
    T.StructField("elapsed_s", T.DoubleType()),
    T.StructField("ram_mb", T.DoubleType()),
])

CHECKPOINTS = T.MapType(T.StringType(), STEP_MEASURE)

RUN_RECORD_FIELDS = [
    T.StructField("experiment", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("total_s", T.DoubleType()),
    T.StructField("peak_ram_mb", T.DoubleType()),
    T.StructField("opts", OPTIONS),
    T.StructField("checkpoints", CHECKPOINTS),
]

RUN_HISTORY = T.StructType([T.StructField("run_id", T.LongType())] + RUN_RECORD_FIELDS)

STEP_LOG = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("experiment", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("step", T.StringType()),
    T.StructField("elapsed_s", T.DoubleType()),
    T.StructField("ram_mb", T.DoubleType()),
])

LISTENER_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("app_id", T.StringType()),
    T.StructField("app_name", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("job_id", T.IntegerType()),
    T.StructField("job_group", T.StringType()),
    T.StructField("stage_ids", T.ArrayType(T.IntegerType())),
    T.StructField("stage_id", T.IntegerType()),
    T.StructField("peak_heap_bytes", T.LongType()),
    T.StructField("job_result", T.StringType()),
])

SALES_SUMMARY = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("tier", T.StringType()),
    T.StructField("tx_count", T.LongType()),
    T.StructField("total_revenue", T.DoubleType()),
    T.StructField("avg_discount", T.DoubleType()),
    T.StructField("avg_quantity", T.DoubleType()),
])

# Declared schema of each stored table, by table name.
TABLES = {
    "transactions": TRANSACTIONS,
    "category_meta": CATEGORY_META,
    "price_bands": PRICE_BANDS,
    "variant_options": VARIANT_OPTIONS,
    "run_history": RUN_HISTORY,
    "step_log": STEP_LOG,
    "listener_events": LISTENER_EVENTS,
}
