"""Validation, quarantine and de-duplication of the raw transactions feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.sales import TRANSACTION_COLUMNS, sale_date

# Columns whose nulls are reported, in table order.
NULL_CHECKED = TRANSACTION_COLUMNS


def rejection_reason(columns: tuple[str, ...] = NULL_CHECKED) -> Column:
    """The first validation rule a transaction breaks, or null when it is valid.

    Rules, in order: a null column ('null:<column>', first in table order), NaN
    price, NaN discount, negative price, discount outside 0..1.
    """
    expr = None
    for c in columns:
        expr = (F.when(F.col(c).isNull(), F.lit(f"null:{c}")) if expr is None
                else expr.when(F.col(c).isNull(), F.lit(f"null:{c}")))
    return (expr
            .when(F.isnan("price"), F.lit("nan:price"))
            .when(F.isnan("discount"), F.lit("nan:discount"))
            .when(F.col("price") < 0, F.lit("negative_price"))
            .when((F.col("discount") < 0) | (F.col("discount") > 1), F.lit("discount_range")))


def with_reason(df: DataFrame, name: str = "reason") -> DataFrame:
    return df.withColumn(name, rejection_reason())


def quarantined(df: DataFrame) -> DataFrame:
    """Rows that fail validation, with the first rule each breaks."""
    return with_reason(df).where(F.col("reason").isNotNull())


def valid_with_date(df: DataFrame) -> DataFrame:
    """Rows that pass validation, with the calendar date of the sale."""
    return (with_reason(df).where(F.col("reason").isNull()).drop("reason")
            .withColumn("sale_date", sale_date()))


def dedup_transactions(df: DataFrame, arrival: str = "ingest_ts") -> DataFrame:
    """One row per sale: all columns but the arrival time equal.

    Keeps the earliest arrival and the number of rows it stands for. Grouping
    treats nulls as equal and NaN as equal to NaN; the aggregation is partial,
    so a row copied many times is collapsed inside each task first.
    """
    keys = [c for c in df.columns if c != arrival]
    out = df.groupBy(*keys).agg(F.min(arrival).alias(arrival), F.count(F.lit(1)).alias("copies"))
    return out.select(*df.columns, "copies")
