"""Cleaning and feature steps of the sales job: complete rows, revenue, bucket, filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.sales import (
    DISCOUNT_ABOVE,
    LOW_BELOW,
    MID_BELOW,
    NAN_COLUMNS,
    complete_row,
    net_revenue,
    price_bucket,
)


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Keep rows with no null in any column and no NaN in a floating column.

    Every column counts, including ones no later step reads. Empty strings,
    zeros, negatives and repeated rows are kept.
    """
    nan_cols = [f.name for f in df.schema.fields
                if f.dataType.typeName() in ("double", "float") and f.name in NAN_COLUMNS]
    return df.where(complete_row(df.columns, nan_cols))


def with_revenue(df: DataFrame, name: str = "revenue") -> DataFrame:
    """Add net revenue, rounded to cents per row."""
    return df.withColumn(name, net_revenue())


def with_price_bucket(df: DataFrame, name: str = "price_bucket",
                      bounds: tuple[float, float] = (LOW_BELOW, MID_BELOW)) -> DataFrame:
    """Add the low / mid / high label of the unit price."""
    return df.withColumn(name, price_bucket("price", *bounds))


def featured(df: DataFrame) -> DataFrame:
    """Complete rows with revenue and price bucket: the featured transactions."""
    return with_price_bucket(with_revenue(drop_incomplete(df)))


def discount_filter(df: DataFrame, above: float = DISCOUNT_ABOVE) -> DataFrame:
    """Keep rows whose discount is strictly above ``above``."""
    return df.where(F.col("discount") > F.lit(above))


def discounted_sales(df: DataFrame) -> DataFrame:
    """Featured transactions that pass the discount filter."""
    return discount_filter(featured(df))
