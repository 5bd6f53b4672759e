"""Scores of buyers by how recently, how often and for how much they bought."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.sales import revenue_decimal, sale_date
from tillroll.operators.features import featured
from tillroll.operators.ranking import counts_below


def buyer_measures(transactions: DataFrame) -> DataFrame:
    """Per buyer over complete rows: last_date, active_days and the exact revenue."""
    per_day = (featured(transactions).groupBy("user_id", sale_date().alias("_day"))
               .agg(F.sum(revenue_decimal()).alias("_revenue")))
    return per_day.groupBy("user_id").agg(
        F.max("_day").alias("last_date"), F.count(F.lit(1)).alias("active_days"),
        F.sum("_revenue").cast("double").alias("revenue"))


def buyer_scores(transactions: DataFrame, levels: int = 5) -> DataFrame:
    """Each measure rated from 1 to ``levels`` by the share of buyers with a strictly lower value."""
    buyers = buyer_measures(transactions).checkpoint(eager=True)
    n_buyers = buyers.count()

    def score(below: str) -> Column:
        return (F.lit(1) + F.floor(F.col(below) * levels / max(n_buyers, 1))).cast("int")

    out = buyers
    for measure in ("last_date", "active_days", "revenue"):
        out = out.join(counts_below(buyers, measure, f"_{measure}"), measure)
    return out.select("user_id", "last_date", "active_days", "revenue", score("_last_date").alias("recency_score"),
                      score("_active_days").alias("frequency_score"), score("_revenue").alias("revenue_score"))
