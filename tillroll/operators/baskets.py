"""Products that are bought together.

A basket is what one buyer bought on one day. Counting pairs of products inside
baskets grows with the square of a basket, so two things keep it in bounds
without leaving anything out: a pair can't be in more baskets than each of its
products, so rare products go before any pair is made; and a large basket is cut
into blocks of products, every two of which are paired in a task of their own.
"""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.sales import sale_date

BASKET = ("user_id", "sale_date")


def basket_items(transactions: DataFrame) -> DataFrame:
    """Distinct (user_id, sale_date, product_id) of all rows that bought something."""
    bought = F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & (F.col("quantity") > 0)
    return transactions.where(bought).select("user_id", sale_date().alias("sale_date"), "product_id").distinct()


def pairs_in_baskets(items: DataFrame, block_products: int = 500) -> DataFrame:
    """(product_a, product_b) for every basket that holds both; product_a is the smaller id.

    A basket's products are dealt into blocks of about ``block_products`` by a hash, and each
    product is sent to every pair of blocks that its own is part of.
    """
    sizes = items.groupBy(*BASKET).agg(F.count(F.lit(1)).alias("_size")).where("_size > 1")
    blocks = F.ceil(F.col("_size") / block_products).cast("int")
    dealt = (items.join(sizes, list(BASKET))
             .withColumn("_own", F.pmod(F.xxhash64("product_id"), blocks).cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1))))
    low, high = F.least("_own", "_other"), F.greatest("_own", "_other")

    def products_of(block: str) -> Column:
        return F.collect_list(F.when(F.col("_own") == F.col(block), F.col("product_id")))

    met = (dealt.select(*BASKET, "product_id", "_own", low.alias("_low"), high.alias("_high"))
           .groupBy(*BASKET, "_low", "_high")
           .agg(products_of("_low").alias("_a"), products_of("_high").alias("_b")))
    one = met.select("_low", "_high", "_b", F.explode("_a").alias("_x")).select(
        "_x", (F.col("_low") == F.col("_high")).alias("_same"), F.explode("_b").alias("_y"))
    return (one.where(F.when(F.col("_same"), F.col("_x") < F.col("_y")).otherwise(F.lit(True)))
            .select(F.least("_x", "_y").alias("product_a"), F.greatest("_x", "_y").alias("product_b")))


def bought_together(transactions: DataFrame, min_share: float = 0.001, block_products: int = 500) -> DataFrame:
    """Pairs found in at least ``min_share`` of all baskets, with counts and lift.

    Lift compares the pair's baskets with what two unrelated products of their
    frequency would share: above 1 they attract each other.
    """
    items = basket_items(transactions).checkpoint(eager=True)
    n_baskets = items.select(*BASKET).distinct().count()
    least = int((Decimal(str(min_share)) * n_baskets).to_integral_value(ROUND_CEILING))
    singles = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= least)
    kept = items.join(singles.select("product_id"), "product_id").select(*items.columns)
    pairs = (pairs_in_baskets(kept, block_products).groupBy("product_a", "product_b")
             .agg(F.count(F.lit(1)).alias("baskets")).where(F.col("baskets") >= least))
    lift = F.col("baskets").cast("double") * n_baskets / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return (pairs.join(singles.toDF("product_a", "baskets_a"), "product_a")
            .join(singles.toDF("product_b", "baskets_b"), "product_b")
            .select("product_a", "product_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift")))
