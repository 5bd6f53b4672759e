"""Sales queries over a folder of tables: one function per query, ``(spark, root)``.

Each returns a DataFrame. Queries that only transform data stay lazy; queries
that run the job (cache, write, record) execute it and return what it left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.jobs.sql_common import FEATURED_CTE, SUMMARY_SELECT, TOTAL
from tillroll.operators import aggregate as agg
from tillroll.operators import baskets, buyers, cleaning
from tillroll.operators import enrich as enrich_ops
from tillroll.operators import features as feat
from tillroll.operators import ranking
from tillroll.session import work_dir
from tillroll.sources.tables import read_table


def _tx(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "transactions")


def _dim(spark: SparkSession, root: str) -> DataFrame:
    return enrich_ops.category_dimension(read_table(spark, root, "category_meta"))


def _complete(spark: SparkSession, root: str) -> DataFrame:
    return feat.drop_incomplete(_tx(spark, root))


def _discounted(spark: SparkSession, root: str) -> DataFrame:
    return feat.discount_filter(feat.featured(_tx(spark, root)))


def _enriched(spark: SparkSession, root: str, broadcast: bool = True) -> DataFrame:
    fact, dim = _discounted(spark, root), _dim(spark, root)
    if broadcast:
        return enrich_ops.enrich_broadcast(fact, dim)
    return enrich_ops.enrich_shuffle(fact, dim)


# -- row-level steps -------------------------------------------------------

def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Transactions with no missing value in any column and no NaN price or discount."""
    return _complete(spark, root)


DROP_INCOMPLETE_SQL = f"WITH {FEATURED_CTE} SELECT * EXCLUDE (revenue, price_bucket) FROM featured"


def revenue(spark: SparkSession, root: str) -> DataFrame:
    """Complete transactions with net revenue rounded to cents."""
    return feat.with_revenue(_complete(spark, root))


REVENUE_SQL = f"WITH {FEATURED_CTE} SELECT * EXCLUDE (price_bucket) FROM featured"


def price_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Complete transactions labelled low / mid / high by unit price."""
    return feat.with_price_bucket(_complete(spark, root))


PRICE_BUCKET_SQL = f"WITH {FEATURED_CTE} SELECT * EXCLUDE (revenue) FROM featured"


def discount_filter(spark: SparkSession, root: str) -> DataFrame:
    """Complete transactions with a discount strictly above 0.1."""
    return feat.discount_filter(_complete(spark, root))


DISCOUNT_FILTER_SQL = (f"WITH {FEATURED_CTE} SELECT * EXCLUDE (revenue, price_bucket) "
                       "FROM discounted")


def featured_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Featured transactions (complete rows with revenue and price bucket), stored as a table."""
    path = f"{work_dir(spark, 'featured_transactions')}/featured"
    feat.featured(_tx(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


FEATURED_SQL = f"WITH {FEATURED_CTE} SELECT * FROM featured"


def enrich_shuffle(spark: SparkSession, root: str) -> DataFrame:
    """Discounted sales with vertical and tier, joined by a salted sort-merge join."""
    return _enriched(spark, root, broadcast=False)


def enrich_broadcast(spark: SparkSession, root: str) -> DataFrame:
    """Discounted sales with vertical and tier, the checked dimension broadcast."""
    return _enriched(spark, root, broadcast=True)


ENRICH_SQL = f"WITH {FEATURED_CTE} SELECT * FROM enriched"


def category_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The category lookup table, rejected if a category repeats."""
    return _dim(spark, root)


CATEGORY_DIMENSION_SQL = "SELECT category, vertical, tier FROM category_meta"


# -- summaries ---------------------------------------------------------------

def sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Discounted sales by category, region and tier: count, revenue, mean discount and quantity."""
    return agg.sales_summary(_enriched(spark, root))


SALES_SUMMARY_SQL = f"""
WITH {FEATURED_CTE}
SELECT category, region, tier, {SUMMARY_SELECT}
FROM enriched GROUP BY category, region, tier
"""


def summary_sorted(spark: SparkSession, root: str) -> DataFrame:
    """The sales summary with its position by revenue, keys breaking ties."""
    return ranking.sorted_summary(agg.sales_summary(_enriched(spark, root)))


SUMMARY_SORTED_SQL = f"""
WITH {FEATURED_CTE}, s AS (
  SELECT category, region, tier, {SUMMARY_SELECT}
  FROM enriched GROUP BY category, region, tier)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, category ASC NULLS FIRST,
       region ASC NULLS FIRST, tier ASC NULLS FIRST) AS INTEGER) AS position, *
FROM s
"""


def daily_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """The sales summary per sale date, for day-by-day reporting."""
    return agg.daily_sales_summary(_enriched(spark, root))


DAILY_SALES_SUMMARY_SQL = f"""
WITH {FEATURED_CTE}
SELECT CAST(tx_ts AS DATE) AS sale_date, category, region, tier, {SUMMARY_SELECT}
FROM enriched GROUP BY ALL
"""


def bucket_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of complete transactions in each price bucket, per category."""
    return agg.bucket_mix(feat.featured(_tx(spark, root)))


BUCKET_MIX_SQL = f"""
WITH {FEATURED_CTE}, c AS (SELECT category, price_bucket, count(*) AS rows FROM featured GROUP BY ALL)
SELECT category, price_bucket, rows, rows / sum(rows) OVER (PARTITION BY category) AS share FROM c
"""


def top_users_by_revenue(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k buyers with the most net revenue over complete transactions, ties kept."""
    return agg.top_users_by_revenue(feat.with_revenue(_complete(spark, root)), k)


TOP_USERS_BY_REVENUE_SQL = f"""
WITH {FEATURED_CTE}, u AS (
  SELECT user_id, {TOTAL} AS revenue, count(*) AS tx_count FROM featured GROUP BY user_id),
r AS (SELECT *, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS rank FROM u)
SELECT * FROM r WHERE rank <= 10
"""


def unmatched_categories(spark: SparkSession, root: str) -> DataFrame:
    """Category values with no lookup row, their volume and the key they probably meant."""
    return agg.unmatched_categories(feat.with_revenue(_complete(spark, root)),
                                    _dim(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """How late the feed delivers rows, per sale date."""
    return agg.late_arrival_report(_tx(spark, root))


LATE_ARRIVAL_REPORT_SQL = """
WITH l AS (SELECT CAST(tx_ts AS DATE) AS sale_date,
                  epoch_us(ingest_ts) - epoch_us(tx_ts) AS lag_us FROM transactions)
SELECT sale_date, count(*) AS rows, count(*) FILTER (WHERE lag_us > 3600000000) AS late_rows,
       count(*) FILTER (WHERE lag_us > 3600000000) / count(*) AS late_share,
       max(lag_us) / 1e6 AS max_lag_s
FROM l GROUP BY sale_date
"""


def dedup_transactions(spark: SparkSession, root: str) -> DataFrame:
    """One row per sale with its earliest arrival and the number of copies received."""
    return cleaning.dedup_transactions(_tx(spark, root))


def transaction_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows failing validation, each with the first rule it breaks, stored as a table."""
    path = f"{work_dir(spark, 'transaction_quarantine')}/quarantine"
    cleaning.quarantined(_tx(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


TRANSACTION_QUARANTINE_SQL = """
SELECT *, CASE
  WHEN user_id IS NULL THEN 'null:user_id' WHEN product_id IS NULL THEN 'null:product_id'
  WHEN quantity IS NULL THEN 'null:quantity' WHEN price IS NULL THEN 'null:price'
  WHEN discount IS NULL THEN 'null:discount' WHEN category IS NULL THEN 'null:category'
  WHEN payment_method IS NULL THEN 'null:payment_method' WHEN region IS NULL THEN 'null:region'
  WHEN tx_ts IS NULL THEN 'null:tx_ts' WHEN ingest_ts IS NULL THEN 'null:ingest_ts'
  WHEN isnan(price) THEN 'nan:price' WHEN isnan(discount) THEN 'nan:discount'
  WHEN price < 0 THEN 'negative_price' WHEN discount < 0 OR discount > 1 THEN 'discount_range'
END AS reason
FROM transactions WHERE reason IS NOT NULL
"""


# -- ranking -----------------------------------------------------------------

def rank_in_category(spark: SparkSession, root: str) -> DataFrame:
    """Discounted sales ranked by revenue within their category, ties sharing a rank."""
    return ranking.rank_in_category(_discounted(spark, root))


RANK_IN_CATEGORY_SQL = f"""
WITH {FEATURED_CTE}
SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS INTEGER) AS rank_in_cat
FROM discounted
"""


def top_k_per_category(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The top three discounted sales by revenue per category, ties at the cut kept."""
    return ranking.top_k_per_category(_discounted(spark, root), k)


TOP_K_PER_CATEGORY_SQL = f"""
WITH {FEATURED_CTE}, r AS (
  SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS INTEGER) AS rank_in_cat
  FROM discounted)
SELECT * FROM r WHERE rank_in_cat <= 3
"""


# -- estimates ---------------------------------------------------------------

def approx_distinct_users(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buyers per category and region."""
    return agg.approx_distinct_users(_complete(spark, root))


def approx_revenue_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, p90 and p99 revenue per category for discounted sales."""
    return agg.approx_revenue_quantiles(_discounted(spark, root))


def approx_top_products(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k most sold products with their row counts, in one aggregation pass."""
    return agg.top_products(_complete(spark, root), k)


def sampled_sales_summary(spark: SparkSession, root: str, fraction: float = 0.01,
                          seed: int = 42) -> DataFrame:
    """Sales summary estimated from a seeded sample of the raw rows.

    A row is drawn by its file and its place there, so the same seed gives the same
    rows however the files are split into tasks.
    """
    tx = _tx(spark, root)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), 11)
    sample = tx.where(draw < int(fraction * 2**53)).select(*tx.columns)
    fact = feat.discount_filter(feat.featured(sample))
    return agg.sampled_sales_summary(enrich_ops.enrich_broadcast(fact, _dim(spark, root)), fraction)



DEDUP_TRANSACTIONS_SQL = """
SELECT user_id, product_id, quantity, price, discount, category, payment_method, region, tx_ts,
       min(ingest_ts) AS ingest_ts, count(*) AS copies
FROM transactions
GROUP BY user_id, product_id, quantity, price, discount, category, payment_method, region, tx_ts
"""

UNMATCHED_CATEGORIES_SQL = f"""
WITH {FEATURED_CTE},
norm AS (
  SELECT category, lower(trim(regexp_replace(regexp_replace(category,
           '[\\x{{200B}}\\x{{200C}}\\x{{200D}}\\x{{2060}}\\x{{FEFF}}]', '', 'g'),
           '[\\s\\x{{00A0}}\\x{{000B}}]+', ' ', 'g'))) AS k
  FROM category_meta
),
hints AS (SELECT k, min(category) AS near_match FROM norm GROUP BY k),
missing AS (
  SELECT category, count(*) AS rows, {TOTAL} AS revenue FROM featured
  WHERE category NOT IN (SELECT category FROM category_meta WHERE category IS NOT NULL)
  GROUP BY category
)
SELECT m.category, m.rows, m.revenue, h.near_match
FROM missing m LEFT JOIN hints h ON h.k = lower(trim(regexp_replace(regexp_replace(m.category,
           '[\\x{{200B}}\\x{{200C}}\\x{{200D}}\\x{{2060}}\\x{{FEFF}}]', '', 'g'),
           '[\\s\\x{{00A0}}\\x{{000B}}]+', ' ', 'g')))
"""


# Key columns of the feed that jobs group or join on.
SKEW_COLUMNS = ("user_id", "product_id", "category", "payment_method", "region")


def skew_report(spark: SparkSession, root: str) -> DataFrame:
    """For each key column of the feed, the share of rows held by its largest key."""
    return agg.skew_report(_tx(spark, root), SKEW_COLUMNS)


SKEW_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column, count(*) AS keys, sum(n) AS rows,
       arg_max(key, (n, key)) AS top_key, max(n) AS top_rows, max(n) / sum(n) AS top_share
FROM (SELECT CAST({c} AS VARCHAR) AS key, count(*) AS n FROM transactions GROUP BY 1)"""
    for c in SKEW_COLUMNS)


def bought_together(spark: SparkSession, root: str, min_share: float = 0.001) -> DataFrame:
    """Pairs of products that at least a thousandth of all daily baskets hold together."""
    return baskets.bought_together(_tx(spark, root), min_share)


BOUGHT_TOGETHER_SQL = """
WITH items AS (
  SELECT DISTINCT user_id, CAST(tx_ts AS DATE) AS d, product_id FROM transactions
  WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0
),
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT user_id, d FROM items)),
singles AS (SELECT product_id, count(*) AS n FROM items GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
  FROM items a JOIN items b ON a.user_id = b.user_id AND a.d = b.d AND a.product_id < b.product_id
  GROUP BY ALL
)
SELECT p.*, a.n AS baskets_a, b.n AS baskets_b,
       CAST(p.baskets AS DOUBLE) * t.n / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs p JOIN singles a ON a.product_id = p.product_a JOIN singles b ON b.product_id = p.product_b, total t
WHERE p.baskets * 1000 >= t.n
"""


def buyer_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every buyer rated from 1 to 5 for recency, frequency and revenue."""
    return buyers.buyer_scores(_tx(spark, root))


BUYER_SCORES_SQL = f"""
WITH {FEATURED_CTE},
b AS (
  SELECT user_id, max(CAST(tx_ts AS DATE)) AS last_date, count(DISTINCT CAST(tx_ts AS DATE)) AS active_days,
         sum(CAST(revenue AS DECIMAL(20,2))) AS r
  FROM featured GROUP BY user_id
)
SELECT user_id, last_date, active_days, CAST(r AS DOUBLE) AS revenue,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_date) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY active_days) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY r) - 1) // count(*) OVER () AS INTEGER) AS revenue_score
FROM b
"""
