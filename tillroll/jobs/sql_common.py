"""Shared pieces of the SQL that states what the sales queries return.

The SQL runs on DuckDB over views named after the tables. Revenue is rounded on
the decimal text of the double product, half away from zero, which is how
Spark's ``round`` treats a double; totals are exact decimal sums.
"""

COMPLETE_WHERE = """
    user_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
    AND price IS NOT NULL AND discount IS NOT NULL AND category IS NOT NULL
    AND payment_method IS NOT NULL AND region IS NOT NULL
    AND tx_ts IS NOT NULL AND ingest_ts IS NOT NULL
    AND NOT isnan(price) AND NOT isnan(discount)
"""

REVENUE = ("CAST(round(CAST(CAST(price * quantity * (1 - discount) AS VARCHAR) "
           "AS DECIMAL(38,18)), 2) AS DOUBLE)")

BUCKET = "CASE WHEN price < 50 THEN 'low' WHEN price < 300 THEN 'mid' ELSE 'high' END"

FEATURED_CTE = f"""
complete AS (SELECT * FROM transactions WHERE {COMPLETE_WHERE}),
featured AS (SELECT *, {REVENUE} AS revenue, {BUCKET} AS price_bucket FROM complete),
discounted AS (SELECT * FROM featured WHERE discount > 0.1),
enriched AS (
    SELECT d.*, m.vertical, m.tier
    FROM discounted d LEFT JOIN category_meta m ON d.category = m.category
)
"""

TOTAL = "CAST(sum(CAST(revenue AS DECIMAL(20,2))) AS DOUBLE)"

SUMMARY_SELECT = f"""
    count(*) AS tx_count, {TOTAL} AS total_revenue,
    avg(discount) AS avg_discount, avg(quantity) AS avg_quantity
"""
