"""Row-level expressions of the sales job.

Every function returns a ``Column`` built from Spark's own functions so that the
work stays JVM-side and inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Columns of a raw transaction, in table order.
TRANSACTION_COLUMNS = (
    "user_id",
    "product_id",
    "quantity",
    "price",
    "discount",
    "category",
    "payment_method",
    "region",
    "tx_ts",
    "ingest_ts",
)

# Columns that are floating point and therefore may hold NaN.
NAN_COLUMNS = ("price", "discount")

# Price bucket bounds: below 50 is low, below 300 is mid, anything else high.
LOW_BELOW = 50.0
MID_BELOW = 300.0

# Discounted sales are those with a discount strictly above this value.
DISCOUNT_ABOVE = 0.1


def complete_row(columns: Iterable[str] = TRANSACTION_COLUMNS,
                 nan_columns: Iterable[str] = NAN_COLUMNS) -> Column:
    """True when no column is null and no floating column is NaN.

    Written as a plain conjunction (rather than ``na.drop``) so that the
    ``IsNotNull`` parts reach the Parquet scan as pushed filters.
    """
    cond = None
    for name in columns:
        part = F.col(name).isNotNull()
        cond = part if cond is None else cond & part
    for name in nan_columns:
        cond = cond & ~F.isnan(F.col(name))
    return cond


def net_revenue(price: str = "price", quantity: str = "quantity",
                discount: str = "discount") -> Column:
    """price x quantity x (1 - discount), left to right in doubles, rounded to cents.

    Spark's ``round`` on a double rounds half away from zero on the value's
    decimal text, so 1.005 becomes 1.01 and -1.005 becomes -1.01. Writing every
    value out as text is slow, and only matters close to half a cent: all other
    values of ordinary size have one nearest cent, which arithmetic finds as well.
    """
    gross = F.col(price) * F.col(quantity) * (F.lit(1.0) - F.col(discount))
    cents = gross * F.lit(100.0)
    clear = (F.abs(gross) < F.lit(1e9)) & (F.abs(cents - F.floor(cents) - F.lit(0.5)) > F.lit(1e-4))
    return F.when(clear, F.floor(cents + F.lit(0.5)) / F.lit(100.0)).otherwise(F.round(gross, 2))


def revenue_decimal(revenue: str = "revenue") -> Column:
    """A cent-rounded revenue as an exact decimal, so sums do not depend on order."""
    return F.col(revenue).cast("decimal(20,2)")


def exact_sum(col: str, places: int, precision: int, scale: int) -> Column:
    """Sum of a double column as exact decimals, whatever the order of summation.

    Values count as decimals of the given precision and scale. One with at most ``places``
    decimals and nine digits is added as a whole number of its last place, which is as
    exact and several times faster.
    """
    value, unit = F.col(col), F.lit(10.0**places)
    whole = F.floor(value * unit + F.lit(0.5))
    short = F.when((F.abs(value) < F.lit(1e9 / 10**places)) & (whole / unit == value), whole)
    total = f"decimal(37,{scale})"
    shorts = (F.sum(short).cast("decimal(20,0)") * F.lit(Decimal(1).scaleb(-places))).cast(total)
    others = F.sum(F.when(short.isNull(), value.cast(f"decimal({precision},{scale})"))).cast(total)
    return F.coalesce(shorts + others, shorts, others)


def revenue_total(revenue: str = "revenue") -> Column:
    """Exact sum of cent-rounded revenues."""
    return exact_sum(revenue, 2, 20, 2)


def exact_mean(col: str) -> Column:
    """Mean of a double column that does not depend on the order of summation.

    The values are summed as exact decimals (their shortest decimal text, 18
    places) and the sum is turned into a double once before dividing, so every
    partitioning, cache or join strategy gives the same bits.
    """
    return exact_sum(col, 6, 38, 18).cast("double") / F.count(F.col(col))


def price_bucket(price: str = "price", low_below: float = LOW_BELOW,
                 mid_below: float = MID_BELOW) -> Column:
    """'low' below ``low_below``, 'mid' below ``mid_below``, otherwise 'high'."""
    p = F.col(price)
    return F.when(p < low_below, F.lit("low")).when(p < mid_below, F.lit("mid")).otherwise(F.lit("high"))


def sale_date(ts: str = "tx_ts") -> Column:
    """Calendar date of a zone-less sale time."""
    return F.to_date(F.col(ts))


_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def ntz_as_instant(ts: str) -> Column:
    """A zone-less time read as UTC wall-clock time, as an instant (for watermarks).

    Watermarks and event-time windows need instants; reading the wall-clock
    time as UTC keeps hour boundaries where they are whatever the session zone.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), F.col(ts)))


def instant_as_ntz(ts: Column) -> Column:
    """Inverse of ``ntz_as_instant``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(_EPOCH))
