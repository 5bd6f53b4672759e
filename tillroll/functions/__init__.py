"""Column expressions shared by the operators; all are built-in Spark functions."""

from tillroll.functions.sales import (
    complete_row,
    exact_mean,
    net_revenue,
    price_bucket,
    revenue_decimal,
    sale_date,
)
from tillroll.functions.labels import label_parts, label_size, label_cluster, label_variant
from tillroll.functions.text import normalised_key

__all__ = [
    "complete_row",
    "exact_mean",
    "net_revenue",
    "price_bucket",
    "revenue_decimal",
    "sale_date",
    "label_parts",
    "label_size",
    "label_cluster",
    "label_variant",
    "normalised_key",
]
