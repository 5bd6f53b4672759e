"""Parsing of run labels of the form ``<size>_<cluster>_<variant>``.

The variant keeps its own underscores, so the label is split into at most three
parts. Nothing is trimmed or case-folded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_parts(label: str = "experiment") -> Column:
    """Array of at most three parts: size, cluster and the rest."""
    return F.split(F.col(label), "_", 3)


def label_size(label: str = "experiment") -> Column:
    return F.get(label_parts(label), 0)


def label_cluster(label: str = "experiment") -> Column:
    return F.get(label_parts(label), 1)


def label_variant(label: str = "experiment") -> Column:
    """Everything after the second underscore, or null for shorter labels."""
    return F.get(label_parts(label), 2)


def has_three_parts(label: str = "experiment") -> Column:
    return F.size(label_parts(label)) == 3
