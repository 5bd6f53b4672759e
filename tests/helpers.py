"""Comparison of Spark results with the results of SQL run on DuckDB, as multisets of rows."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd
from pyspark.sql import Row


def norm(v):
    if isinstance(v, Row):
        v = v.asDict(recursive=True)
    if isinstance(v, np.ndarray):
        v = list(v)
    if isinstance(v, dict):
        if set(v) == {"key", "value"}:
            return (norm(v["key"]), norm(v["value"]))
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        items = [norm(x) for x in v]
        if items and all(isinstance(i, tuple) and len(i) == 2 and isinstance(i[0], str) for i in items):
            return tuple(sorted(items, key=repr))
        return tuple(items)
    if v is None:
        return None
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return "NaN"
        v = float(v)
        return int(v) if v.is_integer() and abs(v) < 2**53 else v
    if isinstance(v, (datetime.date, pd.Timestamp)):
        return pd.Timestamp(v).isoformat()
    if pd.isna(v) is True:
        return None
    if isinstance(v, (np.integer,)):
        return int(v)
    return v


def _coarse(v):
    if isinstance(v, float):
        return f"{v:.3g}"
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(a, b, rel: float = 1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    rows = [tuple(norm(x) for x in r) for r in pdf.itertuples(index=False)]
    return sorted(rows, key=lambda r: repr(_coarse(r)))


def assert_same_rows(spark_df, duck_pdf, check_columns: bool = True) -> None:
    """Equal as multisets of rows; floating values equal within a relative 1e-9."""
    got = spark_df.toPandas()
    if check_columns:
        assert list(got.columns) == list(duck_pdf.columns)
    a, b = rows_of(got), rows_of(duck_pdf)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} expected"
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:2]}"
