r"""Headered CSV sources and sinks.

Options are fixed on both sides so that a round trip is exact: RFC 4180 quote
doubling, microsecond timestamps, NaN spelled ``NaN``, null spelled ``\N`` and
an empty string written as ``""``. (A text value that is exactly ``\N`` reads
back as null, the usual convention of that spelling.)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "nanValue": "NaN",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write headered CSV files in parallel, one per partition, replacing ``path``."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def write_single_csv(df: DataFrame, path: str, order: list[Column] | None = None) -> None:
    """Write exactly one headered CSV data file, in ``order``, replacing ``path``.

    Meant for small results such as a summary: all rows pass through one task.
    """
    one = df.coalesce(1)
    if order:
        one = one.sortWithinPartitions(*order)
    write_csv(one, path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             infer: bool = False, multiline: bool = False) -> DataFrame:
    """Read headered CSV with the caller's schema; types are inferred only on request."""
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", str(multiline).lower())
    if schema is not None and not infer:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    else:
        raise ValueError("pass a schema, or infer=True to infer column types")
    return reader.csv(path)


def folder_rows_and_bytes(spark: SparkSession, path: str) -> DataFrame:
    """One row: CSV records read back from ``path`` and the total size of its data files.

    Sizes come from file listings (the binary-file source without its content
    column), so no file is read twice.
    """
    from pyspark.sql import functions as F

    rows = spark.read.options(**CSV_OPTIONS).csv(path).agg(F.count(F.lit(1)).alias("rows"))
    sizes = (spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(path)
             .agg(F.coalesce(F.sum("length"), F.lit(0)).alias("bytes")))
    bytes_ = sizes.scalar()
    return rows.select(F.col("rows").cast("long"), bytes_.cast("long").alias("bytes"),
                       (bytes_ / F.lit(1048576.0)).alias("size_mib"))
