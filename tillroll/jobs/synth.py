"""Stand-in data queries: seeded generation and CSV export of generated datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import work_dir
from tillroll.sources.csv import folder_rows_and_bytes, write_csv
from tillroll.sources.generator import EXPORT_COLUMNS
from tillroll.sources.generator import generate_transactions as generate
from tillroll.sources.tables import read_table


def generate_transactions(spark: SparkSession, root: str, seed: int = 42, n_rows: int = 120_000) -> DataFrame:
    """A seeded stand-in for the transactions feed, of any size."""
    bands = read_table(spark, root, "price_bands")
    return generate(spark, bands, n_rows, seed)


def export_dataset(df: DataFrame, target: str) -> DataFrame:
    """Write a dataset as headered CSV, replacing ``target``; report rows and bytes read back."""
    write_csv(df.select(*EXPORT_COLUMNS), target, mode="overwrite")
    return folder_rows_and_bytes(df.sparkSession, target)


def csv_dataset_export(spark: SparkSession, root: str, seed: int = 42,
                       target: str | None = None, n_rows: int = 120_000) -> DataFrame:
    """A generated dataset of any size exported as CSV; rows and bytes."""
    bands = read_table(spark, root, "price_bands")
    data = generate(spark, bands, n_rows, seed)
    return export_dataset(data, target or f"{work_dir(spark, 'datasets')}/transactions")
