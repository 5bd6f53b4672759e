"""Daily sales kept right as late rows arrive, one arrival day at a time.

The feed delivers a few rows days after their sale. Each arrival day is loaded as
one batch: its discounted sales are added to the stored daily sales, and every
(sale date, category) that it touches is logged with what was added and what is
known since. A log row whose arrival day is after its sale date corrects a day that was
reported before.

A batch counts once. Its log is written first, into a folder of its own, and the
new daily sales are then published together with the batch's date in one commit.
A run that stops in between leaves no trace that readers see, and the next run does the
batch again from the same stored state. Dates that are committed are skipped.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.sales import revenue_decimal, sale_date
from tillroll.operators.features import discount_filter, featured
from tillroll.sources.versioned import VersionedTable

KEYS = ["sale_date", "category"]
DAILY_SALES = "sale_date date, category string, count bigint, revenue decimal(38,2)"
CHANGES = ("sale_date date, category string, arrival_date date, added_count bigint, added_revenue decimal(38,2), "
           "known_count bigint, known_revenue decimal(38,2)")


def arrived_on(transactions: DataFrame, day: datetime.date) -> DataFrame:
    """Rows that arrived on one calendar date; the bounds are plain comparisons, so the scan can skip other days."""
    start, end = (F.lit(d.isoformat()).cast("timestamp_ntz") for d in (day, day + datetime.timedelta(days=1)))
    return transactions.where((F.col("ingest_ts") >= start) & (F.col("ingest_ts") < end))


class DailySales:
    """Stored sales per sale date and category, and the log of how each arrival day changed them.

    One writer at a time is assumed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.table = VersionedTable(spark, f"{self.path}/daily")

    def loaded_days(self) -> set[datetime.date]:
        """Arrival dates that are part of the stored sales."""
        notes = self.table.notes().where(F.col("note").isNotNull()).select("note").distinct().collect()
        return {datetime.date.fromisoformat(r.note) for r in notes}

    def sales(self) -> DataFrame:
        stored = self.table.read()
        return self.spark.createDataFrame([], DAILY_SALES) if stored is None else stored

    def changes_path(self, day: datetime.date) -> str:
        return f"{self.path}/changes/{day.isoformat()}"

    def changes(self) -> DataFrame:
        """The log of all loaded days; what an unfinished run wrote is not read."""
        days = sorted(self.loaded_days())
        if not days:
            return self.spark.createDataFrame([], CHANGES)
        return self.spark.read.schema(CHANGES).parquet(*map(self.changes_path, days))

    def load(self, transactions: DataFrame, day: datetime.date) -> bool:
        """Load one arrival day; False if it was loaded before, and then nothing changes."""
        if day in self.loaded_days():
            return False
        self._load(transactions, day)
        return True

    def _load(self, transactions: DataFrame, day: datetime.date) -> None:
        fact = discount_filter(featured(arrived_on(transactions, day)))
        added = fact.groupBy(sale_date().alias("sale_date"), "category").agg(
            F.count(F.lit(1)).alias("added_count"), F.sum(revenue_decimal()).alias("added_revenue"))
        known = added.join(self.sales(), KEYS, "left").select(
            *KEYS, F.lit(day.isoformat()).cast("date").alias("arrival_date"), "added_count", "added_revenue",
            (F.col("added_count") + F.coalesce("count", F.lit(0))).alias("known_count"),
            (F.col("added_revenue") + F.coalesce("revenue", F.lit(0))).alias("known_revenue"))
        path = self.changes_path(day)
        known.select(*[F.col(f.name).cast(f.dataType) for f in self.spark.createDataFrame([], CHANGES).schema]).write.mode(
            "overwrite").parquet(path)
        changed = self.spark.read.schema(CHANGES).parquet(path)
        kept = self.sales().join(changed.select(*KEYS), KEYS, "left_anti")
        self.table.publish(kept.unionByName(changed.select(
            *KEYS, F.col("known_count").alias("count"), F.col("known_revenue").alias("revenue"))), notes=[day.isoformat()])
        self.table.remove_old()

    def load_new(self, transactions: DataFrame) -> list[datetime.date]:
        """Load every arrival day of the feed that isn't loaded yet, oldest first."""
        days = transactions.select(F.to_date("ingest_ts").alias("d")).where("d is not null").distinct().collect()
        new = sorted({r.d for r in days} - self.loaded_days())
        for day in new:
            self._load(transactions, day)
        return new


def late_corrections(changes: DataFrame) -> DataFrame:
    """The log for reading: revenue as doubles, and whether a change corrects an earlier day."""
    return changes.select(
        *KEYS, "arrival_date", "added_count", F.col("added_revenue").cast("double").alias("added_revenue"),
        "known_count", F.col("known_revenue").cast("double").alias("known_revenue"),
        (F.col("arrival_date") > F.col("sale_date")).alias("is_correction"))
