"""A table folder that is replaced atomically by publishing numbered versions.

Each write goes to a fresh ``v=<n>`` sub-folder; only after the data is fully
written is ``n`` appended to the folder's commit log. Readers take the highest
committed version, so they see either the whole old table or the whole new one,
and a writer that stops half-way leaves only an unpublished folder behind.
Only Spark's own readers and writers are used, so the folder may live on any
Hadoop-compatible store.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType([T.StructField("version", T.LongType()),
                            T.StructField("note", T.StringType())])


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, fmt: str = "parquet"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.fmt = fmt
        self._latest: int | None = None
        self._known = False
        self._written: list[int] = []

    @property
    def log_path(self) -> str:
        return f"{self.path}/_commits"

    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return self.spark.createDataFrame([], _LOG_SCHEMA)
            raise

    def current_version(self, before: int | None = None) -> int | None:
        """Highest committed version, or the highest below ``before``.

        The latest version is remembered after this object has read or written
        it, so one writer does not re-read the commit log for every step.
        """
        if before is None and self._known:
            return self._latest
        commits = self.commits()
        if before is not None:
            commits = commits.where(F.col("version") < before)
        found = commits.agg(F.max("version")).first()[0]
        if before is None:
            self._latest, self._known = found, True
        return found

    def notes(self) -> DataFrame:
        """Notes recorded with each committed version (for example merged batch ids)."""
        return self.commits()

    def version_path(self, version: int) -> str:
        return f"{self.path}/v={version}"

    def read(self, schema: T.StructType | None = None, before: int | None = None) -> DataFrame | None:
        """The latest committed version (or the latest below ``before``)."""
        v = self.current_version(before)
        if v is None:
            if schema is None:
                return None
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.format(self.fmt).load(self.version_path(v))

    def publish(self, df: DataFrame, notes: list[str] | None = None,
                partition_by: list[str] | None = None, version: int | None = None) -> int:
        """Write ``df`` as a version and commit it; returns the version number.

        Without ``version`` the next number is taken. A given version that is
        committed already (a replayed micro-batch) is left as it is.
        """
        if version is None:
            current = self.current_version()
            version = 0 if current is None else current + 1
        elif not self.commits().where(F.col("version") == version).isEmpty():
            return version
        writer = df.write.mode("overwrite").format(self.fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(self.version_path(version))
        self.commit(version, notes)
        self._written.append(version)
        return version

    def remove_old(self, keep: int = 2) -> None:
        """Delete all but the last ``keep`` versions that this object has published.

        The one before the latest stays for readers that are still at it. Versions of
        other runs are not touched, and the commit log keeps every note.
        """
        java = self.spark.sparkContext._jvm
        conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        while len(self._written) > keep:
            path = java.org.apache.hadoop.fs.Path(self.version_path(self._written.pop(0)))
            path.getFileSystem(conf).delete(path, True)

    def next_version(self) -> int:
        current = self.current_version()
        return 0 if current is None else current + 1

    def commit(self, version: int, notes: list[str] | None = None) -> None:
        """Publish a version whose data is already complete in ``version_path(version)``."""
        entries = [(version, n) for n in (notes or [None])]
        self.spark.createDataFrame(entries, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.log_path)
        if self._known and (self._latest is None or version > self._latest):
            self._latest = version
