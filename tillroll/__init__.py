"""tillroll: e-commerce sales analytics and benchmark-run analytics on Spark.

The package is a set of DataFrame -> DataFrame operators plus the jobs that
compose them:

* ``functions``  column expressions (net revenue, price bucket, validation rules,
  run-label parsing) that stay inside Spark's code generation;
* ``sources``    declared schemas, table readers, CSV/JSON sources and sinks and
  the seeded transactions generator;
* ``operators``  cleaning, enrichment, aggregation, ranking, approximate
  statistics and run-history analytics;
* ``plans``      the tunable sales job, its named variants, batch ingest, history
  merging and the comparison report;
* ``streaming``  Structured Streaming versions of ingest, de-duplication, hourly
  summaries, top-k, purchase sessions and run-history maintenance;
* ``jobs``       one function per named query, taking ``(spark, root)`` where
  ``root`` is a folder of Parquet tables.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
