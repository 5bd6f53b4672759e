"""One function per named query, each taking ``(spark, root)`` with ``root`` a folder of tables."""
