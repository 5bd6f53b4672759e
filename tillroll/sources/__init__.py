"""Schemas, table readers, CSV and JSON sources and sinks, and the transactions generator."""
