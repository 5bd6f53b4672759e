"""Composed jobs: the tunable sales job, its variants, ingest, history maintenance and reports."""
