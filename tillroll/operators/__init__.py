"""DataFrame -> DataFrame operators: cleaning, enrichment, aggregation, ranking and run analytics."""
