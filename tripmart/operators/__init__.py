"""DataFrame operators: staging, filters, joins, aggregates, deduplication, checks and
incremental merges."""
