"""DataFrame operators: deduplication, quality checks, reports, reshaping, joins."""
