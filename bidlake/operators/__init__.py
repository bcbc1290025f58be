"""DataFrame-to-DataFrame operators: reports, joins, tags, quality checks and graphs."""
