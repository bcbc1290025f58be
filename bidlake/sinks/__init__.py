"""Report writers: partitioned JSON, JDBC tables, tab-separated and report text."""
