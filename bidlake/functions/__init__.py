"""Column expressions shared by the jobs: number parsing, metrics, tags and keys."""
