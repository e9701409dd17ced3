"""Column-level functions: JSON values, ISO-8601 time text and tagged result values."""
