"""Read-only reports on the feed archive. Each takes a SparkSession and the archive directory."""
