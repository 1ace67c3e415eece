"""Read-only queries. Each takes a SparkSession and the directory of the input tables."""
