"""Named queries. Each takes a SparkSession and the directory containing the game tables."""
