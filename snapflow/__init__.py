"""Split very large JSON snapshot files into small, key-partitioned files with Spark, and notify their consumers."""

__version__ = "0.1.0"
