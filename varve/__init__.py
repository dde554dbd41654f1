"""Varve: a medallion lakehouse on plain Spark.

Data flows from landing files through bronze logs and versioned silver to current-state gold.
"""

__version__ = "0.1.0"
