"""tillroll: retail sales analytics on Spark.

Operators take and return DataFrames.  They never collect row data to the
driver and never read global tables: every input is passed in, so the same
code runs on a laptop session and on a large cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
