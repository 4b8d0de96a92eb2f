"""ledgerkit: customer, purchase and clustering analytics on Apache Spark.

Every operator takes and returns DataFrames and is built from Spark's own
DataFrame expressions, so Catalyst prunes columns, pushes filters into the
Parquet scan and plans partial (map-side) aggregation before each shuffle.
"""

__version__ = "0.1.0"
