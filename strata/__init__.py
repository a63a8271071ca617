"""strata: a layered (raw, bronze, silver, gold) lakehouse toolkit for PySpark.

Everything is expressed with the DataFrame, SQL and Structured Streaming APIs
and runs on the caller's SparkSession. See README.md for the module map.
"""

__version__ = "0.1.0"
