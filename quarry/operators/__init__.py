"""DataFrame-to-DataFrame operators and ``pyspark.ml`` stages.

Operators take column names as arguments and return lazy DataFrames; only
fitted models and small aggregates ever reach the driver.
"""
