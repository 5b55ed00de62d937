"""quarry: transit operations and scholarly paper analytics on Apache Spark.

Every operator is a function from DataFrames to DataFrames built from Spark's
own relational operators; only the scans and sinks in ``quarry.sources`` touch
storage paths.
"""

__version__ = "0.1.0"
