"""Runnable jobs: each takes a Spark session and an input folder of raw tables.

A job reads the raw tables under the folder (``<folder>/<table>.parquet``),
runs the loads it depends on and returns its result as a DataFrame.  Loaded
transit and paper tables are computed once per session and folder.
"""
