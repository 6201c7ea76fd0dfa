"""busflow: a PySpark pipeline for real-time bus-arrival feeds.

It normalises captured JSON responses (arrival predictions, line statuses, stop
lists) into flat messages, lands and loads them incrementally, stages and
deduplicates the raw history, builds a fact table, two dimensions and four
reports, and checks the results with declarative data tests.  Every step is a
function from DataFrames to DataFrames, so batch jobs, Structured Streaming
jobs and tests share one implementation.
"""

__version__ = "0.1.0"
