"""railwatch: transit departure analytics on Spark.

Flattens departure-board feed snapshots into departure tables, measures
headways (the time between consecutive departures of a route at a station)
with rolling statistics and z-score anomaly flags, and answers health,
summary, freshness and service-gap questions.  Every job is a function from
DataFrames to a DataFrame, so the same code runs in batch and inside
Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
