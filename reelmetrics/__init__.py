"""Batch and streaming analytics for a video-subscription service, built on Spark.

Metrics (active viewers, watch time, most-watched titles and genres, trending titles,
churn, revenue), table integrity checks, table maintenance, JDBC and Parquet connectors,
a nightly ETL job, streaming versions of the viewing metrics and a consistent dataset
generator.  Every operator is a function from DataFrames to a DataFrame; nothing is
computed until a caller runs an action.
"""

__all__ = ["schema"]
