"""obslake: a Spark-native lake for JSON weather-API observations.

Fetched API responses are wrapped in an ingestion envelope, landed as JSON under
``year=/month=/day=`` directories, flattened into six typed observation columns,
written as partitioned Parquet and queried in place. Every step is a DataFrame
transformation, so the same code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
