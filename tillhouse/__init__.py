"""A retail sales warehouse on Apache Spark: ingestion, data marts, maintenance and reports."""

__version__ = "0.1.0"
