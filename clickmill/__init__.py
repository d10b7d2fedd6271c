"""Clickstream analytics on Apache Spark, from raw JSON files to access-controlled aggregates."""
