"""Spark ML pipelines over the feed."""
