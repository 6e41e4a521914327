"""Sentiment analytics for discussion forums on Apache Spark."""

__version__ = "0.1.0"
