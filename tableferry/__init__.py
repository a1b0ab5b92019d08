"""Migrate databases table by table with Spark, and analyse migration progress."""

__version__ = "0.1.0"
