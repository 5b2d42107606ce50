"""Sessionize keyed events with PySpark and maintain a table of the latest session per key."""

__version__ = "0.1.0"
