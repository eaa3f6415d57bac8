"""Taxi trip analytics on Spark: load, clean and profile trips, and model fares and durations."""

__version__ = "0.1.0"
