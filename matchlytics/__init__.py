"""Analytics for the telemetry of two-player games, built on Spark DataFrames."""

__version__ = "0.1.0"
