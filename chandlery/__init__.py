"""Retail analytics on Spark: from raw files to reports, forecasts and recommendations."""

__version__ = "0.1.0"
