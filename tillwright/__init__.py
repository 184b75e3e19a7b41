"""Retail analytics on Spark: data loading, reporting, product intelligence, forecasting and streaming."""

__version__ = "0.2.0"
