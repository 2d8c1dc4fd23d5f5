"""Retail demand forecasting on Spark: from raw daily sales to served monthly forecasts."""

__version__ = "0.1.0"
