"""Hourly demand forecasting per zone on Spark, with drift monitoring and automatic retraining."""

__version__ = "0.1.0"
