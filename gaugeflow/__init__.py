"""River-gauge and rainfall analytics on Apache Spark, from raw API responses to forecasts."""

__version__ = "0.2.0"
