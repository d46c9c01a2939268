"""Predictive maintenance on Spark: from raw sensor readings to failure risk, work lists and costs."""

__version__ = "0.1.0"
