"""Spark pipelines for analysing how a retail chain's sales relate to the weather."""

__version__ = "0.1.0"
