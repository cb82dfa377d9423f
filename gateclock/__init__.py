"""Airline punctuality analytics on Apache Spark: from source archives to marts, reports and models."""

__version__ = "0.1.0"
