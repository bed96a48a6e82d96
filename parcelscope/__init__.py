"""Marketplace delivery, satisfaction and revenue-at-risk analytics on Apache Spark."""

__version__ = "0.2.0"
