"""Retail order analytics on Spark: from CSV exports to a tested customer mart."""

__version__ = "0.1.0"
