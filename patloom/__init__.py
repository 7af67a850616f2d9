"""Patloom: clean, link and analyse patent extracts on Apache Spark."""

__version__ = "0.1.0"
