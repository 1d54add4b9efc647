"""Candor: detect fake customer reviews with Apache Spark."""

__version__ = "0.1.0"
