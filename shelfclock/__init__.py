"""Spark analytics for on-time delivery and inventory at a rapid grocery delivery service."""

__version__ = "0.1.0"
