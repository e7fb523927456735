"""Windowed analytics for streaming and historical event data, built on PySpark."""

__version__ = "0.2.0"
