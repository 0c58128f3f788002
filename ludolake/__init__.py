"""Ludolake: a PySpark medallion data lake and analytics for a video game catalogue."""

__version__ = "0.1.0"
