"""Spark jobs that turn satellite fire detections into wildfire-risk tables, models and alerts."""

__version__ = "0.1.0"
