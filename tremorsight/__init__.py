"""Measure how public attention responds to earthquakes using hourly page views."""

__version__ = "0.1.0"
