"""Spark jobs for ratings, recommendations, co-appearance networks, weather readings and text."""

__version__ = "0.1.0"
