"""Spark batch and streaming jobs that join stock prices with related news articles."""

__version__ = "0.1.0"
