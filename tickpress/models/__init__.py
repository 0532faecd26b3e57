"""Regression, classification and clustering models trained on Spark."""
