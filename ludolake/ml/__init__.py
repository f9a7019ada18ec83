"""Spark ML model training and scoring on the store's data."""
