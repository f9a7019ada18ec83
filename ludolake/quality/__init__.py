"""Data quality checks and audits for raw data and load results."""
