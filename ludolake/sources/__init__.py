"""Data sources and sinks: files, databases and lakehouse tables."""
