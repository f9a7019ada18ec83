"""Reports on the catalogue, prices, libraries and reviews.

Each report takes a session and a source: a directory of raw Parquet exports or a ``Lakehouse``.
"""
