"""Readers for storage zones and their listings, publisher URIs, and Parquet files with any schema."""
