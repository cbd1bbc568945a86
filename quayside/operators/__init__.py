"""DataFrame operators for ingestion, publishing, reconciliation and data quality checks."""
