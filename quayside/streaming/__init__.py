"""Streaming ingestion. Each function starts a query that resumes from its checkpoint on restart."""
