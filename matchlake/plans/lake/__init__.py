"""Ingestion, reads, data quality checks and maintenance for the lake of nested match documents."""
