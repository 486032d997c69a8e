"""Ingestion and validation of raw input: corpus files, stream files and scoring requests."""
