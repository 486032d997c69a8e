"""Data sources and storage: files, tables, the prediction log and saved models."""
