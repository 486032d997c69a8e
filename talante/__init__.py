"""Batch and streaming sentiment classification with PySpark."""
