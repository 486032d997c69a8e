"""Queries that score texts with a trained classifier."""
