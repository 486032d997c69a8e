"""Queries that train, save and promote the classifier."""
