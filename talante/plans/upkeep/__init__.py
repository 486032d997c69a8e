"""Queries that write to the prediction log and publish from it."""
