"""Classifier evaluation against ground-truth labels and comparison with alternative models."""
