"""Queries for inspecting each feature extraction step, from raw comment to feature vector."""
