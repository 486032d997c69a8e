"""Streaming jobs that process all available data in a data directory's tables and then stop."""
