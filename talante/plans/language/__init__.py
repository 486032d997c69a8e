"""Text analytics for comments: term statistics, topics and model vocabulary coverage."""
