"""Structured Streaming jobs. Each is a `runner.StreamJob` that can be started or drained."""
