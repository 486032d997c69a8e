"""Jobs run by the CLI. Each reads and writes paths supplied by the caller."""
