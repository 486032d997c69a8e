"""Read-only listings, statistics and audits of the prediction log."""
