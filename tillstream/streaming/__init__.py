"""Run streams in incremental passes that process available data, checkpoint and stop."""
