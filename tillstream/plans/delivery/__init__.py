"""End-to-end delivery audits: flushes, gaps, out-of-order events, lag, replays and latency."""
