"""Ingest messages from topics into landing files, and from either source into bronze tables."""
