"""Deduplicate orders and attribute duplicates to the producer or the bridge."""
