"""Store and menu dimensions: loading, updates and enrichment."""
