"""Revenue per store, region and channel in event-time windows, with supporting checks."""
