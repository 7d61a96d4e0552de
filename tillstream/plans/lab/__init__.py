"""Simple orders in numbered batches, on which the effects of a lateness cutoff are easy to see."""
