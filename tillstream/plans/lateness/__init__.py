"""Late data: which rows the cutoff drops, what it costs, and how to get them back."""
