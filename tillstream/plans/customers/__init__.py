"""Order counts and spend per customer, from the flat order topic."""
