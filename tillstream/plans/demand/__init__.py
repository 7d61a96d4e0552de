"""Demand per menu item: best sellers, spike detection and forecasting."""
