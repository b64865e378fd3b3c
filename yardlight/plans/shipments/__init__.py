"""The shipments table, updated from hourly polls of carrier APIs."""
