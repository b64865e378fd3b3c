"""Metrics for operations and the weekly business review: dwell, throughput and detention."""
