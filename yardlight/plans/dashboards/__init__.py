"""Datasets for the scheduling, forecast and delay dashboards."""
