"""Readers for the warehouse tables and for the files in the landing zone."""
