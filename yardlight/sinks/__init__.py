"""Idempotent sinks that are safe to interrupt or rerun."""
