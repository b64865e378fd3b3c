"""Disruption cases and the shift tracker, whose metrics must pass a balance check before they are written."""
