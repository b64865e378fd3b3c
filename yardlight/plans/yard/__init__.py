"""The yard snapshot: each trailer's location, dwell time and appointment."""
