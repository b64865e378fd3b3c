"""Config-driven periodic reports built from query exports, and diffs between report versions."""
