"""Generic transformations with no freight-specific logic. All are robust to key skew."""
