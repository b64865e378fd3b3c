"""Packaged default configuration and the classes it is loaded into."""
