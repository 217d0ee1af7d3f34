"""Jobs composed from sources, operators and functions."""
