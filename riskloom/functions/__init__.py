"""Column-level cleaning and decoding functions."""
