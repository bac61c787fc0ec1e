"""Analytical queries over pitch data and the published metric tables."""
