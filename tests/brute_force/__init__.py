"""Brute-force Python reference implementations of the queries, for comparison on small tables."""
