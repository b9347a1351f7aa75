"""Algorithms on the match graph: connected components, shortest paths and bridges."""
