"""Skew-resistant joins for hot keys and very large blocks, and similarity joins on names."""
