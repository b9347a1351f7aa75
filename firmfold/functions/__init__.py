"""Column functions and their executor-side NumPy helpers."""
