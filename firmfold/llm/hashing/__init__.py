"""Vectorized kernels that compute word hashes, shingles and sketches for bounded text batches."""
