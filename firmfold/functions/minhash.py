"""MinHash LSH bucketing for names that share most of their characters (Broder, 1997)."""

import numpy as np
import pyarrow as pa

from firmfold.functions.sequences import Sequences


def minhash_buckets(texts: pa.Array, hashes: pa.Array, bands: pa.Array) -> pa.Array:
    """Return one bucket ID per band for each string, combining ``hashes`` MinHash values per band.

    Two strings whose character multisets have Jaccard similarity s share at least one bucket with
    probability 1 - (1 - s^hashes)^bands. Bucket IDs do not depend on other rows in the batch.
    """
    sequences = Sequences.of_characters(texts)
    symbols, occurrence_idx = sequences.as_bags()
    token_hashes = _splitmix64((occurrence_idx << 32 | symbols).view(np.uint64))
    non_empty = sequences.lengths > 0
    hashes = hashes.to_numpy()
    bands = bands.to_numpy()

    buckets = np.tile(np.arange(bands.max(initial=0), dtype=np.uint64), (len(texts), 1))
    min_hashes = np.zeros(len(texts), np.uint64)
    for band, hash_idx in np.ndindex(bands.max(initial=0), hashes.max(initial=0)):
        multiplier = _splitmix64(np.array([band << 32 | hash_idx], np.uint64)) | 1
        min_hashes[non_empty] = np.minimum.reduceat(
            token_hashes * multiplier, sequences.starts[non_empty]
        )
        buckets[:, band] = np.where(
            hash_idx < hashes,
            _splitmix64(buckets[:, band]) ^ min_hashes,
            buckets[:, band],
        )
    bucket_ids = buckets[np.arange(buckets.shape[1]) < bands[:, None]].view(np.int64)
    offsets = np.concatenate([[0], np.cumsum(bands)])
    return pa.ListArray.from_arrays(offsets, bucket_ids, mask=texts.is_null())


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each value with SplitMix64 (Steele et al., 2014)."""
    values = values + 0x9E3779B97F4A7C15
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
