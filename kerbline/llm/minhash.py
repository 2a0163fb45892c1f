"""Shingling, MinHash signatures, LSH banding, and estimated and exact Jaccard similarity checks."""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa

from kerbline.llm.words import (
    flatten_bytes,
    combine_hashes,
    lengths_to_offsets,
    lengths_to_parent_indices,
    split_words,
)

_CELLS_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity threshold and false-negative rate for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their ``shingle_words``-word shingle
    sets is at least ``similarity``. LSH banding and the signature check each miss a pair exactly at
    the threshold with probability at most ``miss_chance``, and more similar pairs far less often.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    band_rows: int = 6
    miss_chance: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.similarity <= 1 and 0 < self.miss_chance < 1):
            raise ValueError("similarity must be in (0, 1] and miss_chance in (0, 1)")

    @property
    def bands(self) -> int:
        band_miss_prob = max(1 - self.similarity**self.band_rows, self.miss_chance)
        return math.ceil(math.log(self.miss_chance, band_miss_prob))

    @property
    def hashes(self) -> int:
        return self.bands * self.band_rows

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching MinHash values: the lower ``miss_chance`` binomial quantile."""
        n, p = self.hashes, Fraction(str(self.similarity))
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return next(k for k, prob in enumerate(cdf) if prob > self.miss_chance)


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes. A shorter text forms one shingle."""
    words = split_words(texts)
    padding = shingle_words - 1
    starts = lengths_to_offsets(words.per_text + padding)
    padded = np.zeros(starts[-1] + padding, np.uint64)
    positions = (
        np.arange(len(words.ids)) + lengths_to_parent_indices(words.per_text) * padding
    )
    padded[positions] = words.spelling_hashes()[words.ids]
    shingles = combine_hashes(
        padded[offset : offset + starts[-1]] for offset in range(shingle_words)
    )
    counts = np.maximum(words.per_text - padding, words.per_text > 0)
    return [
        _sorted_unique(shingles[start : start + count])
        for start, count in zip(starts, counts)
    ]


def compute_signatures(
    shingle_sets: list[np.ndarray], likeness: MinHashSettings
) -> np.ndarray:
    """Return (hash, set) MinHash signatures, using strongly universal multiply-add-shift hashing."""
    coefficients = np.random.default_rng(likeness.seed).bit_generator.random_raw(
        (likeness.hashes, 2)
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    keys = np.concatenate(shingle_sets) >> 32
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    hashed = np.empty_like(keys)
    signatures = np.zeros((likeness.hashes, len(shingle_sets)), np.uint64)
    for row, (multiplier, addend) in zip(signatures, coefficients):
        np.multiply(keys, multiplier, out=hashed)
        hashed += addend
        row[sizes > 0] = np.minimum.reduceat(hashed, starts)
    return signatures >> 32


def compute_band_keys(signatures: np.ndarray, likeness: MinHashSettings) -> np.ndarray:
    """Return the LSH bucket key for each set and band."""
    rows = signatures.reshape(likeness.band_rows, likeness.bands, -1)
    band_ids = np.broadcast_to(np.arange(likeness.bands)[:, None], rows.shape[1:])
    return combine_hashes([band_ids, *rows]).T.astype(np.int64)


def signatures_agree(least: int, packed: pa.Array) -> np.ndarray:
    """Return a mask of signature pairs (one byte per hash) that match in ``least`` or more positions."""
    signatures = flatten_bytes(packed)[0].reshape(len(packed), -1)
    batch_size = _CELLS_PER_BATCH // signatures.size + 1
    masks = (
        signatures[start : start + batch_size, None] == signatures
        for start in range(0, len(signatures), batch_size)
    )
    return np.vstack([mask.sum(axis=2, dtype=np.int32) >= least for mask in masks])


def sets_agree(likeness: MinHashSettings, texts: pa.Array) -> np.ndarray:
    """Return a mask of text pairs whose exact Jaccard similarity meets the threshold, in integer maths."""
    shingle_sets = build_shingle_sets(texts, likeness.shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = (doc_freqs > 1)[shingle_ids]
    rows = lengths_to_parent_indices(sizes)[is_shared]
    columns = (np.cumsum(doc_freqs > 1) - 1)[shingle_ids[is_shared]]
    shared_count = np.count_nonzero(doc_freqs > 1)
    batch_size = _CELLS_PER_BATCH // len(shingle_sets) + 1
    intersections = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    for start in range(0, shared_count, batch_size):
        in_batch = (columns >= start) & (columns < start + batch_size)
        incidence = np.zeros(
            (len(shingle_sets), min(batch_size, shared_count - start)), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    threshold = Fraction(likeness.similarity).limit_denominator()
    return (
        intersections * threshold.denominator
        >= (sizes[:, None] + sizes - intersections) * threshold.numerator
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_new = np.ones(len(values), bool)
    is_new[1:] = values[1:] != values[:-1]
    return values[is_new]
