"""Vectorised tokenization and hashing with NumPy, for the operators that run in Python workers."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose ``column`` exceeds ``slice_bytes`` by at most one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff(lengths_to_offsets(sizes)[:-1] // slice_bytes, prepend=-1)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's segment, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def lengths_to_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment, given the segment lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value lengths of a string or binary array without nulls."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(0, np.int64)
    large_values = values.cast(pa.large_binary())
    _, offsets_buffer, data = large_values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(large_values) + 1, large_values.offset * 8
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], np.diff(offsets)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack each segment of numbers as raw bytes, which Spark transfers much faster than arrays."""
    offsets = (lengths_to_offsets(lengths) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    values = values.astype(np.uint64) + _GOLDEN_GAMMA
    values = (values ^ values >> 30) * _MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MULTIPLIERS[1]
    return values ^ values >> 31


def combine_hashes(parts: Iterable[np.ndarray]) -> np.ndarray:
    """Combine equal-length arrays into element-wise hashes. The order of the arrays matters."""
    first, *rest = parts
    combined = first.astype(np.uint64)
    for part in rest:
        combined *= _GOLDEN_GAMMA
        combined += part.astype(np.uint64, copy=False)
    return mix64(combined)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, in order, as ``ids`` into the vocabulary ``spellings``."""

    spellings: pa.Array
    ids: np.ndarray
    per_text: np.ndarray

    def spelling_hashes(self) -> np.ndarray:
        data, lengths = flatten_bytes(self.spellings)
        prefix_sums = np.concatenate(
            [
                [np.uint64(0)],
                np.cumsum(mix64(lengths_to_positions(lengths) << 8 | data)),
            ]
        )
        return np.diff(prefix_sums[lengths_to_offsets(lengths)])

    def spelling_bytes(self, index: int) -> np.ndarray:
        """Return each vocabulary word's byte at ``index`` (from the end if negative, clamped)."""
        data, lengths = flatten_bytes(self.spellings)
        clamped_index = np.clip(
            index if index >= 0 else lengths + index, 0, lengths - 1
        )
        return data[lengths_to_offsets(lengths)[:-1] + clamped_index]


def split_words(texts: pa.Array, lower: bool = True) -> TokenizedTexts:
    """Tokenize on ASCII whitespace, optionally lowercasing A to Z. Null texts have no words."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    offsets = lengths_to_offsets(token_lists.value_lengths().fill_null(0).to_numpy())
    encoded = tokens.filter(is_word).dictionary_encode()
    word_counts = np.diff(lengths_to_offsets(is_word)[offsets])
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), word_counts)
