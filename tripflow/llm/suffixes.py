"""Depth-limited suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

import numpy as np

from tripflow.llm.arrays import run_start_mask

GRAM_BYTES = 8


def encode_ngrams(data: np.ndarray) -> np.ndarray:
    """Encode the :data:`GRAM_BYTES` bytes at each position as an order-preserving integer."""
    padded = np.concatenate((data, np.zeros(GRAM_BYTES, np.uint8)))
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def sort_suffixes(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` bytes and return the suffix array and bucket pointers.

    A pointer is the start index of a suffix's bucket in the array, so two suffixes share a pointer
    if and only if their first ``depth`` bytes are equal. The data is treated as zero-padded.
    """
    if depth < GRAM_BYTES:
        raise ValueError(f"The depth must be at least {GRAM_BYTES}.")
    suffixes = np.arange(len(data))
    pointers = np.zeros(len(data) + depth, np.int64)

    def refine_buckets(slots: np.ndarray, keys: np.ndarray, sorted_depth: int) -> None:
        """Split the buckets at ``slots`` by ``keys``, which rank ``sorted_depth``-byte prefixes."""
        order = np.argsort(keys)
        members = suffixes[slots] = suffixes[slots][order]
        is_bucket_start = run_start_mask(keys[order])
        pointers[members] = np.maximum.accumulate(slots * is_bucket_start)
        is_tied = ~(is_bucket_start & np.append(is_bucket_start[1:], True))
        if sorted_depth < depth and is_tied.any():
            # Prefix doubling: the updated pointers rank the later bytes without reading them.
            offset = min(sorted_depth, depth - sorted_depth)
            members = members[is_tied]
            next_keys = pointers[members] << 32 | pointers[members + offset]
            refine_buckets(slots[is_tied], next_keys, sorted_depth + offset)

    refine_buckets(np.arange(len(data)), encode_ngrams(data), GRAM_BYTES)
    return suffixes, pointers[: len(data)]
