"""Shingling, 8-bit MinHash signatures, and multi-index hashing for Hamming distance search."""

import hashlib
import math
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripflow.llm import arrays

SKETCH_SCHEMA = "n_shingles bigint, set_key binary, signature binary"

_SYMBOL_VALUES = 256
_MAX_SYMBOLS = 256
_SHINGLES_PER_BATCH = 64 * 1024


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles, with offsets.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_size`` words produces a
    single shingle containing all of them.
    """
    hashes, offsets = arrays.hash_words(texts, pc.ascii_lower)
    word_counts = np.diff(offsets)
    counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    starts = arrays.concat_ranges(offsets[:-1], counts)
    ends = np.repeat(offsets[1:], counts)
    shingles = np.zeros(len(starts), np.uint64)
    for step in range(shingle_size):
        in_bounds = starts + step < ends
        shingles *= np.uint64(0x9E3779B97F4A7C15)
        shingles += hashes.take(starts + step, mode="clip") * in_bounds
    return arrays.sort_unique_segments(
        arrays.mix64(shingles), arrays.lengths_to_offsets(counts)
    )


@dataclass(frozen=True)
class HammingIndex:
    """Multi-index hashing (Norouzi et al., 2012) over b-bit MinHash (Li and König, 2010).

    A signature has ``chunks`` chunks of ``chunk_symbols`` one-byte symbols. If two signatures
    differ in at most :attr:`max_distance` symbols, then by the pigeonhole principle some chunk has
    at most ``chunk_errors`` mismatches. Each chunk therefore produces one key for every way to mask
    that many symbols, which guarantees that two such signatures share a key.
    """

    chunks: int
    chunk_symbols: int
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        if not 0 <= self.chunk_errors < self.chunk_symbols <= 8:
            raise ValueError(
                "A chunk has at most 8 symbols, and fewer errors than symbols."
            )

    @classmethod
    def for_similarity(
        cls, similarity: float, miss_rate: float = 1e-5
    ) -> "HammingIndex":
        """Return the most selective index that meets ``miss_rate`` at this Jaccard similarity."""
        for chunk_symbols in range(8, 1, -1):
            for chunks in range(1, _MAX_SYMBOLS // chunk_symbols + 1):
                if (index := cls(chunks, chunk_symbols)).miss_rate(
                    similarity
                ) <= miss_rate:
                    return index
        raise ValueError(f"A similarity of {similarity} is too low to be indexed.")

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def max_distance(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def keys_per_signature(self) -> int:
        return self.chunks * math.comb(self.chunk_symbols, self.chunk_errors)

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that a pair with this similarity exceeds :attr:`max_distance`."""
        p_mismatch = (1 - similarity) * (1 - 1 / _SYMBOL_VALUES)
        n = self.symbols
        tail = range(self.max_distance + 1, n + 1)
        return sum(
            math.comb(n, k) * p_mismatch**k * (1 - p_mismatch) ** (n - k) for k in tail
        )

    def sketch(self, shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Compute each set's size, MD5 digest and signature as a :data:`SKETCH_SCHEMA` struct."""
        sizes = np.diff(offsets)
        nonempty_rows = np.flatnonzero(sizes)
        multipliers = arrays.mix64(np.arange(self.symbols)).astype(
            np.uint32
        ) | np.uint32(1)
        min_hashes = np.zeros((self.symbols, len(sizes)), np.uint32)
        for batch_slice in arrays.batch_slices(
            sizes[nonempty_rows], _SHINGLES_PER_BATCH
        ):
            rows = nonempty_rows[batch_slice]
            values = shingles[offsets[rows[0]] : offsets[rows[-1] + 1]].astype(
                np.uint32
            )
            starts = offsets[rows] - offsets[rows[0]]
            permuted = np.empty_like(values)
            for symbol, multiplier in enumerate(multipliers):
                np.multiply(values, multiplier, out=permuted)
                min_hashes[symbol, rows] = np.minimum.reduceat(permuted, starts)
        signatures = arrays.mix64(min_hashes.T).astype(np.uint8).ravel()
        digests = [
            hashlib.md5(shingles[start:end]).digest()
            for start, end in pairwise(offsets)
        ]
        return arrays.to_struct_array(
            n_shingles=sizes,
            set_key=pa.array(digests, pa.binary()),
            signature=arrays.to_binary_array(
                signatures, np.arange(len(offsets)) * self.symbols
            ),
        )

    def matrix(self, signatures: pa.ChunkedArray) -> np.ndarray:
        """Convert binary signatures to a matrix with one row of symbols per signature."""
        return np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(
            -1, self.symbols
        )

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute the :attr:`keys_per_signature` hash keys for each row of symbols."""
        padded = np.zeros((len(signatures), self.chunks, 8), np.uint8)
        padded[:, :, : self.chunk_symbols] = signatures.reshape(
            len(signatures), self.chunks, -1
        )
        errors = combinations(range(self.chunk_symbols), self.chunk_errors)
        masks = np.array(
            [sum(0xFF << 8 * pos for pos in error) for error in errors], np.uint64
        )
        variants = (padded.view("<u8") | masks).reshape(len(signatures), -1)
        return arrays.mix64(variants ^ arrays.mix64(np.arange(variants.shape[1])))
