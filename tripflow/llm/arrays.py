"""NumPy and Arrow idioms that the operators share inside their tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit integers (the SplitMix64 finaliser)."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these lengths start, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, laid end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """True at the first value and wherever a value differs from the one before it."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and the ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive slices that exceed ``limit`` by at most their last item."""
    firsts = np.flatnonzero(run_start_mask(lengths_to_offsets(sizes)[:-1] // limit))
    return (
        slice(start, end) for start, end in pairwise([*firsts.tolist(), len(sizes)])
    )


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries laid end to end, and their offsets. Null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value for each stretch of ``items`` between two offsets, without a copy."""
    positions = pa.array(offsets * items.itemsize, pa.int32())
    buffers = [None, positions.buffers()[1], pa.py_buffer(np.ascontiguousarray(items))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(items: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """One list for each stretch of ``items`` between two offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """A struct array of equally long arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def to_code_points(text: str) -> np.ndarray:
    """The characters of ``text`` as integers."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def to_strings(values: pa.Array) -> list[str]:
    """Python strings. Null is empty, and bytes that aren't UTF-8 become U+FFFD."""
    raw = values.cast(pa.large_binary()).to_pylist()
    return [value.decode(errors="replace") if value else "" for value in raw]


def hash_words(
    texts: pa.Array, normalize: Callable[[pa.Array], pa.Array]
) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hashes of all words between ASCII white space, and each text's offsets in them.

    ``normalize`` is applied once to each distinct word, and words that it empties are left out.
    """
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    words = split.flatten().dictionary_encode()
    distinct = normalize(words.dictionary).cast(pa.large_binary())
    spelled = distinct.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, spelled), np.uint64, len(distinct)
    )
    indices = words.indices.to_numpy()
    real = (pc.binary_length(distinct).to_numpy() > 0)[indices]
    return hashes[indices[real]], lengths_to_offsets(real)[split.offsets.to_numpy()]


def sort_unique_segments(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each stretch of ``values`` and drop its repeats; return them with their new offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    first = run_start_mask(values)
    first[offsets[offsets < len(values)]] = True
    return values[first], lengths_to_offsets(first)[offsets]
