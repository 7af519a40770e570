"""Split a shard of texts into fragments so that identical windows hash to the same bucket.

A *window* is a fixed-length substring of a single text. Its *anchor* (minimizer) is the minimum
hash of its shorter substrings, so it depends only on the window's bytes. Adjacent windows usually
share an anchor, and the span of text covering such a run of windows is a *fragment*.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tripflow.llm import arrays
from tripflow.llm.suffixes import GRAM_BYTES, encode_ngrams

_POSITIONS_PER_BATCH = 32 * 1024
_MAX_ANCHOR_LENGTH = 24


@dataclass(frozen=True)
class WindowSizes:
    """Anchor and fragment sizes derived from the window ``length``."""

    length: int

    @property
    def anchor_bytes(self) -> int:
        return max(GRAM_BYTES, min(_MAX_ANCHOR_LENGTH, self.length // 2))

    @property
    def per_fragment(self) -> int:
        """Maximum number of windows per fragment. The average is half of this."""
        return self.length - self.anchor_bytes + 1

    @property
    def content(self) -> np.dtype:
        """Structured dtype holding a fragment's window count and zero-padded text."""
        width = self.length + self.per_fragment - 1
        return np.dtype([("windows", np.int32), ("text", np.uint8, (width,))])

    def anchors(self, data: np.ndarray) -> np.ndarray:
        """Compute the anchor of every complete window in ``data``."""
        ngrams = encode_ngrams(data)
        num_hashes = len(data) - self.anchor_bytes + 1
        last_offset = self.anchor_bytes - GRAM_BYTES
        hashes = np.zeros(num_hashes, np.uint64)
        for offset in (*range(0, last_offset, GRAM_BYTES), last_offset):
            hashes ^= ngrams[offset : offset + num_hashes]
            hashes *= np.uint64(0x9E3779B97F4A7C15)
        span = 1
        while step := min(span, self.per_fragment - span):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            span = span + step
        return hashes


class Shard:
    """Rows of ``doc_id`` and binary ``text``, with texts concatenated in a deterministic order."""

    def __init__(self, rows: pa.Table, window_sizes: WindowSizes):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["shard"][0].as_py()
        self.windows = window_sizes
        self.ids = self.rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        self.data, self.offsets = arrays.to_byte_buffer(
            self.rows["text"].combine_chunks()
        )

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the row containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def fragments(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group all windows into fragments and return their starts, window counts and anchors."""
        length = self.windows.length
        max_windows = self.windows.per_fragment
        run_starts = [np.empty(0, np.int64)]
        run_anchors = [np.empty(0, np.uint64)]
        for start in range(0, len(self.data) - length + 1, _POSITIONS_PER_BATCH):
            anchors = self.windows.anchors(
                self.data[start:][: _POSITIONS_PER_BATCH + length - 1]
            )
            run_offsets = np.flatnonzero(arrays.run_start_mask(anchors))
            run_starts.append(start + run_offsets)
            run_anchors.append(anchors[run_offsets])
        run_starts = np.concatenate(run_starts)
        run_anchors = np.concatenate(run_anchors)

        # A window starting at or after a text's limit would cross into the next text.
        limits = np.maximum(self.offsets[:-1], self.offsets[1:] - length + 1)
        boundaries = np.sort(np.concatenate((run_starts, self.offsets, limits)))
        is_valid = boundaries[:-1] < np.append(limits, 0)[self.row_at(boundaries[:-1])]
        starts = boundaries[:-1][is_valid]
        ends = boundaries[1:][is_valid]

        # Split long runs: periodic text can share one anchor beyond the maximum fragment size.
        splits = -((starts - ends) // max_windows)
        starts = np.repeat(starts, splits) + max_windows * arrays.concat_ranges(
            np.zeros_like(splits), splits
        )
        window_counts = np.minimum(np.repeat(ends, splits) - starts, max_windows)
        anchors = run_anchors[np.searchsorted(run_starts, starts, "right") - 1]
        return starts, window_counts, arrays.mix64(anchors)

    def contents(self, starts: np.ndarray, window_counts: np.ndarray) -> np.ndarray:
        """Build a :attr:`WindowSizes.content` record for each fragment start and window count."""
        contents = np.empty(len(starts), self.windows.content)
        width = contents["text"].shape[1]
        padded = np.concatenate((self.data, np.zeros(width, np.uint8)))
        text_mask = np.tri(width, dtype=np.uint8)[
            window_counts + self.windows.length - 2
        ]
        contents["text"] = sliding_window_view(padded, width)[starts] * text_mask
        contents["windows"] = window_counts
        return contents


def find_first_occurrences(records: np.ndarray) -> np.ndarray:
    """Return, for each record, the index of the first byte-identical record."""
    values = arrays.to_binary_array(records, np.arange(len(records) + 1))
    codes = values.dictionary_encode().indices.to_numpy()
    return np.flatnonzero(arrays.run_start_mask(np.maximum.accumulate(codes)))[codes]
