"""A SentencePiece vocabulary stored as NumPy arrays for vectorised lookups."""

import sys
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np

NO_PIECE = -1

_HASH_BASE = 0x9E3779B97F4A7C15
_SLOT_BITS = 20
_SLOT_SHIFT = np.uint64(64 - _SLOT_BITS)


def _hash(text: str) -> int:
    value = 1
    for character in text:
        value = (value + ord(character)) * _HASH_BASE % 2**64
    return value


class PieceTable:
    """Lookup table of all pieces and their prefixes, sorted by 64-bit hash."""

    def __init__(self, ids: Mapping[str, int]):
        prefixes = {piece[:end] for piece in ids for end in range(1, len(piece) + 1)}
        entries = sorted(
            (_hash(prefix), ids.get(prefix, NO_PIECE)) for prefix in prefixes
        )
        self.longest = max(map(len, ids))
        self._keys = np.array([key for key, _ in entries] + [2**64 - 1], np.uint64)
        self._ids = np.array(
            [piece_id for _, piece_id in entries] + [NO_PIECE], np.int32
        )
        # Index the keys by their leading bits so that a lookup needs only a probe or two.
        slots = np.arange(2**_SLOT_BITS, dtype=np.uint64) << _SLOT_SHIFT
        self._first = np.searchsorted(self._keys, slots).astype(np.int32)

        pairs = np.array(
            [(ord(a), ord(b)) for piece in ids for a, b in pairwise(piece)], np.int64
        )
        alphabet = np.unique(pairs)
        self._letters = np.zeros(sys.maxunicode + 1, np.int32)
        self._letters[alphabet] = np.arange(1, len(alphabet) + 1)
        self._adjacent = np.zeros((len(alphabet) + 1, len(alphabet) + 1), bool)
        self._adjacent[tuple(self._letters[pairs.reshape(-1, 2).T])] = True

    def word_starts(self, code_points: np.ndarray) -> np.ndarray:
        """Return a mask of word starts: characters that never follow the previous one in a piece."""
        char_ids = self._letters.take(code_points)
        is_start = np.ones(len(code_points), bool)
        is_start[1:] = ~self._adjacent.take(
            char_ids[:-1] * len(self._adjacent) + char_ids[1:]
        )
        return is_start

    def lattice(self, words: np.ndarray) -> np.ndarray:
        """Build the piece lattice for ``words``, given as rows of code points.

        The entry at ``[last position, word, length - 1]`` is a piece id or :data:`NO_PIECE`.
        """
        n_words, word_length = words.shape
        code_points = words.T.ravel()
        lattice = np.full(
            (len(code_points), min(word_length, self.longest)), NO_PIECE, np.int32
        )
        positions = np.arange(len(code_points))
        hashes = np.ones(len(code_points), np.uint64)
        for length_idx in range(lattice.shape[1]):
            hashes = (hashes + code_points[positions]) * np.uint64(_HASH_BASE)
            key_idx = self._first.take((hashes >> _SLOT_SHIFT).view(np.int64))
            pending = np.flatnonzero(self._keys.take(key_idx) < hashes)
            while len(pending):
                key_idx[pending] += 1
                pending = pending[self._keys[key_idx[pending]] < hashes[pending]]
            matched = np.flatnonzero(self._keys.take(key_idx) == hashes)
            lattice[positions[matched], length_idx] = self._ids.take(key_idx[matched])
            # Extend only the substrings that are a prefix of some piece.
            matched = matched[positions[matched] + n_words < len(code_points)]
            positions = positions[matched] + n_words
            hashes = hashes[matched]
        return lattice.reshape(word_length, n_words, -1)


class MergeRules:
    """Determines which pieces can be adjacent in the output of byte-pair encoding (BPE).

    BPE repeatedly merges the adjacent pair that forms the highest-scoring piece, taking the
    leftmost on a tie. Its output is the unique segmentation in which every adjacent pair, encoded
    in isolation, yields the same two pieces. This depends only on each piece's merge order.
    """

    def __init__(self, ids: Mapping[str, int], scores: Sequence[float]):
        self._size = len(scores)
        splits = sorted(
            (ids[piece[:split]] * self._size + ids[piece[split:]], scores[piece_id])
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        )
        self._pairs = np.array([pair for pair, _ in splits] + [self._size**2])
        self._pair_scores = np.array(
            [score for _, score in splits] + [-np.inf], np.float32
        )

        # For each merge within a piece, store its score and the first and last symbols before it.
        shape = (self._size, max(map(len, ids)))
        self._heads = np.tile(np.arange(self._size, dtype=np.int32)[:, None], shape[1])
        self._tails = self._heads.copy()
        self._next = np.full(shape, -np.inf, np.float32)
        self.reachable = {}
        for piece, piece_id in ids.items():
            if all(character in ids for character in piece):
                heads, tails, merge_scores = zip(*_trace_merges(piece, ids, scores))
                idx = (piece_id, slice(len(merge_scores)))
                self._heads[idx], self._tails[idx], self._next[idx] = (
                    heads,
                    tails,
                    merge_scores,
                )
                if heads[-1] == piece_id:
                    self.reachable[piece] = piece_id
        # Direct-mapped cache: each slot holds its last checked pair as 2 * pair + result.
        self._recent = np.full(2**_SLOT_BITS, -1, np.int64)

    def can_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each ``right`` piece can directly follow its ``left`` piece."""
        pairs = left.astype(np.int64) * self._size + right
        slots = (pairs.view(np.uint64) * np.uint64(_HASH_BASE) >> _SLOT_SHIFT).view(
            np.int64
        )
        cached = self._recent.take(slots)
        if len(misses := np.flatnonzero(cached >> 1 != pairs)):
            unique_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
            results = self._stay_apart(*np.divmod(unique_pairs, self._size))
            cached[misses] = self._recent[slots[misses]] = (2 * unique_pairs + results)[
                inverse
            ]
        return cached & 1 == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges and return True where no cross-boundary merge comes first."""
        is_separate = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = left * self._next.shape[1]
        right = right * self._next.shape[1]
        while len(pending):
            pairs = self._tails.take(left).astype(
                np.int64
            ) * self._size + self._heads.take(right)
            idx = np.searchsorted(self._pairs, pairs)
            boundary_scores = np.where(
                self._pairs[idx] == pairs, self._pair_scores[idx], -np.inf
            )
            left_scores = self._next.take(left)
            right_scores = self._next.take(right)
            crosses_boundary = (boundary_scores > left_scores) & (
                boundary_scores >= right_scores
            )
            is_separate[pending[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(left_scores, right_scores) > -np.inf
            )
            left = left + (left_scores >= right_scores)
            right = right + (left_scores < right_scores)
            pending = pending[is_active]
            left = left[is_active]
            right = right[is_active]
        return is_separate


def _trace_merges(
    piece: str, ids: Mapping[str, int], scores: Sequence[float]
) -> Iterator[tuple[int, int, float]]:
    """Yield the first symbol id, last symbol id and next merge score at each BPE step."""
    symbols = list(piece)
    while True:
        pair_scores = [
            scores[ids[a + b]] if a + b in ids else -np.inf
            for a, b in pairwise(symbols)
        ]
        best_score = max(pair_scores, default=-np.inf)
        yield ids[symbols[0]], ids[symbols[-1]], best_score
        if best_score == -np.inf:
            return
        idx = pair_scores.index(best_score)
        symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
