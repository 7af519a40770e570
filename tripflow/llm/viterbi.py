"""Segment words into pieces with a Viterbi search, vectorized over words of the same length.

Long words are split into fixed-length chunks, which are also batched. Each chunk starts from a
speculative initial state and is recomputed only if that state turns out to be wrong. This is rare,
since the search quickly becomes independent of its initial state (rank convergence, Maleki et al.,
2014).
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np

from tripflow.llm import arrays
from tripflow.llm.pieces import NO_PIECE, MergeRules, PieceTable

_MAX_BATCH_CHARS = 64 * 1024
_CHUNK_LENGTH = 64
_UNKNOWN_PENALTY = 10.0


class Segmenter:
    """Finds the highest-scoring segmentation of each word.

    For a unigram model the scores are log probabilities and fully determine the path. BPE scores
    only rank the merges, so with ``merges`` each transition must also be allowed by
    :class:`~tripflow.llm.pieces.MergeRules`, which leaves exactly the BPE segmentation.
    Out-of-vocabulary characters map to the ``unknown`` piece.
    """

    def __init__(
        self,
        ids: Mapping[str, int],
        scores: Sequence[float],
        unknown: int,
        merges: bool,
    ):
        self._rules = MergeRules(ids, scores) if merges else None
        self._table = PieceTable(self._rules.reachable if merges else ids)
        self._unknown = unknown
        self._scores = np.array(scores, np.float64)
        self._scores[unknown] = (
            self._scores[list(ids.values())].min() - _UNKNOWN_PENALTY
        )

    def segment(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the piece ending at each code point of the concatenated texts, or ``NO_PIECE``."""
        is_word_start = np.append(self._table.word_starts(code_points), True)
        is_word_start[offsets] = True
        words = arrays.to_binary_array(
            code_points, np.flatnonzero(is_word_start)
        ).dictionary_encode()
        data, word_offsets = arrays.to_byte_buffer(words.dictionary)
        chars = data.view(np.uint32)
        word_offsets = word_offsets // 4
        lengths = np.diff(word_offsets)
        pieces = np.empty(len(chars), np.int32)
        for length in np.unique(lengths[lengths <= _CHUNK_LENGTH]).tolist():
            starts = word_offsets[:-1][lengths == length]
            batch_size = max(1, _MAX_BATCH_CHARS // length)
            for batch_start in range(0, len(starts), batch_size):
                indices = starts[
                    batch_start : batch_start + batch_size, None
                ] + np.arange(length)
                pieces[indices] = self._best_paths(chars[indices])
        if len(long_words := np.flatnonzero(lengths > _CHUNK_LENGTH)):
            indices = arrays.concat_ranges(
                word_offsets[long_words], lengths[long_words]
            )
            pieces[indices] = self._long_paths(chars[indices], lengths[long_words])
        data, _ = arrays.to_byte_buffer(
            arrays.to_binary_array(pieces, word_offsets).take(words.indices)
        )
        return data.view(np.int32)

    def _best_paths(self, words: np.ndarray) -> np.ndarray:
        """Segment equal-length words, given as rows of code points. See :meth:`segment`."""
        last_piece, backpointers, _ = self._search(
            words, _build_initial_states(len(words), 1)
        )
        path = np.full(words.shape, NO_PIECE, np.int32)
        rows = np.arange(len(words))
        positions = np.full(len(words), words.shape[1] - 1)
        while len(rows):
            path[rows, positions] = last_piece[rows, positions]
            positions = positions - backpointers[rows, positions]
            rows = rows[positions >= 0]
            positions = positions[positions >= 0]
        return path

    def _long_paths(self, chars: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Segment concatenated words of arbitrary ``lengths``. See :meth:`segment`."""
        last_piece, backpointers = np.empty((2, len(chars) + _CHUNK_LENGTH), np.int32)
        # A word's last chunk may write past its end; the next word overwrites those entries.
        for chunk, pieces, piece_lengths in self._stretches(chars, lengths):
            last_piece[chunk], backpointers[chunk] = pieces, piece_lengths
        path = np.full(len(chars), NO_PIECE, np.int32)
        position = len(chars) - 1
        while position >= 0:
            path[position] = last_piece[position]
            position -= backpointers[position]
        return path

    def _stretches(
        self, chars: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each chunk's slice, pieces and backpointers, matching a whole-word search."""
        chunk_counts = -(-lengths // _CHUNK_LENGTH)
        lookback = self._table.longest
        chunk_indices = arrays.concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        starts = (
            np.repeat(arrays.lengths_to_offsets(lengths)[:-1], chunk_counts)
            + chunk_indices * _CHUNK_LENGTH
        )
        state = initial_state = _build_initial_states(1, lookback)[0]
        for batch in arrays.batch_slices(
            np.full(len(starts), _CHUNK_LENGTH), _MAX_BATCH_CHARS
        ):
            windows = chars.take(
                starts[batch, None] + np.arange(1 - lookback, _CHUNK_LENGTH),
                mode="clip",
            )
            guesses = np.roll(
                self._search(windows, _build_initial_states(len(windows), lookback))[2],
                1,
                axis=0,
            )
            guesses[0] = state
            guesses[chunk_indices[batch] == 0] = initial_state
            keys = (
                window.tobytes() + guess.tobytes()
                for window, guess in zip(windows, guesses)
            )
            # Periodic input never reaches rank convergence, but has few distinct chunks to cache.
            cache = dict(zip(keys, zip(*self._search(windows, guesses))))
            for start, chunk_index, window in zip(
                starts[batch], chunk_indices[batch], windows
            ):
                state = state if chunk_index else initial_state
                if (key := window.tobytes() + state.tobytes()) not in cache:
                    [cache[key]] = zip(*self._search(window[None], state[None]))
                pieces, piece_lengths, state = cache[key]
                yield slice(start, start + _CHUNK_LENGTH), pieces, piece_lengths

    def _search(
        self, words: np.ndarray, initial_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the Viterbi forward pass over rows of code points, starting from ``initial_states``.

        A state is the best score up to a position and the last piece of that path. Returns that
        piece and its length (the backpointer) for each position after the initial states, plus one
        final state per initial state, with scores relative to the last position.
        """
        (num_words, length), num_initial = words.shape, initial_states.shape[1]
        lattice = self._table.lattice(words)
        lattice[:, :, 0][lattice[:, :, 0] == NO_PIECE] = self._unknown
        # State ``p * num_words + w`` is word w at position p.
        best_scores = np.full((length + 1) * num_words, -np.inf)
        last_piece, backpointers = np.zeros((2, len(best_scores)), np.int32)
        (
            best_scores[: num_initial * num_words],
            last_piece[: num_initial * num_words],
        ) = initial_states.T.reshape(2, -1)
        for position, candidates in enumerate(
            lattice[num_initial - 1 :], num_initial - 1
        ):
            edges = np.flatnonzero(candidates != NO_PIECE)
            rows, extra_chars = np.divmod(edges, lattice.shape[2])
            pieces = candidates.take(edges)
            prev_states = (position - extra_chars) * num_words + rows
            path_scores = best_scores[prev_states] + self._scores.take(pieces)
            if self._rules:
                prev_pieces = last_piece[prev_states]
                inner_edges = np.flatnonzero(prev_pieces != NO_PIECE)
                path_scores[
                    inner_edges[
                        ~self._rules.can_follow(
                            prev_pieces[inner_edges], pieces[inner_edges]
                        )
                    ]
                ] = -np.inf
            states = (position + 1) * num_words + rows
            np.maximum.at(best_scores, states, path_scores)
            # Ties go to the longest piece because it is written last.
            best_edges = np.flatnonzero(path_scores == best_scores[states])
            last_piece[states[best_edges]], backpointers[states[best_edges]] = (
                pieces[best_edges],
                extra_chars[best_edges] + 1,
            )

        best_scores, last_piece, backpointers = (
            values.reshape(-1, num_words).T
            for values in (best_scores, last_piece, backpointers)
        )
        final_states = np.stack(
            (
                best_scores[:, -num_initial:] - best_scores[:, -1:],
                last_piece[:, -num_initial:],
            ),
            axis=2,
        )
        return last_piece[:, num_initial:], backpointers[:, num_initial:], final_states


def _build_initial_states(num_words: int, num_positions: int) -> np.ndarray:
    """Build states for ``num_words`` words that start at the last of ``num_positions`` positions."""
    states = np.full((num_words, num_positions, 2), (-np.inf, NO_PIECE))
    states[:, -1, 0] = 0
    return states
