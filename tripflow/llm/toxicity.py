"""Score texts for toxicity with a weighted lexicon, matched by Aho-Corasick on normalised text."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tripflow.llm import arrays, tasks
from tripflow.llm.folding import fold_texts

# Common English insults, obscenities and threats, for corpora with few or no labels.
INSULTS = (
    "arsehole",
    "asshole",
    "bastard",
    "bitch",
    "bullshit",
    "clown",
    "cretin",
    "cunt",
    "dickhead",
    "dimwit",
    "dipshit",
    "douchebag",
    "dumb",
    "dumbass",
    "fuck*",
    "garbage",
    "go to hell",
    "halfwit",
    "idiot",
    "imbecile",
    "jackass",
    "jerk",
    "kill yourself",
    "loser",
    "lowlife",
    "moron",
    "motherfucker",
    "nitwit",
    "pathetic",
    "piss off",
    "scum",
    "scumbag",
    "shit",
    "shithead",
    "shut up",
    "slut",
    "stupid",
    "trash",
    "twat",
    "wanker",
    "whore",
    "worthless",
)
# Allowlist of benign phrases containing a word that is an insult or a threat in other contexts.
HARMLESS_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb luck",
    "dumb waiter",
    "garbage can",
    "garbage collect*",
    "garbage truck",
    "idiot proof",
    "jerk chicken",
    "kill switch",
    "killer whale",
    "knee jerk",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
)

_SCORES_SCHEMA = "score double, n_words bigint, n_matches bigint"


def length_factor(n_words: np.ndarray, pivot_words: float) -> np.ndarray:
    """Return the length normalisation: near 1 for short texts, decaying past ``pivot_words``."""
    return 1 / np.sqrt(1 + n_words / pivot_words)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 1 / (1 + np.exp(-np.maximum(log_odds, -700)))


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, with an allowlist of ``exceptions`` inside which matches are ignored.

    A term or exception is a word or phrase that matches whole words; a trailing ``*`` makes it a
    prefix match. Matches nested in a longer match are ignored. The score is the logistic function
    of ``bias`` plus the sum of the match weights scaled by :func:`length_factor`.
    """

    weights: Mapping[str, float]
    bias: float = -4.0
    pivot_words: float = 1000
    exceptions: Sequence[str] = HARMLESS_PHRASES

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the score, word count and number of scored matches for each text."""
        n_words, row_idx, weights = self.matches(texts)
        total_weights = np.bincount(row_idx, weights, len(texts))
        logits = self.bias + total_weights * length_factor(n_words, self.pivot_words)
        n_matches = np.bincount(row_idx, minlength=len(texts))
        return arrays.to_struct_array(
            score=logistic(logits), n_words=n_words, n_matches=n_matches
        )

    def matches(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's word count, and the row index and weight of each scored match."""
        folded, offsets = fold_texts(arrays.to_strings(texts))
        n_words = np.array(
            [folded.count(" ", *span) - 1 for span in pairwise(offsets.tolist())]
        )
        hits = self._automaton.iter(folded) if len(self._automaton) else ()
        ends, lengths, weights = (
            np.array([(end, *hit) for end, hit in hits]).reshape(-1, 3).T
        )
        order = np.lexsort((-lengths, ends - lengths))
        outermost = order[arrays.run_start_mask(np.maximum.accumulate(ends[order]))]
        scored_idx = outermost[weights[outermost] != 0]
        return (
            n_words,
            np.searchsorted(offsets, ends[scored_idx], "right") - 1,
            weights[scored_idx],
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term, weight in {
            **self.weights,
            **dict.fromkeys(self.exceptions, 0.0),
        }.items():
            if (term_pattern := pattern(term)).strip():
                automaton.add_word(term_pattern, (len(term_pattern), weight))
        automaton.make_automaton()
        return automaton


def pattern(term: str) -> str:
    """Return the search pattern that matches ``term`` in normalised text."""
    folded, _ = fold_texts([term])
    return folded[:-1] if term.endswith("*") else folded


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add the toxicity ``score`` (0 to 1), ``n_words`` and ``n_matches`` for each ``text``.

    Rows are scored independently, without truncation. A null or empty text scores the same as a
    text with no matches. Other columns pass through, unless their names collide with these.
    """
    return tasks.with_struct_fields(
        tasks.repartition_if_small(docs), _scores(docs, lexicon)
    )


def drop_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.5) -> DataFrame:
    """Keep the rows that :func:`score_toxicity` scores below ``threshold``, with all columns."""
    temp_col = tasks.get_unique_column_name(docs, "scores")
    scored_df = tasks.repartition_if_small(docs).withColumn(
        temp_col, _scores(docs, lexicon)
    )
    return scored_df.filter(col(temp_col)["score"] < threshold).drop(temp_col)


def _scores(docs: DataFrame, lexicon: Lexicon) -> Column:
    return tasks.apply_batched_udf(
        docs.sparkSession, lexicon.scores, "text", _SCORES_SCHEMA
    )
