"""Extract DOM node features from markup, subtree text, ancestors and siblings."""

import numpy as np

from tripflow.llm.arrays import lengths_to_offsets
from tripflow.llm.dom import CONTENT_HINT, HINT_WORDS, TAG_KINDS, Forest


def node_features(forest: Forest) -> np.ndarray:
    """Return the feature matrix, with one row per feature and one column per node."""
    stats = _NodeStats(forest)
    subtree_features = stats.subtree()
    section_roots = stats.part_of_page()
    return np.array(
        [
            *stats.markup(),
            *subtree_features,
            *(feature[forest.parents] for feature in subtree_features),
            *(feature[section_roots] for feature in subtree_features),
            forest.depths - forest.depths[section_roots],
            *stats.ancestry(),
            *stats.siblings(),
        ],
        np.float32,
    )


class _NodeStats:
    """Per-node statistics shared by several features. *Prose* is the text outside links."""

    def __init__(self, forest: Forest):
        self.forest = forest
        self.index = np.arange(len(forest.parents))
        self.roots = np.maximum.accumulate(self.index * (forest.depths == 0))
        self.kinds = {name: forest.kinds == kind for kind, name in enumerate(TAG_KINDS)}
        fragment_stats = [
            (node, len(text.strip()), is_link, text.count(".") + text.count(","))
            for fragments in forest.pieces
            for _, node, text, is_link in fragments
        ]
        node_ids, lengths, is_link, punctuation_counts = (
            np.array(fragment_stats, np.int64).reshape(-1, 4).T
        )
        own_text, own_prose, own_punctuation = (
            np.bincount(node_ids, values, len(self.index))
            for values in (lengths, lengths * (1 - is_link), punctuation_counts)
        )
        self.text, self.prose, self.stops = map(
            forest.below, (own_text, own_prose, own_punctuation)
        )
        self.has_title = forest.below(self.kinds["title"]) > 0
        self.declares_story = self.kinds["article"] | (forest.hints == CONTENT_HINT)

        # A wrapper around the title and main content may have any class, such as "has-sidebar".
        has_content = (forest.below(self.declares_story) > 0) | (
            self._share(self.prose) > 0.5
        )
        is_wrapper = self.has_title & has_content | self.kinds["page"]
        is_boilerplate_tag = (
            self.kinds["furniture"] | self.kinds["control"] | self.kinds["form"]
        )
        self.marked = is_boilerplate_tag | (forest.hints > CONTENT_HINT)
        self.in_clutter = forest.above(self.marked & ~is_wrapper) > 0
        self.own_unmarked = own_prose * ~self.in_clutter

    def markup(self) -> list[np.ndarray]:
        """Return indicator features for the tag kind and attribute hints."""
        hints = (self.forest.hints >> bit & 1 for bit in range(len(HINT_WORDS) + 1))
        return [*self.kinds.values(), *hints, self.marked]

    def subtree(self) -> list[np.ndarray]:
        """Return text length, text density and structure features for each node's subtree."""
        forest = self.forest
        kinds = self.kinds
        text = self.text
        prose = self.prose
        input_counts = np.bincount(
            np.array(forest.input_holders, np.int64), minlength=len(text)
        )
        return [
            text,
            prose / (forest.ends - self.index),
            1 - (prose + 1) / (text + 1),
            self.stops / (text + 1),
            self._share(prose),
            self._share(forest.below(self.own_unmarked)),
            forest.in_parents(kinds["paragraph"] * prose) / (prose + 1),
            forest.in_parents(kinds["item"] * prose) / (prose + 1),
            forest.in_parents(np.ones(len(text))),
            forest.in_parents(kinds["heading"] + 100 * kinds["title"]),
            self.has_title,
            forest.below(self.declares_story) > 0,
            forest.below(input_counts) > 0,
        ]

    def part_of_page(self) -> np.ndarray:
        """Return each node's highest ancestor containing neither the title nor nearly all prose."""
        section_roots = self.index.copy()
        parents = self.forest.parents
        is_section = ~self.has_title & (self._share(self.prose) < 0.95)
        for level in self.forest.levels[1:]:
            nested_nodes = level[is_section[parents[level]]]
            section_roots[nested_nodes] = section_roots[parents[nested_nodes]]
        return section_roots

    def ancestry(self) -> list[np.ndarray]:
        """Return features for each node's ancestors and its position on the page."""
        forest, roots = self.forest, self.roots
        in_content = forest.above(self.declares_story) > 0
        content_prose = forest.below(self.own_unmarked * in_content)
        titles_before, headings_before = (
            lengths_to_offsets(self.kinds[kind])[:-1] for kind in ("title", "heading")
        )
        prose_before = np.cumsum(self.own_unmarked) - self.own_unmarked
        # An article container has a lot of prose at shallow depth, spread over several children.
        subtree_prose = forest.below(self.own_unmarked)
        max_child_prose = np.zeros(len(roots))
        np.maximum.at(
            max_child_prose, forest.parents, subtree_prose * (forest.depths > 0)
        )
        spread = self._share(subtree_prose) - max_child_prose / (
            subtree_prose[roots] + 1
        )
        max_ancestor_spread = np.zeros(len(roots))
        for level in forest.levels[1:]:
            parents = forest.parents[level]
            max_ancestor_spread[level] = np.maximum(
                max_ancestor_spread[parents], spread[parents]
            )
        return [
            *(
                self.in_clutter,
                in_content,
                forest.above(self.kinds["header"]) > 0,
                forest.depths,
            ),
            *(
                content_prose > 0,
                content_prose[roots] > 0,
                self.has_title[roots],
                spread,
                max_ancestor_spread,
            ),
            *(
                titles_before - titles_before[roots],
                headings_before - headings_before[roots],
            ),
            (prose_before - prose_before[roots]) / (subtree_prose[roots] + 1),
            (self.index - roots) / (forest.ends[roots] - roots),
        ]

    def siblings(self) -> list[np.ndarray]:
        """Return same-kind sibling counts and text length relative to the mean of all siblings."""
        parents = self.forest.parents
        group_keys = parents * len(TAG_KINDS) + self.forest.kinds
        same_kind_counts = np.bincount(group_keys)[group_keys]
        child_counts = self.forest.in_parents(np.ones(len(parents)))
        return [
            same_kind_counts,
            same_kind_counts[parents],
            (self.text + 1) * child_counts[parents] / (self.text[parents] + 1),
        ]

    def _share(self, totals: np.ndarray) -> np.ndarray:
        return totals / (totals[self.roots] + 1)
