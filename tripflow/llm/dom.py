"""Represent the DOM trees of a batch of pages as flat arrays."""

import re
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache, reduce
from itertools import groupby
from operator import itemgetter, or_

import numpy as np

from tripflow.llm import markup

# Tags grouped by their role on a page. Unlisted tags default to "box".
TAG_KINDS = {
    "box": "div section",
    "page": "#page html body",
    "run": "#text",
    "article": "article main",
    "paragraph": "p blockquote pre figcaption caption dd dt",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl",
    "item": "li",
    "table": "table thead tbody tfoot tr td th",
    "header": "header",
    "furniture": "nav menu aside footer dialog address",
    "form": "form fieldset",
    "control": "button label select option legend svg canvas video audio object",
}
# Keywords in class, id and role attributes that hint at an element's content.
HINT_WORDS = {
    "content": "article articlebody blog body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination skip tags toolbar",
    "frame": "banner bottom contentinfo copyright foot footer header legal masthead topbar",
    "side": "aside complementary popular rail recommended related side sidebar trending widget",
    "advert": "ad ads adsbygoogle adv advert advertisement advertising promo sponsor sponsored",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall "
    "popup",
    "action": "byline login meta newsletter search share sharing signup social subscribe",
    "comment": "comment comments discussion disqus feedback replies reply respond responses",
}
# Words that carry no signal alone but form compounds with hint words, as in "topnav" or "adslot".
LAYOUT_WORDS = (
    "area bar block box container form item left links list page panel right section site slot "
    "sub top unit wrap wrapper"
)

_KIND_BY_TAG = {
    tag: kind for kind, tags in enumerate(TAG_KINDS.values()) for tag in tags.split()
}
_HINT_BIT_BY_WORD = {
    word: 1 << bit
    for bit, words in enumerate(HINT_WORDS.values())
    for word in words.split()
}
_HINT_BIT_BY_WORD |= dict.fromkeys(LAYOUT_WORDS.split(), 0)
_MAX_HINT_LENGTH = max(map(len, _HINT_BIT_BY_WORD))
CONTENT_HINT, _HIDDEN = 1, 1 << len(HINT_WORDS)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_TEXT_BLOCK_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dd dt pre figcaption caption".split()
)
# The innermost open elements that each start tag implicitly closes. Any block closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
    "option": ("option",),
}
_INLINE_BLOCK_TAGS = frozenset("button input label select svg".split())
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _word_hint_mask(word: str) -> int:
    """Return the hint bitmask for a known word or a compound of two known words."""
    if word in _HINT_BIT_BY_WORD:
        return _HINT_BIT_BY_WORD[word]
    for split_at in range(1, min(len(word), _MAX_HINT_LENGTH + 1)):
        if (
            word[:split_at] in _HINT_BIT_BY_WORD
            and word[split_at:] in _HINT_BIT_BY_WORD
        ):
            return (
                _HINT_BIT_BY_WORD[word[:split_at]] | _HINT_BIT_BY_WORD[word[split_at:]]
            )
    return 0


@lru_cache(maxsize=4096)
def _attribute_hint_mask(rest: str) -> int:
    """Return the hint bitmask for a tag's raw attribute string."""
    attributes = markup.parse_attributes(rest)
    names = " ".join(
        attributes.get(key, "") for key in ("class", "id", "role", "itemprop")
    )
    style = attributes.get("style", "").replace(" ", "").lower()
    is_hidden = (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )
    words = map(str.lower, _WORD.findall(names))
    return reduce(or_, map(_word_hint_mask, words), _HIDDEN * is_hidden)


class Forest:
    """The DOM nodes of a batch of pages in document order, so each subtree is an index range.

    Plain inline elements aren't nodes: their text belongs to the enclosing block. Text directly
    inside a container gets its own node.
    """

    def __init__(self, pages: Iterable[str]):
        self._nodes: list[tuple[int, int, int, int]] = []
        self._ends: dict[int, int] = {}
        self.input_holders: list[int] = []
        # Each page's text fragments, as (block index, node index, raw text, is link).
        self.pieces = [self._add_page(html) for html in pages]
        self.parents, self.depths, self.kinds, self.hints = np.array(self._nodes).T
        self.ends = np.array([self._ends[node] for node in range(len(self._nodes))])
        by_depth = np.argsort(self.depths, kind="stable")
        self.levels = np.split(by_depth, np.cumsum(np.bincount(self.depths))[:-1])

    def _add_page(self, html: str) -> list[tuple[int, int, str, bool]]:
        nodes = self._nodes
        stack = []
        open_tags = Counter()
        fragments = []
        block_id, link_depth = 0, 0

        def push(tag: str, hints: int = 0) -> None:
            parent = stack[-1][1] if stack else len(nodes)
            stack.append((tag, len(nodes)))
            nodes.append((parent, len(stack) - 1, _KIND_BY_TAG.get(tag, 0), hints))
            open_tags[tag] += 1

        def pop() -> str:
            tag, node = stack.pop()
            self._ends[node] = len(nodes)
            open_tags[tag] -= 1
            return tag

        push("#page")
        inline_counts = Counter()
        for text, tag, is_closing, rest in markup.tokenize_html(html):
            parent_tag = stack[-1][0]
            in_container = (
                parent_tag not in _TEXT_BLOCK_TAGS
                and parent_tag != "#text"
                and parent_tag not in markup.INLINE_TAGS
            )
            if text:
                if in_container and not text.isspace():
                    push("#text")
                fragments.append((block_id, stack[-1][1], text, link_depth > 0))
            if tag[0] == "#" or tag in ("br", "head"):
                block_id += tag == "br"
                continue
            if tag == "a":
                link_depth = 0 if is_closing else len(stack) - (stack[-1][0] == "#text")
            # Inside a code block, class names such as "comment" are only syntax highlighting.
            hints = (
                _attribute_hint_mask(rest)
                if rest and not is_closing and not open_tags["pre"]
                else 0
            )
            if tag in markup.INLINE_TAGS:
                # Only inline elements with boilerplate hints become nodes; others are just counted.
                inline_key = (tag, stack[-1][1])
                if (
                    is_closing
                    and inline_counts[inline_key]
                    or not is_closing
                    and hints <= CONTENT_HINT
                ):
                    inline_counts[inline_key] += -1 if is_closing else 1
                    continue
            elif tag not in _INLINE_BLOCK_TAGS:
                block_id += 1
                tags_to_close = () if is_closing else _IMPLIED_END_TAGS.get(tag, ("p",))
                while stack[-1][0] == "#text" or stack[-1][0] in tags_to_close:
                    pop()
            if is_closing:
                while open_tags[tag] and pop() != tag:
                    continue
            elif tag == "input":
                self.input_holders.append(stack[-1][1])
            elif tag not in _VOID_TAGS and not (
                rest.endswith("/") and tag not in _KIND_BY_TAG
            ):
                push(tag, hints)
            if len(stack) < link_depth:
                link_depth = 0
        while stack:
            pop()
        return fragments

    def texts(self, node_mask: np.ndarray) -> list[str]:
        """Return each page's text from the nodes selected by ``node_mask``, one line per block."""
        node_mask, texts = node_mask.tolist(), []
        for fragments in self.pieces:
            blocks = groupby(
                (fragment for fragment in fragments if node_mask[fragment[1]]),
                itemgetter(0),
            )
            lines = (
                markup.plain("".join(fragment[2] for fragment in block))
                for _, block in blocks
            )
            texts.append("\n".join(filter(None, lines)))
        return texts

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.concatenate(([0], np.cumsum(values)))
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, flags: np.ndarray) -> np.ndarray:
        """Count the ``flags`` set on each node and its ancestors."""
        return np.cumsum(
            flags - np.bincount(self.ends[flags], minlength=len(flags) + 1)[:-1]
        )

    def in_parents(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's children."""
        return np.bincount(self.parents, values * (self.depths > 0), len(values))
