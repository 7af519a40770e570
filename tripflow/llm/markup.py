"""A lenient HTML tokenizer that runs in linear time on any input."""

import re
from collections.abc import Iterator
from html import unescape

# Inline elements. All other tags mark a text block boundary.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q "
    "rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)

_ATTRIBUTES = r"""(?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*"""
# Every alternative can also terminate at the end of the input, so nothing is scanned twice.
_MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
      | (script|style|title|textarea|noscript|iframe|template)(?=[\s/>]){_ATTRIBUTES}
        (?:(?<=/)>|>(.*?)(?:</\1\b[^>]*>?|\Z)|\Z)
      | (/?)([a-z][^\s/>]*)({_ATTRIBUTES})>?
      | [!?/][^>]*>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


def tokenize_html(html: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield a ``(preceding_text, tag_name, is_closing, raw_attributes)`` token for each tag.

    Scripts, styles, titles and similar elements yield a single token with a ``#``-prefixed name and
    their content in place of the attributes. Comments, declarations and the end of the input use
    the name ``#``. Character references are not decoded.
    """
    parts = iter([*_MARKUP.split(html), None, None, None, None, None])
    for text, raw_text_tag, content, slash, tag_name, raw_attributes in zip(
        *[parts] * 6
    ):
        if tag_name:
            yield text, tag_name.lower(), bool(slash), raw_attributes
        else:
            yield text, f"#{raw_text_tag or ''}".lower(), False, content or ""


def parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Parse attributes into a dict keyed by lowercase name, keeping the first of any duplicates."""
    matches = reversed(_ATTRIBUTE.findall(raw_attributes))
    return {name.lower(): _decode_entities(a or b or c) for name, a, b, c in matches}


def plain(text: str) -> str:
    """Decode character references in ``text``, then collapse and trim whitespace."""
    return " ".join(_decode_entities(text).split())


def _decode_entities(text: str) -> str:
    # Python rejects integers with thousands of digits. Truncate to eight, already out of range.
    return unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
