"""Synthetic pages with known main text, to train the extractor when no labelled pages exist.

The words are random, since the features depend on structure and never on wording. A site marks its
sections with semantic tags, with descriptive class names or not at all, and most mix these styles.
"""

import random
import string
from collections.abc import Callable

from tripflow.llm.dom import HINT_WORDS

# The semantic tag for each kind of page section that has one.
_TAGS = {"content": "article", "menu": "nav", "side": "aside"}
_ARTICLE_SIZES = (1, 2, 3, 5, 7, 10, 15, 30)
_WRAPPER_NAMES = (
    "container",
    "wrap",
    "page has-sidebar",
    "site-content",
    "layout with-nav",
    "row",
)


def generate_layout_examples(count: int, seed: int = 0) -> list[tuple[str, str]]:
    """Generate ``count`` pairs of page HTML and its main text."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(string.ascii_lowercase, k=3 + n % 6)) for n in range(5000)
    ]
    return [_SiteGenerator(rng, words).page() for _ in range(count)]


class _SiteGenerator:
    def __init__(self, rng: random.Random, words: list[str]):
        self.chance = rng
        self.words = words
        self.main = []
        self.semantic = rng.choice((0, 0, 0.6, 1, 1))
        self.telling = rng.choice((0, 0, 0.7, 1, 1))
        self.paragraphs = rng.choice((*["p"] * 7, "div", "boxed", "loose"))
        self.links_headings = self.often(0.2)

    def page(self) -> tuple[str, str]:
        top = self.some(
            (0.3, self.notice), (0.6, self.header), (0.6, self.menu), (0.4, self.advert)
        )
        main_column = self.some((0.15, self.menu), (0.98, self.article))
        main_column += self.some(
            (0.3, self.related), (0.4, self.comments), (0.15, self.form)
        )
        if self.often(0.5):
            main_column = (
                f"<main>{main_column}</main>"
                if self.often(self.semantic)
                else self.wrap(main_column)
            )
        columns = [main_column, self.some((0.5, self.sidebar))]
        self.chance.shuffle(columns)
        bottom = self.some((0.2, self.advert), (0.9, self.footer), (0.15, self.notice))
        if self.often(0.1):
            rows = ([top], columns, [self.phrase(3, 20) if self.often(0.5) else bottom])
            body = (
                "<table>"
                + "".join("<tr><td>" + "<td>".join(row) for row in rows)
                + "</table>"
            )
        else:
            body = self.wrap(top + self.wrap("".join(columns)) + bottom)
        if self.often(0.04):
            body = f"<form><input type=hidden>{body}</form>"
        class_name = self.chance.choice(("", "", *_WRAPPER_NAMES))
        return f'<html><body class="{class_name}">{body}</body></html>', "\n".join(
            self.main
        )

    def article(self) -> str:
        title_tag = self.chance.choice((*["h1"] * 7, "h2", "h2", "div"))
        title = self.kept(title_tag, 1, 12) if self.often(0.9) else ""
        if self.often(0.2):
            byline = self.part("action", self.phrase(2, 6), named=True) * self.often(
                0.6
            )
            class_name = self.chance.choice(("", "entry-header"))
            title = f'<header class="{class_name}">{title}{byline}</header>'
        max_words = self.chance.choice((6, 40, 90, 150))
        paragraph_count = self.chance.choice(_ARTICLE_SIZES)
        if self.often(0.15):
            tag = self.chance.choice(("div", "section"))
            body = f"<{tag}>{self.passage(self.chance.randint(1, paragraph_count), max_words)}</{tag}>"
            body += self.some((0.5, self.interruption))
            body += f"<{tag}>{self.passage(paragraph_count, max_words)}</{tag}>"
        else:
            body = self.passage(paragraph_count, max_words)
        if self.often(0.3):
            body = self.part("content", body, "section")
        extras = (
            (0.15, self.share),
            (0.08, self.form),
            (0.08, lambda: self.comments(named=True)),
        )
        inner_html = (
            title + body + self.some(*extras, (0.1 * (self.semantic == 1), self.footer))
        )
        omit_wrapper = self.paragraphs == "p" and self.often(0.15)
        return inner_html if omit_wrapper else self.part("content", inner_html)

    def passage(self, paragraph_count: int, max_words: int) -> str:
        block_options = (
            (0.08, lambda: self.kept(self.chance.choice(("h2", "h3")), 1, 8)),
            (1.0, lambda: self.paragraph(max_words)),
            (0.03, lambda: self.kept(self.chance.choice(("blockquote", "pre")), 3, 40)),
            (
                0.04,
                lambda: f"<ul>{self.several(2, 5, lambda: self.kept('li', 1, 20))}</ul>",
            ),
            (0.015, self.table),
            (0.07, self.interruption),
            (0.015, self.related),
        )
        return self.paragraph(max_words) + "".join(
            self.some(*block_options) for _ in range(paragraph_count - 1)
        )

    def paragraph(self, max_words: int) -> str:
        if self.paragraphs == "loose":
            return self.kept("span", 1, max_words) + "<br>"
        if self.paragraphs == "boxed":
            return f"<div>{self.kept('p', 1, max_words)}</div>"
        return self.kept(self.paragraphs, 1, max_words)

    def interruption(self) -> str:
        """Generate boilerplate between paragraphs, distinguishable from them only by its markup."""
        kind = self.chance.choice(("advert", "advert", "notice", "action", "side"))
        attribute = self.chance.choice(("hidden", *[self.name(kind, named=True)] * 4))
        tag = self.chance.choice(("div", "div", "p", "section", "aside", "aside"))
        make_text = (
            self.phrase if tag == "p" else self.chance.choice((self.phrase, self.prose))
        )
        return f"<{tag} {attribute * (tag != 'aside')}>{make_text(1, 60)}</{tag}>"

    def table(self) -> str:
        def make_row() -> str:
            return f"<tr>{self.several(2, 3, lambda: self.kept('td', 1, 5))}</tr>"

        return f"<table>{self.several(2, 3, make_row)}</table>"

    def header(self) -> str:
        tag = self.chance.choice(("div", "div", "p", "h1"))
        brand = f"<{tag}>{self.chance.choice((self.link, self.phrase))(1, 3)}</{tag}>"
        extras = self.some(
            (0.4, lambda: self.prose(3, 12)), (0.6, self.menu), (0.2, self.form)
        )
        return self.part("frame", brand + extras, "header")

    def footer(self) -> str:
        legal_text = self.phrase(3, 40) if self.often(0.5) else self.prose(3, 40)
        return self.part("frame", self.some((0.4, self.links)) + legal_text, "footer")

    def menu(self) -> str:
        return self.part("menu", self.links())

    def related(self) -> str:
        return self.part("side", f"<h3>{self.phrase(1, 3)}</h3>{self.links(3, 10)}")

    def sidebar(self) -> str:
        def make_teaser() -> str:
            tag = "article" if self.often(self.semantic / 3) else "div"
            return f"<{tag}><h4>{self.link(2, 8)}</h4>{self.prose(8, 50)}</{tag}>"

        widgets = (
            (0.7, self.related),
            (0.5, lambda: self.several(1, 3, make_teaser)),
            (0.3, self.advert),
        )
        return self.part("side", self.some(*widgets, (0.3, lambda: self.prose(8, 60))))

    def advert(self) -> str:
        return self.part(
            "advert", self.chance.choice((self.phrase, self.prose, self.link))(1, 25)
        )

    def notice(self) -> str:
        button = f"<button>{self.phrase(1, 2)}</button>" * self.often(0.6)
        text = self.prose(8, 45) + button
        return (
            f"<div hidden>{text}</div>"
            if self.often(0.2)
            else self.part("notice", text)
        )

    def share(self) -> str:
        return self.part("action", self.several(2, 4, lambda: self.link(1, 2) + " "))

    def form(self) -> str:
        fields = f"<label>{self.phrase(1, 4)}</label><input><button>{self.phrase(1, 2)}</button>"
        return f"<form>{self.some((0.5, lambda: self.prose(4, 25)))}{fields}</form>"

    def comments(self, named: bool = False) -> str:
        tag = self.chance.choice(("div", "div", "li", "article"))
        class_attribute = self.name("comment")
        make_author = self.chance.choice((self.link, self.phrase))
        byline_tag = self.chance.choice(("div", "b", "b"))
        make_text = self.chance.choice((self.prose, self.prose, self.phrase))
        has_reply_link = self.often(0.4)

        def make_comment() -> str:
            text = (
                self.several(1, 2, lambda: make_text(3, 80))
                + self.link(1, 1) * has_reply_link
            )
            return f"<{tag} {class_attribute}><{byline_tag}>{make_author(1, 3)} </{byline_tag}>{text}</{tag}>"

        heading = f"<h3>{self.phrase(1, 2)}</h3>" * self.often(0.7)
        thread = self.several(1, 6, make_comment)
        if tag == "li":
            thread = f"<ol {self.name('comment', named)}>{thread}</ol>"
            if not heading:
                return thread
        return self.part("comment", heading + thread, named=named)

    def kept(self, tag: str, min_words: int, max_words: int) -> str:
        """Generate and record a block of main text, sometimes with a link or inline boilerplate."""
        text = inner_html = self.phrase(min_words, max_words)
        if tag in ("h1", "h2", "h3") and self.links_headings:
            inner_html = f"<a>{text}</a>"
        if tag == "p" and self.often(0.15):
            link_text = self.phrase(1, 4)
            text = f"{text} {link_text}"
            inner_html = f"{inner_html} <a>{link_text}</a>"
        if tag == "p" and self.often(0.02):
            attribute = self.chance.choice(("hidden", self.name("advert", named=True)))
            inner_html += f"<span {attribute}>{self.phrase(2, 8)}</span>"
        self.main.append(text)
        return f"<{tag}>{inner_html}</{tag}>"

    def part(
        self, kind: str, inner_html: str, tag: str | None = None, named: bool = False
    ) -> str:
        tag = tag or _TAGS.get(kind)
        if tag and self.often(self.semantic):
            return f"<{tag} {self.name(kind) * self.often(0.3)}>{inner_html}</{tag}>"
        tag = "section" if self.often(0.15) else "div"
        return f"<{tag} {self.name(kind, named)}>{inner_html}</{tag}>"

    def name(self, kind: str, named: bool = False) -> str:
        use_class_hint = named or self.often(self.telling)
        return (
            f'class="{self.chance.choice(HINT_WORDS[kind].split())}"'
            if use_class_hint
            else ""
        )

    def wrap(self, inner_html: str) -> str:
        for _ in range(self.chance.choice((0, 0, 1, 1, 2))):
            inner_html = (
                f'<div class="{self.chance.choice(_WRAPPER_NAMES)}">{inner_html}</div>'
            )
        return inner_html

    def links(self, min_words: int = 1, max_words: int = 2) -> str:
        if self.often(0.3):
            return self.several(2, 7, lambda: self.link(min_words, max_words) + " | ")
        return f"<ul>{self.several(1, 6, lambda: f'<li>{self.link(min_words, max_words)}</li>')}</ul>"

    def link(self, min_words: int, max_words: int) -> str:
        return f"<a>{self.phrase(min_words, max_words)}</a>"

    def prose(self, min_words: int, max_words: int) -> str:
        return f"<p>{self.phrase(min_words, max_words)}</p>"

    def phrase(self, min_words: int, max_words: int) -> str:
        words = self.chance.choices(
            self.words, k=self.chance.randint(min_words, max_words)
        )
        punctuation_rate = self.chance.choice((0, 0.1, 0.2, 0.4))
        return " ".join(word + "." * self.often(punctuation_rate) for word in words)

    def several(
        self, min_count: int, max_count: int, make_html: Callable[[], str]
    ) -> str:
        return "".join(
            make_html() for _ in range(self.chance.randint(min_count, max_count))
        )

    def some(self, *options: tuple[float, Callable[[], str]]) -> str:
        """Sample each ``(probability, factory)`` option independently and concatenate the HTML."""
        return "".join(
            make_html() for probability, make_html in options if self.often(probability)
        )

    def often(self, probability: float) -> bool:
        return self.chance.random() < probability
