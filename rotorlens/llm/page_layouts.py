"""Generate labelled training pages for main text extraction by placing corpus paragraphs in random layouts.

Articles, adverts and comments are sampled from the same paragraphs, and many sections have no semantic tag
or class. This forces a model to learn the labels from page structure and each block's relative position.
"""

import random
import string
from collections.abc import Sequence
from html import escape

import numpy as np

from rotorlens.llm.html_blocks import PART_TAGS, PART_WORDS, Block, parse_text_blocks

# Sentinel prefix for main text blocks, stripped after parsing. It is a Unicode noncharacter, so real text never has it.
_MAIN_TEXT_MARKER = "\ufdd0"
_PARTS_BEFORE_ARTICLE = ("notice", "header", "menu", "form", "advert", "sidebar")
_PARTS_WITHIN_ARTICLE = (
    "advert",
    "sidebar",
    "form",
    "notice",
    "menu",
    "comments",
    "footer",
)
_PARTS_AFTER_ARTICLE = (
    "advert",
    "sidebar",
    "comments",
    "form",
    "menu",
    "footer",
    "notice",
)


class SyntheticPageGenerator:
    """Generates random labelled pages from a sample of paragraphs."""

    def __init__(self, paragraphs: Sequence[str], seed: int):
        self._paragraphs = [paragraph.split()[:150] for paragraph in paragraphs] or [
            ["text"] * 40
        ]
        self._random = random.Random(seed)
        self._naming, self._article_named = 1.0, True

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _text(self, max_words: int | None = None) -> str:
        words = self._random.choice(self._paragraphs)
        return escape(
            " ".join(words[: max_words and self._random.randint(1, max_words)])
        )

    def _links(self, max_words: int) -> str:
        links = [
            f"<a>{self._text(max_words)}</a>" for _ in range(self._random.randint(2, 6))
        ]
        if self._chance(0.3):
            return " | ".join(links)
        return f"<ul><li>{'<li>'.join(links)}</ul>"

    def _paragraph(self, max_words: int | None = None) -> str:
        return self._random.choice(
            ["<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "{}<br>"]
        ).format(self._text(max_words))

    def _wrap(self, part: str, content: str, named: bool) -> str:
        if named and part in PART_TAGS and self._chance(0.5):
            tag = PART_TAGS[part][0]
            return f"<{tag}>{content}</{tag}>"
        class_names = [
            "".join(self._random.choices(string.ascii_lowercase, k=6))
            for _ in range(self._random.randint(0, 2))
        ]
        return f'<div class="{" ".join([*class_names, *PART_WORDS[part][:named]])}">{content}</div>'

    def _boilerplate(self, part: str, named: bool) -> str:
        heading = f"<h3>{self._text(3)}</h3>" * self._chance(0.5)
        # Prose without semantic markup is only distinguishable outside an article that has it. Menus also appear inside.
        if (named or self._article_named and part != "menu") and self._chance(0.3):
            content = heading + "".join(
                self._paragraph() for _ in range(self._random.randint(1, 4))
            )
        elif (
            named
            and self._article_named
            and part in ("sidebar", "advert", "comments")
            and self._chance(0.12)
        ):
            content = f"<article><h1>{self._text(12)}</h1>{self._paragraph()}</article>"
        elif part == "menu":
            content = self._links(2)
        elif part == "header":
            title = self._random.choice(
                ["<h1>{}</h1>", "<a>{}</a>", "<div>{}</div>"]
            ).format(self._text(3))
            content = (
                title
                + self._paragraph(8) * self._chance(0.4)
                + self._links(2) * self._chance(0.6)
            )
        elif part == "sidebar" and self._chance(0.2):
            content = "".join(
                f"<a><h3>{self._text(8)}</h3>{self._paragraph()}</a>" for _ in range(3)
            )
        elif part == "sidebar":
            content = heading + self._links(8) + self._paragraph(20) * self._chance(0.3)
        elif part == "form":
            content = f"{heading}<label>{self._text(6)}</label><input><button>{self._text(2)}</button>"
        elif part == "comments":
            post_template = self._random.choice(
                ["<div>{}</div>", "<ul><li>{}</ul>", *["<article>{}</article>"] * named]
            )
            author_template = self._random.choice(
                ["<div><a>{}</a></div>", "<div>{}</div>", "<h4>{}</h4>", "{}<br>", ""]
            )
            posts = (
                author_template.format(self._text(3)) + self._paragraph(40)
                for _ in range(self._random.randint(1, 5))
            )
            content = heading + "".join(map(post_template.format, posts))
        else:
            content = self._paragraph(20) + self._random.choice(
                ["", "", f"<a>{self._text(3)}</a>", self._links(2)]
            )
        return self._wrap(part, content, named)

    def _main_block(self, template: str) -> str:
        if self._chance(0.75):
            link = f" <a>{self._text(4)}</a>" * self._chance(0.15)
            return template.format(_MAIN_TEXT_MARKER + self._text() + link)
        alt_template = self._random.choice(
            [
                "<h2>{short}</h2>",
                "<blockquote>{long}</blockquote>",
                "<blockquote><p>{long}</p></blockquote>",
                "<div>{long}</div>",
                "<section><h2>{short}</h2><p>{long}</p></section>",
                "<ul><li>{short}<li>{long}<li>{short}</ul>",
                "<table><tr><td>{short}<td>{short}<tr><td>{short}<td>{long}</table>",
            ]
        )
        return alt_template.format(
            short=_MAIN_TEXT_MARKER + self._text(6),
            long=_MAIN_TEXT_MARKER + self._text(),
        )

    def _article(self) -> str:
        template = self._random.choice(
            ["<p>{}</p>"] * 6
            + ["<div>{}</div>", "{}<br>", "<div><div><p>{}</div></div>"]
        )
        blocks = [
            self._main_block(template)
            for _ in range(self._random.choice([1, 2, 3, 5, 8, 14]))
        ]
        while self._chance(0.35):
            part = self._random.choice(_PARTS_WITHIN_ARTICLE)
            boilerplate = self._boilerplate(
                part, named=part != "menu" or self._chance(0.3)
            )
            blocks.insert(self._random.randint(0, len(blocks)), boilerplate)
        named, body = self._article_named, "".join(blocks)
        title = f"<h1>{_MAIN_TEXT_MARKER}{self._text(12)}</h1>" * self._chance(0.8)
        if named and self._chance(0.15):
            title = self._wrap("header", title, named)
        if self._chance(0.25):
            body = self._wrap("article", body, self._chance(self._naming))
        return (
            self._wrap("article", title + body, named)
            if named or self._chance(0.7)
            else title + body
        )

    def _surroundings(self, parts: Sequence[str], density: float) -> str:
        sampled_parts = [part for part in parts if self._chance(density)]
        if self._chance(0.3):
            self._random.shuffle(sampled_parts)
        return "".join(
            self._boilerplate(part, self._chance(self._naming))
            for part in sampled_parts
        )

    def page(self) -> tuple[list[Block], np.ndarray]:
        """Generate a page and return its blocks with boolean labels marking the main text."""
        self._naming = self._random.choice([1.0, 1.0, 0.7, 0.0])
        self._article_named = self._chance(max(self._naming, 0.5))
        density = self._random.choice([0.0, 0.2, 0.4, 0.4, 0.6, 0.6])
        article = "" if self._naming == 1 and self._chance(0.08) else self._article()
        if self._chance(0.2):
            article = self._wrap(
                "article",
                article
                + self._boilerplate(self._random.choice(_PARTS_AFTER_ARTICLE), True),
                True,
            )
        body = (
            self._surroundings(_PARTS_BEFORE_ARTICLE, density)
            + article
            + self._surroundings(_PARTS_AFTER_ARTICLE, density)
        )
        page_template = self._random.choice(
            ["<html><body>{}"] * 4
            + ["<html><body><div>{}", "<body><table><tr><td>{}", "{}"]
        )
        blocks = parse_text_blocks(page_template.format(body))
        labels = np.array(
            [block.text.startswith(_MAIN_TEXT_MARKER) for block in blocks], bool
        )
        return [
            block._replace(text=block.text.removeprefix(_MAIN_TEXT_MARKER))
            for block in blocks
        ], labels
