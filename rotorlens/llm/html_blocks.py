"""Parse an HTML page into leaf blocks of visible text and build a feature vector for each block."""

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rotorlens.llm.hashing import hash_words
from rotorlens.llm.ragged import Texts, lengths_to_row_indices

# HTML element categories: inline, void (no content), and not rendered as text.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "body": {"head"},
}

# Tags and class/id/role keywords that identify each part of a page. All entries for a part share one feature.
PART_TAGS = {
    "article": ("article", "main"),
    "menu": ("nav", "menu"),
    "header": ("header",),
    "footer": ("footer",),
    "sidebar": ("aside",),
    "notice": ("dialog",),
    "form": ("form", "fieldset", "button", "label"),
}
PART_WORDS = {
    "article": ("article", "content", "entry", "main", "post", "story"),
    "menu": (
        "breadcrumb",
        "breadcrumbs",
        "menu",
        "nav",
        "navbar",
        "navigation",
        "pager",
        "pagination",
        "toolbar",
    ),
    "header": ("header", "masthead", "topbar"),
    "footer": ("colophon", "contentinfo", "copyright", "foot", "footer", "legal"),
    "sidebar": (
        "aside",
        "complementary",
        "rail",
        "related",
        "share",
        "side",
        "sidebar",
        "social",
        "tags",
        "widget",
    ),
    "notice": (
        "alert",
        "banner",
        "consent",
        "cookie",
        "cookies",
        "dialog",
        "gdpr",
        "modal",
        "notice",
        "popup",
    ),
    "advert": ("ad", "ads", "advert", "advertisement", "promo", "sponsor", "sponsored"),
    "form": ("form", "login", "newsletter", "search", "signup", "subscribe"),
    "comments": ("comment", "comments", "discussion", "replies", "reply", "respond"),
}
_LAYOUT_TAGS = (
    ("html", "head", "body"),
    ("div", "section", "center"),
    ("p",),
    ("h1",),
    ("h2", "h3", "h4", "h5", "h6"),
    ("ul", "ol", "dl"),
    ("li", "dd", "dt"),
    ("table", "thead", "tbody", "tfoot", "tr"),
    ("td", "th", "caption"),
    ("blockquote", "pre", "figure", "figcaption"),
)
_PART_BITS = {part: 1 << index for index, part in enumerate(PART_WORDS)}
_WORD_BITS = {
    word: _PART_BITS[part] for part, words in PART_WORDS.items() for word in words
}
_TAG_BITS = {
    tag: 1 << index
    for index, tags in enumerate(_LAYOUT_TAGS, len(_PART_BITS))
    for tag in tags
} | {tag: _PART_BITS[part] for part, tags in PART_TAGS.items() for tag in tags}
_ARTICLE = _PART_BITS["article"]
_HEADER = _PART_BITS["header"]
_BOILERPLATE = sum(_PART_BITS.values()) - _ARTICLE
_BLOCK_TAGS = frozenset(
    [*_TAG_BITS, *"address br details hgroup hr legend option summary".split()]
)
_CONTAINERS = frozenset(["", *"article body center div form html main section".split()])
_NAMED_SLOTS = len(_PART_BITS) + len(_LAYOUT_TAGS)
_PATH_SLOTS = 32
_WORD_SLOTS = 64
N_FEATURES = 2 * _PATH_SLOTS + _WORD_SLOTS + 6

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "tag-social" do not describe the element's own role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)-\S*")
# Keywords distinctive enough to match inside compound names such as "commentlist" or "topnav".
_STEM = re.compile(
    r"^ads(?!or)|advert|breadcrumb|comment(?!ar[yi]|at)|cookie|footer|newsletter|sidebar|menu$|nav$"
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integer strings with thousands of digits; eight digits already exceed the Unicode range.
_LONG_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


class Block(NamedTuple):
    """Text between two block tags. `path` is the bitmask of all enclosing elements, `parent` of the innermost.

    `in_densest` is true if the block is inside the element with the most non-link text directly below it.
    `beside_article` is true if the page's markup identifies an article but the block is not part of any article.
    """

    text: str
    path: int
    parent: int
    link_share: float
    levels_up: int
    levels_down: int
    in_densest: bool = False
    beside_article: bool = False


@dataclass(slots=True)
class _Element:
    """A parsed HTML element.

    `n_marks` counts the boilerplate elements on its path. `prose` is its text length, excluding nested boilerplate.
    """

    tag: str
    parent: "_Element | None"
    path: int
    own: int
    n_marks: int
    hidden: bool
    first_block: int
    density: float = 0
    prose: float = 0
    has_headline: bool = False

    def may_be_article(self) -> bool:
        is_plain_article = self.tag == "article" and not self.n_marks
        is_titled = self.has_headline and self.own & _ARTICLE
        return bool(
            self.prose and (self.tag == "main" or is_plain_article or is_titled)
        )


def get_part_mask(parts: Iterable[str]) -> int:
    """Return a path bitmask that matches any of the given page parts."""
    return sum(_PART_BITS[part] for part in parts)


@lru_cache(maxsize=4096)
def _word_bit(word: str) -> int:
    keyword = stem[0] if (stem := _STEM.search(word)) else word
    return _WORD_BITS.get(keyword) or 1 << _NAMED_SLOTS + zlib.crc32(word.encode()) % (
        _PATH_SLOTS - _NAMED_SLOTS
    )


def _element_bits(tag: str, attributes: dict[str, str | None]) -> int:
    bits = _TAG_BITS.get(tag, _TAG_BITS["div"])
    # Skip page-level classes such as "sidebar-left", which do not describe individual blocks.
    if attributes and tag not in _LAYOUT_TAGS[0]:
        names = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
        for word in map(
            str.lower, _NAME_WORD.findall(_MODIFIER_CLASS_PATTERN.sub("", names))
        ):
            bits |= _word_bit(word)
    return bits


class _BlockParser(HTMLParser):
    """Block parser that tolerates missing and unmatched end tags and takes constant time per tag at any depth."""

    def __init__(self) -> None:
        super().__init__()
        self._blocks: list[Block] = []
        self._homes: list[_Element] = []
        self._elements = [_Element("", None, 0, 0, 0, False, 0)]
        self._stack = self._elements.copy()
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_depth = self._n_linked = 0
        self._last_depth = self._lowest_depth = 1
        self._densest = 0.0, 0, 0

    def finish(self) -> list[Block]:
        self.close()
        self._end_block()
        while self._stack:
            self._close_element()
        if (article := self._article()) and article.n_marks:
            self._unmark_wrappers(article)
        _, start, end = self._densest
        return [
            Block(
                *block[:-2],
                start <= index < end,
                bool(article) and not block.path & _ARTICLE,
            )
            for index, block in enumerate(self._blocks)
        ]

    def _article(self) -> _Element | None:
        """Return the article candidate with the fewest boilerplate elements on its path, if any.

        A candidate inside boilerplate is only accepted if its text is longer than all non-boilerplate text combined.
        """
        candidates = filter(_Element.may_be_article, self._elements)
        best = min(
            candidates,
            key=lambda element: (element.n_marks, -element.prose),
            default=None,
        )
        return (
            best
            if best and (not best.n_marks or best.prose > self._elements[0].prose)
            else None
        )

    def _unmark_wrappers(self, wrapper: _Element) -> None:
        """Clear boilerplate bits on the article and its ancestors (a form, "content-sidebar-wrap", unclosed menu)."""
        while wrapper.parent:
            wrapper.own &= ~_BOILERPLATE
            wrapper = wrapper.parent
        for element in self._elements[1:]:
            element.path = element.parent.path | element.own
        # Text directly inside a wrapper, such as an unclosed advert, keeps its boilerplate bits.
        block_elements = zip(self._blocks, self._homes, strict=True)
        self._blocks = [
            block._replace(path=container.path | block.parent)
            for block, container in block_elements
        ]

    def _end_block(self) -> None:
        if not self._pieces:
            return
        raw = "".join(self._pieces)
        top = self._stack[-1]
        depth = len(self._stack)
        if text := " ".join(raw.split()):
            depth_changes = (
                self._last_depth - self._lowest_depth,
                depth - self._lowest_depth,
            )
            self._blocks.append(
                Block(
                    text, top.path, top.own, self._n_linked / len(raw), *depth_changes
                )
            )
            self._homes.append(top)
            self._last_depth = self._lowest_depth = depth
            # Paragraph text adds to the parent's density. Other text adds to its own element's, and half to the parent's.
            unlinked_length = len(text) * (1 - self._blocks[-1].link_share)
            for element, weight in zip(
                reversed(self._stack),
                (0, 1) if top.tag == "p" else (1, 0.5),
                strict=False,
            ):
                element.density += weight * unlinked_length
            top.has_headline |= top.tag == "h1"
            top.prose += unlinked_length * (top.tag != "h1")
        self._pieces, self._n_linked = [], 0

    def _close_element(self) -> str:
        if not self._stack[-1].hidden:
            self._end_block()
        element = self._stack.pop()
        self._open[element.tag] -= 1
        self._densest = max(
            self._densest, (element.density, element.first_block, len(self._blocks))
        )
        self._lowest_depth = min(self._lowest_depth, len(self._stack))
        if len(self._stack) < self._link_depth:
            self._link_depth = 0
        if element.parent and not element.own & _BOILERPLATE & ~_HEADER:
            element.parent.has_headline |= element.has_headline
            element.parent.prose += 0 if element.own & _HEADER else element.prose
        return element.tag

    def _stays_in_line(self, tag: str, attributes: dict[str, str | None]) -> bool:
        """Return whether to treat a tag as inline.

        Unknown elements and inline boilerplate elements count as blocks only when they appear between blocks.
        """
        if tag in _BLOCK_TAGS or self._open[tag]:
            return False
        if (
            self._pieces
            or self._stack[-1].tag in _BLOCK_TAGS
            and self._stack[-1].tag not in _CONTAINERS
        ):
            return True
        return tag in _INLINE and not _element_bits(tag, attributes) & _BOILERPLATE

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        hidden = (
            tag in _INVISIBLE
            or "hidden" in attributes
            or _HIDING_STYLE.search(attributes.get("style") or "")
        )
        if tag == "a" and (
            "href" in attributes or not attributes.keys() & {"name", "id"}
        ):
            self._link_depth = len(self._stack)
        if not hidden and self._stays_in_line(tag, attributes):
            return
        if tag in _BLOCK_TAGS and tag not in _VOID:
            while self._stack[-1].tag == "p" or self._stack[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_element()
        top = self._stack[-1]
        if not (hidden := bool(hidden) or top.hidden):
            self._end_block()
        if tag not in _VOID:
            bits = _element_bits(tag, attributes)
            n_marks = top.n_marks + bool(bits & _BOILERPLATE)
            self._elements.append(
                _Element(
                    tag, top, top.path | bits, bits, n_marks, hidden, len(self._blocks)
                )
            )
            self._stack.append(self._elements[-1])
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        elif tag in ("p", "br") and not self._stack[-1].hidden:
            self._end_block()
        while self._open[tag] and self._close_element() != tag:
            pass

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].hidden and (self._pieces or data.strip()):
            self._pieces.append(data)
            self._n_linked += len(data) * bool(self._link_depth)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(i, report)


def parse_text_blocks(html: str) -> list[Block]:
    """Return a page's text blocks in order, with entities decoded and whitespace collapsed. `<br>` ends a block."""
    parser = _BlockParser()
    parser.feed(_LONG_REFERENCE.sub(r"&#\1", html.removeprefix("\ufeff")))
    return parser.finish()


def vectorize_blocks(blocks: Sequence[Block]) -> np.ndarray:
    """Build per-block features: tag path, parent, hashed word frequencies, length, link density and tree position."""
    if not blocks:
        return np.zeros((0, N_FEATURES), np.float32)
    contents, paths, parents, link_shares, levels_up, levels_down, *flags = zip(
        *blocks, strict=True
    )
    structure = np.unpackbits(
        np.column_stack([paths, parents]).astype("<u4").view(np.uint8), axis=1
    )
    texts = Texts.of(pa.array(contents, pa.large_string())).lowered()
    words = texts.words()
    buckets = lengths_to_row_indices(words.counts) * _WORD_SLOTS + (
        hash_words(texts, words) % _WORD_SLOTS
    ).view(np.int64)
    counts = np.bincount(buckets, minlength=len(blocks) * _WORD_SLOTS).reshape(
        len(blocks), _WORD_SLOTS
    )
    scalars = (
        np.log(np.minimum(texts.lengths, 1000)) / 4 - 1,
        link_shares,
        *flags,
        *np.minimum([levels_up, levels_down], 4) / 2,
    )
    return np.hstack(
        [structure, counts / words.counts[:, None], np.column_stack(scalars)],
        dtype=np.float32,
    )
