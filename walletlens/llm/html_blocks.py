"""Parse HTML into a flat list of text blocks without building a DOM. Malformed markup never raises an error."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import numpy as np

from walletlens.llm.markup_hints import (
    BOILERPLATE_ELEMENTS,
    HintedElement,
    MarkupHint,
    hint_of,
    compute_hint_features,
)

_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCK_ELEMENTS = _HEADINGS.union(
    BOILERPLATE_ELEMENTS,
    "address article blockquote caption center dd details div dl dt fieldset figcaption figure header".split(),
    "legend li main ol p pre section summary table td th tr ul".split(),
)
_CLOSED_BY_SIBLING = {"dd", "dt", "li", "td", "th", "tr"}

# Thai, Lao, Burmese, Khmer, Japanese and Chinese are written without spaces, so count two characters as one word.
_UNSPACED_SCRIPT = re.compile(
    r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]{2}"
)

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<unseen>script|style|title|textarea|noscript|template|iframe|svg)(?=[\s/>])
             (?:[^>]*+(?<=/)>|.*?(?:</(?P=unseen)\s*>|\Z))
           | (?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?)*+)>?
           | [!?][^>]*>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# No valid code point has this many digits, and Python raises an error when parsing an integer with thousands of digits.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Block(NamedTuple):
    """The text between two block-level tags and its markup hints. Entities are decoded and whitespace is collapsed."""

    text: str
    words: int
    link_words: int
    is_heading: bool
    furniture: float
    article: int


def extract_text_blocks(html: str) -> list[Block]:
    """Return the visible, non-blank text blocks of a page in document order."""
    builder, position = _BlockBuilder(), 0
    html = _OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html)
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            builder.write(html[position : markup.start()])
        position = markup.end()
        if markup["closing"]:
            builder.close(markup["name"].lower())
        elif markup["name"]:
            builder.open(markup["name"].lower(), markup["attributes"])
    builder.write(html[position:])
    return builder.finish()


class _OpenElement(NamedTuple):
    name: str
    hint: MarkupHint
    blocks_before: int
    headlines_before: int


class _BlockBuilder:
    """Accumulates text into blocks and records the range of blocks that each hinted element encloses."""

    def __init__(self) -> None:
        self._blocks: list[tuple[str, int, int, bool]] = []
        self._elements: list[HintedElement] = []
        self._open = [_OpenElement("", MarkupHint(0, False, False, False), 0, 0)]
        self._open_counts = Counter({"": 1})
        self._open_articles = self._headlines = self._link_words = 0
        self._parts: list[str] = []
        self._in_link = False

    def write(self, escaped_text: str) -> None:
        self._parts.append(text := unescape(escaped_text))
        if self._in_link:
            self._link_words += len(text.split()) + _count_unspaced_words(text)

    def open(self, name: str, attributes: str) -> None:
        if name in _BLOCK_ELEMENTS:
            self._end_block()
            if self._open[-1].name == "p" and name not in ("button", "label", "select"):
                self.close("p")
            if self._open[-1].name == name and name in _CLOSED_BY_SIBLING:
                self.close(name)
            hint = hint_of(name, attributes, self._open_articles > 0)
            self._open.append(
                _OpenElement(name, hint, len(self._blocks), self._headlines)
            )
            self._open_counts[name] += 1
            self._open_articles += hint.article
            self._headlines += name in ("h1", "main")
        elif name == "a":
            self._in_link = "href" in attributes.lower()
        elif name == "br":
            self._parts.append(" ")
        elif name == "hr":
            self._end_block()

    def close(self, name: str) -> None:
        if name in _BLOCK_ELEMENTS:
            self._end_block()
            self._in_link = False
            remaining = self._open_counts[name] - 1
            while self._open_counts[name] > max(remaining, 0):
                self._close_innermost()
        elif name == "a":
            self._in_link = False

    def finish(self) -> list[Block]:
        self._end_block()
        while self._open:
            self._close_innermost()
        non_link_words = np.array(
            [words - link_words for _, words, link_words, _ in self._blocks], np.int64
        )
        hints = zip(
            *(
                column.tolist()
                for column in compute_hint_features(self._elements, non_link_words)
            )
        )
        return [Block(*block, *hint) for block, hint in zip(self._blocks, hints)]

    def _close_innermost(self) -> None:
        name, hint, first_block, headlines_before = self._open.pop()
        self._open_counts[name] -= 1
        self._open_articles -= hint.article
        if any(hint):
            self._elements.append(
                HintedElement(
                    hint,
                    first_block,
                    len(self._blocks),
                    self._headlines > headlines_before,
                )
            )

    def _end_block(self) -> None:
        if self._parts and (tokens := "".join(self._parts).split()):
            text = " ".join(tokens)
            word_count = len(tokens) + _count_unspaced_words(text)
            self._blocks.append(
                (
                    text,
                    word_count,
                    min(self._link_words, word_count),
                    self._open[-1].name in _HEADINGS,
                )
            )
        self._parts, self._link_words = [], 0


def _count_unspaced_words(text: str) -> int:
    return 0 if text.isascii() else len(_UNSPACED_SCRIPT.findall(text))
