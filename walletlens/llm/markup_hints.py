"""Features from a block's enclosing elements: whether it is boilerplate, and whether it is inside the article.

Names such as ``content-sidebar-wrap`` or ``social-policy`` are often misleading, so hints are classifier features
rather than hard rules.
"""

import re
from collections.abc import Iterable, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np

# Boilerplate levels: ambiguous or clearly marked. Elements not marked as boilerplate have level 0.
DOUBTFUL, PLAIN = 0.5, 1.0

# A block's position: inside the article, outside it, or unknown because the page does not mark its article.
INSIDE, BESIDE, UNMARKED = 1, -1, 0

BOILERPLATE_ELEMENTS = {
    "aside",
    "button",
    "dialog",
    "footer",
    "form",
    "label",
    "menu",
    "nav",
    "select",
}

# Common keywords in class, id and role attributes: boilerplate-only terms, boilerplate terms that also occur in
# ordinary text, article terms and generic layout terms.
_BOILERPLATE_WORDS = set(
    "ad advert advertisement breadcrumb comment complementary contentinfo cookie footer masthead modal nav navbar "
    "newsletter pagination popup promo sidebar signup sponsored subscribe topbar widget".split()
)
_AMBIGUOUS_WORDS = set(
    "advertising banner consent copyright foot header menu navigation notice related replies reply share sharing "
    "social sponsor".split()
)
_ARTICLE_WORDS = set("article content entry main post story".split())
_LAYOUT_WORDS = set(
    "area bar block body bottom box button container form icon inner item left link list media outer page panel "
    "primary reader right secondary section site slot text top user wrap wrapper".split()
)
_KNOWN_WORDS = _BOILERPLATE_WORDS | _AMBIGUOUS_WORDS | _ARTICLE_WORDS | _LAYOUT_WORDS
_KNOWN_WORD = f"(?:({'|'.join(sorted(_KNOWN_WORDS, reverse=True))})s?)"
_COMPOUND = re.compile(f"{_KNOWN_WORD}{_KNOWN_WORD}?{_KNOWN_WORD}?")

# Modifiers such as "has-sidebar", "tag-social" or "comments-open" describe the page, not the element.
_MODIFIER_NAME = re.compile(
    r"^(?:has|with|without|no|tag|category)[-_]|[-_](?:open|closed|enabled|disabled|free)$"
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")


class MarkupHint(NamedTuple):
    """Signals derived from an element's tag and attributes.

    ``furniture`` is the boilerplate level. ``landmark`` marks an article identified by tag or role, not class or id.
    """

    furniture: float
    may_wrap_page: bool
    article: bool
    landmark: bool


class HintedElement(NamedTuple):
    """An element's hint and the half-open range of blocks ``[first, end)`` that it encloses."""

    hint: MarkupHint
    first: int
    end: int
    holds_headline: bool


@lru_cache(maxsize=1024)
def hint_of(tag: str, attributes: str, in_article: bool) -> MarkupHint:
    """Return the markup hint for an element.

    Inside an article, "header" is not a boilerplate keyword, and a form is not treated as a possible page wrapper.
    """
    attrs = {
        key: "".join(value) for key, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", ""):
        return MarkupHint(PLAIN, False, False, False)
    if "main" in (tag, attrs.get("role")):
        return MarkupHint(0, False, True, True)

    raw_names = [
        ("tag", tag),
        *(
            (key, name)
            for key in ("class", "id", "role")
            for name in attrs.get(key, "").split()
        ),
    ]
    tokenized_names = [
        (key, _words(name))
        for key, name in raw_names
        if not _MODIFIER_NAME.search(name)
    ]
    ambiguous_words = _AMBIGUOUS_WORDS - {"header"} if in_article else _AMBIGUOUS_WORDS
    name_level = max(
        _boilerplate_level(words, ambiguous_words, is_id=key == "id")
        for key, words in tokenized_names
    )
    level = PLAIN if tag in BOILERPLATE_ELEMENTS else name_level
    is_article = level < PLAIN and any(
        _ARTICLE_WORDS.intersection(words) for _, words in tokenized_names
    )
    may_wrap_page = level == DOUBTFUL or (
        tag == "form" and name_level < PLAIN and not in_article
    )
    return MarkupHint(level, may_wrap_page, is_article, is_article and tag == "article")


def compute_hint_features(
    elements: Sequence[HintedElement], non_link_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each block's boilerplate level and position relative to the article, given its non-link word count.

    The boilerplate hint of a possible wrapper is ignored if it contains over two thirds of the likely article text.
    """

    def get_block_mask(selected_elements: Iterable[HintedElement]) -> np.ndarray:
        depth_deltas = [0] * (len(non_link_words) + 1)
        for element in selected_elements:
            depth_deltas[element.first] += 1
            depth_deltas[element.end] -= 1
        return np.cumsum(depth_deltas)[:-1] > 0

    def may_be_wrapper(element: HintedElement) -> bool:
        return element.hint.may_wrap_page or element.holds_headline

    flagged = [element for element in elements if element.hint.furniture]
    content_words = non_link_words * ~get_block_mask(
        element for element in flagged if not may_be_wrapper(element)
    )
    landmark_words = content_words * get_block_mask(
        element for element in elements if element.hint.landmark
    )
    cum_words = [
        0,
        *np.cumsum(landmark_words if landmark_words.any() else content_words).tolist(),
    ]
    boilerplate = [
        e
        for e in flagged
        if not (
            may_be_wrapper(e)
            and 3 * (cum_words[e.end] - cum_words[e.first]) > 2 * cum_words[-1]
        )
    ]
    is_boilerplate = get_block_mask(
        element for element in boilerplate if element.hint.furniture == PLAIN
    )

    # Trust the article markup only if it contains the headline or over a quarter of the remaining non-link words.
    in_article = get_block_mask(element for element in elements if element.hint.article)
    remaining_words = non_link_words * ~is_boilerplate
    in_headline_landmark = get_block_mask(
        element
        for element in elements
        if element.hint.landmark and element.holds_headline
    )
    is_trusted = (
        remaining_words @ in_headline_landmark > 0
        or 4 * (remaining_words @ in_article) > remaining_words.sum()
    )
    article_position = np.where(in_article, INSIDE, BESIDE if is_trusted else UNMARKED)
    return (
        np.where(is_boilerplate, PLAIN, DOUBTFUL * get_block_mask(boilerplate)),
        article_position,
    )


def _words(name: str) -> list[str]:
    """Tokenize a name, singularizing known words and splitting compounds such as "commentlist"."""
    token_matches = (
        (token, _COMPOUND.fullmatch(token)) for token in re.findall("[a-z]+", name)
    )
    return [
        word
        for token, match in token_matches
        for word in (match.groups() if match else [token])
        if word
    ]


def _boilerplate_level(
    words: list[str], ambiguous_words: set[str], is_id: bool
) -> float:
    """Return the boilerplate level of a tokenized name. ``PLAIN`` requires a keyword as the first or last word.

    An id containing unknown words is often generated from a heading, so it is at most ``DOUBTFUL``.
    """
    keywords = _BOILERPLATE_WORDS | ambiguous_words
    if keywords.isdisjoint(words):
        return 0
    if _KNOWN_WORDS.issuperset(words):
        return PLAIN if words[0] in keywords or words[-1] in keywords else DOUBTFUL
    return (
        PLAIN
        if not is_id and (words[0] in _BOILERPLATE_WORDS or words[-1] in keywords)
        else DOUBTFUL
    )
