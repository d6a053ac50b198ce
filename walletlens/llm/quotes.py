"""Parse a message into its unquoted body and the hashed passages at each quote level."""

import re
from collections import defaultdict
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

_QUOTE_PREFIX = re.compile(r"(?:[ \t]*>)*")
_ATTRIBUTION = re.compile(
    r"\b(?:wrote|writes|said|schrieb\b.{0,200}|a écrit|escribió)\s?:\s*$"
)
_FORWARDED = re.compile(r"\s*-{2,}+\s*original message\s*-{2,}\s*$", re.IGNORECASE)
_FORWARDED_HEADER = re.compile(r"\s*(?:from|sent|date|to|cc|subject):", re.IGNORECASE)
_PASSAGE_END = re.compile(r"[.!?](?:\s|$)|[。！？]|\n\n")
_PUNCTUATION = re.compile(r"[^\w\s]+")


class Passage(NamedTuple):
    """The hash, quote level and length of a normalised passage. Level 0 is unquoted, 1 quoted, 2 quoted twice."""

    passage: int
    level: int
    size: int


class Message(NamedTuple):
    """A parsed message: its body with quotes removed, its maximum quote depth, and its passages."""

    body: str
    quote_depth: int
    passages: list[Passage]


def parse_message(text: str) -> Message:
    """Parse a message into its body, quote depth and hashed passages.

    Passages are sentences, so a quote still matches after being trimmed or re-wrapped. Case, punctuation and whitespace
    are ignored. An extra passage covers a whole level together with the level it quotes, to distinguish identical
    replies (such as "Yes") to different messages.
    """
    lines_by_level = group_lines_by_quote_level(text)
    sentences = {
        level: _split_sentences(lines) for level, lines in lines_by_level.items()
    }
    passages = {
        _make_passage(sentence, level)
        for level in sentences
        for sentence in sentences[level]
    }
    for level in (0, 1):
        if sentences.get(level) and sentences.get(level + 1):
            passages.add(
                _make_passage(
                    " ".join([*sentences[level], ">", *sentences[level + 1]]), level
                )
            )
    return Message(
        "\n".join(lines_by_level.get(0, ())).strip("\n"),
        max(lines_by_level),
        sorted(passages),
    )


def group_lines_by_quote_level(text: str) -> dict[int, list[str]]:
    """Group lines by quote level, stripping quote prefixes and adding a blank line where another level interrupts.

    A level starts with ``>`` at the beginning of a line outside fenced code, or with an "Original Message" separator,
    which quotes everything after it. Attribution lines ("... wrote:") and the headers after a separator are dropped.
    """
    lines_by_level: dict[int, list[str]] = defaultdict(list, {0: []})
    previous_level = forward_depth = 0
    in_code = in_headers = False
    for line in text.replace("\r\n", "\n").split("\n"):
        prefix = "" if in_code else _QUOTE_PREFIX.match(line)[0]
        line = line[len(prefix) :].strip() if prefix else line.rstrip()
        if not prefix and line.lstrip().startswith("```") and line.count("```") == 1:
            in_code = not in_code
        if not (prefix or in_code) and _FORWARDED.match(line):
            forward_depth = forward_depth + 1
            in_headers = True
            continue
        if in_headers := in_headers and bool(_FORWARDED_HEADER.match(line)):
            continue

        level = forward_depth + prefix.count(">")
        if level != previous_level and not line:
            continue
        if level != previous_level:
            _close_text_run(
                lines_by_level[previous_level], introduces_quote=level > previous_level
            )
        lines_by_level[level].append(line)
        previous_level = level
    return lines_by_level


def _close_text_run(lines: list[str], introduces_quote: bool) -> None:
    while lines and not lines[-1]:
        lines.pop()
    if lines and introduces_quote and _ATTRIBUTION.search(lines[-1]):
        lines.pop()
    if lines and lines[-1]:
        lines.append("")


def _split_sentences(lines: list[str]) -> list[str]:
    sentences = _PASSAGE_END.split("\n".join(lines).casefold())
    return [
        " ".join(words)
        for sentence in sentences
        if (words := _PUNCTUATION.sub(" ", sentence).split())
    ]


def _make_passage(normalised: str, level: int) -> Passage:
    return Passage(
        xxh3_64_intdigest(normalised.encode()) - 2**63, level, len(normalised)
    )
