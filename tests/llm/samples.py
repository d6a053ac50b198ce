"""Synthetic test texts and brute-force reference implementations."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.builders import create_df

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "sul",
    "té",
    "vo",
    "zan",
    "pi",
    "dor",
    "ne",
    "üb",
)
WORDS = [
    first + second + third
    for first in _SYLLABLES
    for second in _SYLLABLES
    for third in ("", *_SYLLABLES)
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "It's  we'll\n\n they'RE 'r",
    "a<|endoftext|> <|endoftext|><|endoftext",
    "日本語のテキスト。😀\xa0\x00\x1c\x85 ½ ٣",
    "a" * 20_000,
    "word " * 5_000,
]


def words(rng: random.Random, count: int) -> list[str]:
    """Return ``count`` random words."""
    return rng.choices(WORDS, k=count)


def random_sentences(rng: random.Random, num_sentences: int) -> str:
    """Return a text of ``num_sentences`` random sentences."""
    return " ".join(
        f"{' '.join(words(rng, rng.randint(4, 14))).capitalize()}."
        for _ in range(num_sentences)
    )


def replace_random_words(
    rng: random.Random, original: Sequence[str], num_replacements: int
) -> list[str]:
    """Return a copy of ``original`` with random words substituted at ``num_replacements`` positions."""
    positions = rng.sample(range(len(original)), num_replacements)
    return [
        rng.choice(WORDS) if i in positions else word for i, word in enumerate(original)
    ]


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, "doc_id long, text string", enumerate(texts))


def reference_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
