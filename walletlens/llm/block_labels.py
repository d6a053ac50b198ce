"""Training data for the main-text decision tree: ``page``, the ``Block`` fields and ``is_main``, in page order."""

import csv
import random
from collections import defaultdict
from collections.abc import Iterable, Iterator
from importlib.resources import files
from itertools import groupby
from operator import itemgetter

import pyarrow as pa

from walletlens.llm.html_blocks import Block, extract_text_blocks
from walletlens.llm.markup_hints import BESIDE, DOUBTFUL, INSIDE, PLAIN, UNMARKED

type Part = list[dict[str, str]]


def labels_from_pages(pages: Iterable[tuple[str, str]]) -> pa.Table:
    """Label the blocks of a few (HTML, main text) sample pages, to adapt the decision tree to their sites."""
    rows = []
    for page_id, (html, main_text) in enumerate(pages):
        expected_text = " ".join(main_text.split()) + " "
        offset = 0
        for block in extract_text_blocks(html):
            is_main = expected_text.startswith(f"{block.text} ", offset)
            offset += is_main * (len(block.text) + 1)
            rows.append({"page": page_id, **block._asdict(), "is_main": is_main})
    return pa.Table.from_pylist(rows)


def generate_seed_labels(num_pages: int = 1500) -> pa.Table:
    """Generate deterministic synthetic pages from the hand-labeled block types in ``page_parts.csv``.

    For each block type, the CSV defines its page zone, its word count and link density ranges, and its boilerplate
    hints both inside a marked-up article and on a page without article markup.
    """
    parts_by_zone: dict[str, list[Part]] = defaultdict(list)
    with files(__package__).joinpath("page_parts.csv").open() as csv_file:
        for (zone, _), block_specs in groupby(
            csv.DictReader(csv_file), itemgetter("zone", "part")
        ):
            parts_by_zone[zone].append(list(block_specs))
    rng = random.Random(0)
    return pa.Table.from_pylist(
        [
            {"page": page_id, **row}
            for page_id in range(num_pages)
            for row in _generate_synthetic_page(rng, parts_by_zone)
        ]
    )


def _generate_synthetic_page(
    rng: random.Random, parts_by_zone: dict[str, list[Part]]
) -> Iterator[dict]:
    outer_hint = rng.choice([BESIDE, BESIDE, UNMARKED, UNMARKED, INSIDE])
    article_zones = (
        ["opening", *rng.choices(["story", "inset"], [3, 1], k=rng.randint(0, 4))]
        if rng.random() < 0.9
        else []
    )
    for zone in (
        ["top"] * rng.randint(0, 2)
        + article_zones
        + ["bottom"] * rng.randint(0, 1)
        + ["end"] * rng.randint(0, 1)
    ):
        article_hint = (
            INSIDE if zone in article_zones and outer_hint != UNMARKED else outer_hint
        )
        hints_column = (
            "hints_on_bare_page" if article_hint == UNMARKED else "hints_in_article"
        )
        part = rng.choice(
            [part for part in parts_by_zone[zone] if part[0][hints_column]]
        )
        boilerplate_hint = float(
            rng.choice(
                [0, DOUBTFUL, PLAIN]
                if article_hint == BESIDE
                else part[0][hints_column].split()
            )
        )
        for block_spec in part:
            min_words = int(block_spec["fewest_words"])
            max_words = int(block_spec["most_words"])
            for _ in range(rng.randint(1, int(block_spec["most_repeats"]))):
                word_count = round(min_words * (max_words / min_words) ** rng.random())
                link_word_count = round(
                    word_count
                    * rng.uniform(
                        float(block_spec["least_links"]),
                        float(block_spec["most_links"]),
                    )
                )
                block = Block(
                    block_spec["block"],
                    word_count,
                    link_word_count,
                    block_spec["is_heading"] == "1",
                    boilerplate_hint,
                    article_hint,
                )
                yield {**block._asdict(), "is_main": block_spec["is_main"] == "1"}
