"""Tests for reconstructing message threads from quoted text. All messages are synthetic."""

import random
import textwrap

import pytest

from tests.builders import create_df, values
from tests.llm.samples import random_sentences
from walletlens.llm.quotes import parse_message
from walletlens.llm.threads import link_quotations

MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"


def quote_text(text):
    return textwrap.indent(text, "> ", lambda _: True)


def run_link_quotations(spark, *texts):
    messages_df = create_df(
        spark,
        MESSAGE_SCHEMA,
        [(1, turn, "user", text) for turn, text in enumerate(texts)],
    )
    return sorted(link_quotations(messages_df).collect(), key=lambda row: row.turn)


@pytest.mark.parametrize(
    "text, body, depth",
    [
        (
            "Fine.\r\n\r\nOn Monday, Ann wrote:\r\n\r\n> How?\r\n> > Hi\r\n>>> Hello",
            "Fine.",
            3,
        ),
        (
            "> one\nfirst\n\n> two\n\nsecond\n\n  indented",
            "first\n\nsecond\n\n  indented",
            1,
        ),
        (
            "Try:\n```\n>>> 1 + 1\n```\nas 2 > 1",
            "Try:\n```\n>>> 1 + 1\n```\nas 2 > 1",
            0,
        ),
        (
            "Agreed.\n-----Original Message-----\nFrom: Ann\nSubject: Plan\n\nShall we?\n> Maybe",
            "Agreed.",
            2,
        ),
        ("This is what she wrote:\nnothing", "This is what she wrote:\nnothing", 0),
        ("> only a quotation", "", 1),
    ],
)
def test_parse_message_strips_only_quoted_text(text, body, depth):
    assert parse_message(text)[:2] == (body, depth)


def test_links_trimmed_and_rewrapped_quotes_to_source_message(spark):
    rows = run_link_quotations(
        spark,
        "The build is red again. Who touched the linker flags?",
        "Lunch at noon?",
        "> who touched the\n> LINKER  flags\n\nI did.",
        "Yes.\n\n> Lunch at noon?",
        "> The build is red again.\n\nAs ever.",
        "> A mail that was lost.\n> > I did.\n\nWhy?",
        "> Nobody wrote this.\n\nOdd.",
    )
    assert [row.reply_to for row in rows] == [None, None, 0, 1, 0, 2, None]
    assert [row.position for row in rows] == [0, 0, 1, 1, 0, 2, 0]
    assert (
        rows[0].dialogue_id == rows[2].dialogue_id == rows[5].dialogue_id
        and len({r.dialogue_id for r in rows}) == 4
    )
    assert rows[5].chat_text == "<|im_start|>user\nWhy?<|im_end|>\n"


def test_nested_quotes_disambiguate_identical_replies(spark):
    rows = run_link_quotations(
        spark,
        "Tea?",
        "Cake?",
        "> Tea?\nYes.",
        "> Cake?\nYes.",
        "> > Cake?\n> Yes.\nWhich?",
    )
    assert [row.reply_to for row in rows] == [None, None, 0, 1, 3]


def test_reconstructs_random_thread_with_long_chain_and_high_fan_out(spark):
    rng = random.Random(5)
    parents = [
        None,
        *range(70),
        *[3] * 130,
        *(rng.randrange(turn) for turn in range(201, 300)),
    ]
    bodies = [random_sentences(rng, 2) for _ in parents]
    texts = []
    positions = []
    for turn, (parent, body) in enumerate(zip(parents, bodies)):
        texts.append(
            body
            if parent is None
            else f"{body}\n\nSomebody wrote:\n{quote_text(texts[parent])}"
        )
        positions.append(
            positions[parent] + 1 if turn and parents.index(parent) == turn else 0
        )
    rows = run_link_quotations(spark, *texts)
    assert [(row.reply_to, row.position, row.text) for row in rows] == list(
        zip(parents, positions, bodies)
    )


def brute_force_quotation_links(texts):
    passages_by_turn = [parse_message(text).passages for text in texts]
    for turn, passages in enumerate(passages_by_turn):
        candidates, seen = [], set()
        for earlier_turn, earlier_passages in enumerate(passages_by_turn[:turn]):
            new_passages = {
                passage for passage, level, _ in earlier_passages if level == 0
            } - seen
            seen |= new_passages
            if quoted := [
                (level, size)
                for passage, level, size in passages
                if level and passage in new_passages
            ]:
                min_level = min(quoted)[0]
                candidates.append(
                    (
                        -min_level,
                        sum(size for level, size in quoted if level == min_level),
                        earlier_turn,
                    )
                )
        yield max(candidates)[-1] if candidates else None


def test_reply_links_match_brute_force_with_repeated_sentences(spark):
    rng = random.Random(6)
    sentences = [random_sentences(rng, 1) for _ in range(250)]
    prefixes_by_turn = [
        rng.choices(["", "", "> ", "> ", "> > ", ">>> "], k=rng.randint(0, 6))
        for _ in range(200)
    ]
    texts = [
        "\n".join(prefix + rng.choice(sentences) for prefix in prefixes)
        for prefixes in prefixes_by_turn
    ]
    assert [row.reply_to for row in run_link_quotations(spark, *texts)] == list(
        brute_force_quotation_links(texts)
    )


def test_handles_nulls_duplicates_and_multiple_conversations(spark):
    messages = [(None, 0, None, "Hi."), (None, None, "user", "> Hi.\nHo.")]
    messages += [(1, 5, "user", "> Hi.\nHm."), (1, 5, None, None)]
    messages_df = create_df(spark, MESSAGE_SCHEMA, messages * 2).selectExpr(
        "*", "1 AS position", "2 AS message", "3 AS body"
    )
    assert values(
        link_quotations(messages_df), "conv_id", "turn", "reply_to", "position", "text"
    ) == [
        (None, None, 0, 1, "Ho."),
        (None, 0, None, 0, "Hi."),
        (1, 5, None, 0, ""),
        (1, 5, None, 0, "Hm."),
    ]
