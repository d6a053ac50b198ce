"""Reconstruct chat dialogues from messages that quote each other, such as emails and forum posts.

Quoted passages are joined to the messages where they first appeared, which identifies each reply's parent. Replies are
then ordered into dialogues with the quotations stripped. Every step works on one row per message or passage, so a whole
conversation is never collected in one place.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, format_string, lit

from walletlens.functions.frames import (
    aggregate,
    add_columns,
    top_n_per_group,
    skew_join_totals,
    select_exprs,
)
from walletlens.llm.batches import apply_in_slices, sanitize_text
from walletlens.llm.quotes import parse_message
from walletlens.session import materialize, spool

CHATML_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"

_PARSED_MESSAGE_TYPE = "struct<body: string, quote_depth: int, passages: array<struct<passage: long, level: int, size: int>>>"
_PASSAGE_ARROW_TYPE = pa.struct(
    {"passage": pa.int64(), "level": pa.int32(), "size": pa.int32()}
)
_MESSAGE_ARROW_TYPE = pa.struct(
    {
        "body": pa.string(),
        "quote_depth": pa.int32(),
        "passages": pa.list_(_PASSAGE_ARROW_TYPE),
    }
)

# Uniquely identifies a message and sorts chronologically within a conversation.
_MESSAGE_KEY_EXPR = f"struct(conv_id, coalesce(turn, {2**63 - 1}) AS place, xxhash64(role, 0, text) AS content)"


def link_quotations(messages: DataFrame, template: str = CHATML_TEMPLATE) -> DataFrame:
    """Thread messages (``conv_id``, ``turn``, ``role``, ``text``) into dialogues, returning one row per message.

    Quotations are stripped from ``text``, and ``chat_text`` is the role and text formatted with ``template``.
    ``reply_to`` is the turn of the most-quoted earlier message in the conversation, at the shallowest quote level with
    a match; ties go to the latest message. The first reply to a message continues its dialogue at the next
    ``position``. Later replies, and messages with no matching quotation, start a new ``dialogue_id`` at position 0.

    Null text is treated as empty, a null role is rendered as "unknown", a null turn sorts last, and messages with a
    null ``conv_id`` form one conversation. Duplicate rows count once; different messages with the same turn are ordered
    by hash. No other columns are read, and empty input returns an empty result.
    """
    sanitized = messages.select(
        "conv_id", "turn", "role", sanitize_text("text").alias("text")
    )
    with_parsed = sanitized.withColumn(
        "parsed", apply_in_slices(_parse_messages, col("text"), _PARSED_MESSAGE_TYPE)
    )
    parsed = spool(
        select_exprs(with_parsed, "turn", "role", "parsed.*", message=_MESSAGE_KEY_EXPR)
    )

    replies = materialize(_find_reply_links(parsed))
    deduplicated = top_n_per_group(parsed.drop("passages"), ["message"], "turn")
    threaded = deduplicated.join(replies, "message", "left").join(
        _resolve_dialogue_positions(replies), "message", "left"
    )
    turns = select_exprs(
        threaded,
        "message.conv_id",
        "xxhash64(coalesce(opener, message)) AS dialogue_id",
        "coalesce(position, 0) AS position",
        "turn",
        f"nullif(original.place, {2**63 - 1}) AS reply_to",
        "quote_depth",
        "role",
        "body AS text",
    )
    return turns.withColumn(
        "chat_text", format_string(template, coalesce("role", lit("unknown")), "text")
    )


def _parse_messages(texts: pa.Array) -> pa.Array:
    return pa.array(
        [parse_message(text) for text in texts.to_pylist()], _MESSAGE_ARROW_TYPE
    )


def _find_reply_links(parsed: DataFrame) -> DataFrame:
    """Link each ``message`` that quotes an earlier message to its parent, ``original``."""
    passages = select_exprs(parsed, "message", "inline(passages)")
    occurrences = select_exprs(
        passages, "message", "level", "size", key="xxhash64(message.conv_id, passage)"
    )
    # Each passage has one original, so the join below yields at most one row per quotation, even for common passages.
    originals = aggregate(
        occurrences,
        ["key"],
        original="min(IF(level = 0, message, NULL))",
        quoted="count_if(level > 0)",
    )
    originals = materialize(originals.filter("original IS NOT NULL AND quoted > 0"))

    matches = skew_join_totals(
        occurrences.filter("level > 0"), originals, ["key"], "quoted"
    )
    earlier_matches = matches.filter(
        "original.conv_id <=> message.conv_id AND original < message"
    )
    candidates = aggregate(
        earlier_matches, ["message", "original", "level"], size="sum(size)"
    )
    return top_n_per_group(
        candidates, ["message"], "level, size DESC, original DESC"
    ).select("message", "original")


def _resolve_dialogue_positions(replies: DataFrame) -> DataFrame:
    """Find each first reply's dialogue root (``opener``) and its ``position`` in the dialogue by pointer jumping.

    Each iteration doubles the jump distance. Dialogues do not branch, so no two messages point to the same ancestor.
    """
    first_replies = aggregate(replies, ["original"], message="min(message)")
    state = materialize(
        select_exprs(
            first_replies, "message", opener="original", position="1L", arrived="false"
        )
    )
    while not state.filter("NOT arrived").isEmpty():
        ancestors = select_exprs(
            state, target="message", further="opener", steps="position", ends="arrived"
        )
        joined = add_columns(state, target="IF(arrived, message, opener)").join(
            ancestors, "target", "left"
        )
        next_state = select_exprs(
            joined,
            "message",
            "coalesce(further, opener) AS opener",
            "position + IF(arrived, 0, coalesce(steps, 0)) AS position",
            "coalesce(ends, true) AS arrived",
        )
        state = materialize(next_state)
    return state.drop("arrived")
