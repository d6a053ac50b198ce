"""Retrieval-based answers to open-ended questions.

An answer contains the passage on the question's theme for each subject, a comparison if there are several subjects
and, for a sector or the portfolio, the requested number of ranked clients. If the subject is unclear, the answer
explains why and includes no figures.
"""

from pyspark.sql import DataFrame

from walletlens.functions.counts import WHOLE_NUMBER_PATTERN, parse_number
from walletlens.functions.frames import (
    aggregate,
    add_columns,
    select_exprs,
    salted_join,
    union_all,
)
from walletlens.functions.sql import case_when, quote
from walletlens.functions.text import extract_first_group, sentence
from walletlens.operators.comparisons import BLENDED, QUESTION_KEY
from walletlens.operators.intents import DEFAULT_TOP_COUNT
from walletlens.operators.passages import TOPIC_KEY, WHOLE_PORTFOLIO
from walletlens.operators.subjects import ParsedQuestions
from walletlens.session import materialize

DECLINED_MESSAGE = "This question cannot be answered as asked."
NO_COUNT_MESSAGE = f"No number of clients could be read from the question, so at most {DEFAULT_TOP_COUNT} are listed."

_NO_FACTS_TEMPLATE = (
    "{subject}: the ML model gives no prediction and the top-down model has no benchmark,"
    " so the data supports no conclusion."
)
_CLARIFICATION_TEMPLATES = {
    "ambiguous_client": "'{word}' fits several clients: {candidates}.",
    "unknown_sector": "'{word}' is not the name of a sector in the portfolio.",
    "unknown_word": "'{word}' is not the name of a known client or sector.",
    "no_subject": "It names no client, no sector and no theme of the portfolio.",
}

# Patterns for the requested number of clients, matched against lowercased text. A few modifiers may follow the number,
# but not words that start another clause, as in "for 2027 which clients".
_MODIFIER_WORDS_PATTERN = r"(?:\s+(?!(?:which|what|whose|the|our|these|for|in|and|or|are|do|did|were|have)\b)\w+){1,3}?"
_LIST_NOUN_PATTERN = r"\s+(?:client|name|compan|account|opportunit|gap|priorit)"
COUNT_PATTERNS = (
    rf"\b(?:top|first|best|largest|biggest)[\s-]*({WHOLE_NUMBER_PATTERN})",
    rf"\b({WHOLE_NUMBER_PATTERN})\s+(?:client|name|compan|account)",
    rf"\b(?!20[1-9][0-9]\b)({WHOLE_NUMBER_PATTERN})(?:\s+of\s+(?:our|the))?(?:{_MODIFIER_WORDS_PATTERN})??{_LIST_NOUN_PATTERN}",
)


def answer_open_questions(
    parsed: ParsedQuestions,
    passages: DataFrame,
    evidence: DataFrame,
    comparisons: DataFrame,
) -> DataFrame:
    """Return one row per parsed question with its ``theme``, an ``answered`` flag and the ``answer``.

    ``passages`` and ``evidence`` come from the ``passages`` module. Both are read twice, so materialize them first.
    """
    question_cols = (*QUESTION_KEY, "theme", "declined")
    verdicts = (
        comparisons.filter(f"pillar = {quote(BLENDED)}")
        .select(*QUESTION_KEY, "verdict")
        .distinct()
    )
    answer_parts = [
        select_exprs(
            parsed.questions,
            *question_cols,
            part_no="0",
            words=f"IF(declined, {quote(DECLINED_MESSAGE)}, NULL)",
        ),
        add_columns(
            _join_subject_replies(
                parsed.questions.filter("NOT declined"), passages, evidence
            ),
            part_no="1",
        ),
        select_exprs(verdicts, *QUESTION_KEY, part_no="2", words="verdict"),
        add_columns(_format_clarifications(parsed), part_no="3"),
    ]
    # collect_list is bounded: a question only has parts for what its own text mentions.
    return aggregate(
        union_all(answer_parts),
        QUESTION_KEY,
        theme="max(theme)",
        answered="NOT bool_or(declined)",
        answer="array_join(sort_array(collect_list(struct(part_no, words))).words, '\n')",
    )


def parse_requested_count(text: str) -> str:
    """Parse the number of clients requested in ``text`` as a double, or null if none is found."""
    matches = (
        f"nullif({extract_first_group(f'lower({text})', pattern)}, '')"
        for pattern in COUNT_PATTERNS
    )
    return parse_number(f"coalesce({', '.join(matches)})")


def _join_subject_replies(
    questions: DataFrame, passages: DataFrame, evidence: DataFrame
) -> DataFrame:
    subjects = select_exprs(
        add_columns(questions, asked=parse_requested_count("text")),
        *QUESTION_KEY,
        "theme",
        "asked",
        "inline(about)",
    )
    requests = add_columns(
        materialize(subjects).fillna(WHOLE_PORTFOLIO, ["subject"]),
        wanted=f"IF(scope = 'client', 0D, coalesce(asked, {DEFAULT_TOP_COUNT}))",
    )
    join_keys = [*TOPIC_KEY, "wanted"]
    replies = _build_replies(requests.select(*join_keys).distinct(), passages, evidence)
    truncation_note = f"IF(asked IS NULL AND is_cut, {quote(NO_COUNT_MESSAGE)}, NULL)"
    reply_text = f"concat_ws(' ', coalesce(reply, {sentence(_NO_FACTS_TEMPLATE)}), {truncation_note})"
    return select_exprs(
        salted_join(requests, replies, join_keys, spread_by="question_id", how="left"),
        *QUESTION_KEY,
        words=reply_text,
    )


def _build_replies(
    requests: DataFrame, passages: DataFrame, evidence: DataFrame
) -> DataFrame:
    """Build the ``reply`` for each distinct request. Each aggregation group contains only the clients to be listed."""
    group_sizes = select_exprs(evidence.filter("place = 1"), *TOPIC_KEY, "group_size")
    list_requests = requests.filter("wanted > 0").join(group_sizes, list(TOPIC_KEY))
    ranks = select_exprs(
        list_requests,
        *TOPIC_KEY,
        "wanted",
        place="explode(sequence(1L, bigint(least(wanted, group_size))))",
    )
    item_text = sentence("{place}. {entity_name} ({remark})")
    client_lists = aggregate(
        ranks.join(evidence, [*TOPIC_KEY, "place"]),
        [*TOPIC_KEY, "wanted", "group_size"],
        shown="count(*)",
        listed=f"array_join(sort_array(collect_list(struct(place, {item_text} AS item))).item, '; ')",
    )
    matched_requests = requests.join(passages, list(TOPIC_KEY)).join(
        client_lists, [*TOPIC_KEY, "wanted"], "left"
    )
    list_text = sentence("{list_title} ({shown} of {group_size}): {listed}.")
    empty_list_text = "IF(wanted > 0, 'No client qualifies for a list, so the data supports no conclusion on any.', NULL)"
    reply_text = f"concat_ws(' ', passage, coalesce({list_text}, {empty_list_text}))"
    return select_exprs(
        matched_requests,
        *TOPIC_KEY,
        "wanted",
        reply=reply_text,
        is_cut="shown < group_size",
    )


def _format_clarifications(parsed: ParsedQuestions) -> DataFrame:
    """Format a clarification message for each unresolved subject. Candidates are aggregated once per distinct word."""
    candidate_lists = aggregate(
        parsed.candidates,
        ["word"],
        candidates="array_join(sort_array(collect_list(candidate)), '; ')",
    )
    messages = {
        f"reason = {quote(reason)}": sentence(template)
        for reason, template in _CLARIFICATION_TEMPLATES.items()
    }
    return select_exprs(
        parsed.doubts(candidate_lists), *QUESTION_KEY, words=case_when(messages)
    )
