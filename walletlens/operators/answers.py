"""Answer intent-labelled questions using the predictions, the benchmark and its anomalies."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from walletlens.domain import PILLAR_TITLES
from walletlens.functions.frames import (
    aggregate,
    add_columns,
    prefilter,
    select_exprs,
    salted_join,
    union_all,
    explode_variants,
)
from walletlens.functions.sql import case_when, map_lookup, quote
from walletlens.functions.text import (
    format_large_rand,
    format_rand,
    format_percent,
    sentence,
)
from walletlens.operators import portfolio
from walletlens.operators.anomalies import with_client_anomalies
from walletlens.operators.ordering import with_row_number

HELP_MESSAGE = (
    "Ask for the top opportunities, or name a client and ask for its predicted wallet, why its gap is so large, "
    "how reliable its benchmark is, which anomalies it has or which pillar to lead with."
)
ESCALATION_MESSAGE = "No client or known kind of question was recognised, so no figures are available; an analyst will reply."

_RANKING_COLUMNS = ("entity_name", "total_gap_zar_m", "predicted_share_pct")


@dataclass(frozen=True)
class ReplySpec:
    """Reply definition for a client-level intent. The first template in ``wordings`` with no null values is used."""

    finding: str
    amount: str | None
    wordings: tuple[str, ...]


_GAP_TEMPLATE = "The predicted gap of {entity_name} is {total_gap}."
_NO_GAP_TEMPLATE = "No predicted gap is available for {entity_name}."
_TIER_TEMPLATE = "The reliability of the top-down benchmark for {entity_name} is {top_down_reliability}."
_NO_TIER_TEMPLATE = "No top-down benchmark is available for {entity_name}."

REPLY_SPECS = {
    "prediction": ReplySpec(
        finding="largest_target",
        amount="largest_gap_zar_m",
        wordings=(
            "The models put the largest gap of {entity_name} in {largest_target}, at {largest_gap}.",
            _NO_GAP_TEMPLATE,
        ),
    ),
    "explain": ReplySpec(
        finding="largest_target",
        amount="total_gap_zar_m",
        wordings=(
            _GAP_TEMPLATE + " Its largest part is {largest_target}, at {largest_gap}.",
            _NO_GAP_TEMPLATE,
        ),
    ),
    "reliability": ReplySpec(
        finding="top_down_reliability",
        amount=None,
        wordings=(_TIER_TEMPLATE, _NO_TIER_TEMPLATE),
    ),
    "anomalies": ReplySpec(
        finding="anomalies",
        amount=None,
        wordings=(
            "Anomalies of {entity_name}: {anomalies}.",
            "No anomalies are on record for {entity_name}.",
        ),
    ),
    "recommend": ReplySpec(
        finding="string(pillar)",
        amount="predicted_gap_zar_m",
        wordings=(
            "With {entity_name}, lead with pillar {pillar} ({title}), whose gap is {pillar_gap}.",
            _NO_GAP_TEMPLATE,
        ),
    ),
    "summary": ReplySpec(
        finding="top_down_reliability",
        amount="total_gap_zar_m",
        wordings=tuple(
            f"{gap} {tier}"
            for gap in (_GAP_TEMPLATE, _NO_GAP_TEMPLATE)
            for tier in (_TIER_TEMPLATE, _NO_TIER_TEMPLATE)
        ),
    ),
}


def answer_questions(
    questions: DataFrame,
    clients: DataFrame,
    predictions: DataFrame,
    model: DataFrame,
    anomalies: DataFrame,
) -> DataFrame:
    """Answer every labelled question. ``clients`` lists the current clients, including unscored ones.

    Each distinct answer is computed once and joined to the matching questions. Materialize ``questions`` and
    ``predictions`` first; they are scanned more than once.
    """
    join_keys = ["intent", "subject"]
    keyed_questions = add_columns(
        questions, subject="if(intent = 'top', string(top_n), entity_name)"
    )
    requested_clients = clients.join(
        questions.select("entity_name").distinct(), "entity_name", "semi"
    )
    answers = union_all(
        [
            _build_top_n_answers(questions, predictions),
            _build_client_answers(requested_clients, predictions, model, anomalies),
        ]
    )
    # Salting replicates every answer, so first drop those that match no question.
    requested_answers = prefilter(answers, keyed_questions, ", ".join(join_keys))
    # The join keys are skewed: questions with a null subject bypass the join, and the rest are salted.
    answered = salted_join(
        keyed_questions.filter("subject IS NOT NULL"),
        requested_answers,
        join_keys,
        spread_by="question_id",
        how="left",
    )
    fallback_cases = {
        "intent = 'help'": quote(HELP_MESSAGE),
        "intent = 'unmatched'": quote(ESCALATION_MESSAGE),
        "intent = 'top'": quote("No opportunities are available to list."),
    }
    fallback = case_when(
        fallback_cases,
        otherwise=sentence("No figures are available for {entity_name}."),
    )
    return select_exprs(
        union_all([answered, keyed_questions.filter("subject IS NULL")]),
        "question_id",
        "intent",
        "entity_name",
        "intent = 'unmatched' AS escalate",
        "finding",
        "amount_zar_m",
        answer=f"coalesce(answer, {fallback})",
    )


def get_ranked_answer_figures(
    questions: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Return one row per top-N question and listed client, with its predicted gap, share and formatted ``line``."""
    share_expr = f"coalesce('a predicted share of ' || {format_percent('predicted_share_pct')}, 'no predicted share')"
    line_expr = sentence(
        "{position}. {entity_name}: a predicted gap of {gap}, with {share}.",
        gap=format_large_rand("total_gap_zar_m"),
        share=share_expr,
    )
    top_clients = _join_top_clients(
        select_exprs(questions, "question_id", "top_n"), predictions
    )
    return select_exprs(
        top_clients, "question_id", "position", *_RANKING_COLUMNS, line=line_expr
    )


def _join_top_clients(requests: DataFrame, predictions: DataFrame) -> DataFrame:
    """Join each request to the ``top_n`` clients with the largest predicted gaps, ranked by ``position``."""
    gaps = select_exprs(
        portfolio.aggregate_opportunities(predictions), *_RANKING_COLUMNS
    )
    ranked = with_row_number(gaps, [desc("total_gap_zar_m"), "entity_name"], "position")
    position_expr = f"explode(sequence(1L, least(top_n, {max(ranked.count(), 1)}L)))"
    return salted_join(
        add_columns(requests.filter("top_n > 0"), position=position_expr),
        ranked,
        ["position"],
        spread_by="*",
    )


def _build_top_n_answers(questions: DataFrame, predictions: DataFrame) -> DataFrame:
    """Build one answer per distinct ``top_n``. Each group collects only the clients listed in its answer."""
    top_clients = _join_top_clients(questions.select("top_n").distinct(), predictions)
    sorted_clients_expr = (
        "sort_array(collect_list(struct(position, entity_name, total_gap_zar_m)))"
    )
    return select_exprs(
        aggregate(top_clients, ["top_n"], listed=sorted_clients_expr),
        intent="'top'",
        subject="string(top_n)",
        finding="array_join(listed.entity_name, '; ')",
        amount_zar_m="aggregate(listed.total_gap_zar_m, 0D, (total, gap) -> total + gap)",
        answer=sentence(
            "The largest predicted gaps, {amount} in all: {finding}.",
            amount=format_rand("amount_zar_m"),
        ),
    )


def _build_client_answers(
    clients: DataFrame, predictions: DataFrame, model: DataFrame, anomalies: DataFrame
) -> DataFrame:
    """Build one answer per client and client-level intent."""
    enriched_clients = (
        with_client_anomalies(
            portfolio.benchmark_reliability(clients, model), anomalies
        )
        .join(portfolio.compute_gap_breakdown(predictions), "entity_name", "left")
        .join(portfolio.recommend_pillar(predictions), "entity_name", "left")
    )
    formatted = add_columns(
        enriched_clients,
        total_gap=format_rand("total_gap_zar_m"),
        largest_gap=format_rand("largest_gap_zar_m"),
        pillar_gap=format_rand("predicted_gap_zar_m"),
        title=map_lookup("pillar", PILLAR_TITLES),
    )
    reply_exprs = (
        {
            "intent": quote(intent),
            "finding": spec.finding,
            "amount_zar_m": spec.amount or "double(NULL)",
            "answer": f"coalesce({', '.join(map(sentence, spec.wordings))})",
        }
        for intent, spec in REPLY_SPECS.items()
    )
    return explode_variants(formatted, ["entity_name AS subject"], reply_exprs)
