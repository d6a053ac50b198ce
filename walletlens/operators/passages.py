"""Render the result tables as text passages for question answering at client, sector and portfolio level.

Every figure is labelled with the model it comes from, and missing figures are reported explicitly.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from walletlens.domain import CLIENT_KEY, PILLAR_TITLES
from walletlens.functions.frames import (
    aggregate,
    add_columns,
    select_exprs,
    explode_variants,
)
from walletlens.functions.numbers import percent
from walletlens.functions.sql import case_when, map_lookup, quote
from walletlens.functions.text import (
    format_percent,
    concat_non_null,
    format_precise_rand,
    sentence,
)
from walletlens.operators import portfolio, wallet
from walletlens.operators.anomalies import RULE_ORDER
from walletlens.operators.ordering import with_group_row_number

TOPIC_KEY = ("scope", "subject", "theme")
WHOLE_PORTFOLIO = "the portfolio"

# The two estimates of a client's share disagree if one exceeds the other by more than this factor.
DISAGREEMENT_FACTOR = 2

_CAVEATS = {
    "moderate": "Its reliability is moderate: it rests on rand accounts and can be taken literally.",
    "low": "Its reliability is low: it rests on a global group's accounts and shows only a direction.",
    "insufficient": "Its reliability is insufficient: no revenue in rand is on record.",
}

# Each theme maps to (list title, ranking expression, remark template). A null ranking value excludes the client.
_LARGEST_GAPS_TITLE = "The largest gaps by the ML model"
_THEME_LIST_SPECS = {
    "priorities": (
        _LARGEST_GAPS_TITLE,
        "predicted_gap",
        "{predicted_gap} at a share of {predicted_share}",
    ),
    "overview": (_LARGEST_GAPS_TITLE, "predicted_gap", "{predicted_gap}"),
    "reliability": (
        "The largest flows in the top-down model whose benchmark cannot be taken literally",
        "if(top_down_reliability != 'moderate', total_internal_zar_m, NULL)",
        "{top_down_reliability}, {flow}",
    ),
    "anomalies": (
        "The most striking cases in the top-down model, outliers first",
        "100 * largest_deviation + findings",
        "{finding_names}",
    ),
    "data_gaps": (
        "The largest flows in the top-down model without a known wallet",
        "nvl2(unsized, unsized_flow, NULL)",
        "{unsized_flow}",
    ),
}


def build_client_facts(
    predictions: DataFrame, ranked_model: DataFrame, anomalies: DataFrame
) -> DataFrame:
    """Return one row per client name with both estimates, its rank, recommended pillar and benchmark anomalies."""
    ml_estimates = select_exprs(
        portfolio.aggregate_opportunities(predictions),
        "entity_name",
        predicted_flow="internal_zar_m",
        predicted_wallet="predicted_total_wallet_zar_m",
        predicted_gap="total_gap_zar_m",
        predicted_share="predicted_share_pct",
    )
    lead_pillars = select_exprs(
        portfolio.recommend_pillar(predictions),
        "entity_name",
        "pillar",
        lead_gap="predicted_gap_zar_m",
    )

    finding_name = f"replace(rule, '_', ' ') || coalesce(' in ' || {map_lookup('pillar', PILLAR_TITLES)}, '')"
    # Each wallet model row has at most one finding per rule and pillar.
    sorted_findings = f"sort_array(collect_list(struct({RULE_ORDER} AS place, pillar, {finding_name} AS name, detail)))"
    findings = aggregate(
        anomalies,
        CLIENT_KEY,
        findings="count(*)",
        largest_deviation="coalesce(max(abs(z_score)), 0D)",
        finding_names=f"array_join({sorted_findings}.name, ', ')",
        finding_details=f"array_join(transform({sorted_findings}, found -> '(' || found.name || ') ' || found.detail), ' ')",
    )
    wallet_is_null = {
        n: f"{wallet.pillar_columns(n)['wallet_zar_m']} IS NULL" for n in PILLAR_TITLES
    }
    benchmarks = add_columns(
        wallet.get_client_benchmarks(ranked_model).join(
            findings, list(CLIENT_KEY), "left"
        ),
        unsized=concat_non_null(
            ", ",
            *(
                f"if({wallet_is_null[n]}, {quote(title)}, NULL)"
                for n, title in PILLAR_TITLES.items()
            ),
        ),
        unsized_flow=" + ".join(
            f"if({wallet_is_null[n]}, internal_pillar{n}_zar_m, 0D)"
            for n in PILLAR_TITLES
        ),
    )
    return ml_estimates.join(lead_pillars, "entity_name").join(
        benchmarks, "entity_name", "full"
    )


def _render_template(template: str, fallback: str | None = None) -> str:
    """Return SQL that fills the template with client or group figures, using ``fallback`` if any of them is null."""
    amount_columns = (
        "predicted_gap",
        "predicted_wallet",
        "lead_gap",
        "unsized_flow",
        "literal_gap",
    )
    rendered = sentence(
        template,
        **{column: format_precise_rand(column) for column in amount_columns},
        flow=format_precise_rand("total_internal_zar_m"),
        top_down_gap=format_precise_rand("total_gap_zar_m"),
        predicted_share=format_percent("predicted_share"),
        top_down_share=format_percent("blended_share_pct"),
        lead=map_lookup("pillar", PILLAR_TITLES),
    )
    return f"coalesce({rendered}, {quote(fallback)})" if fallback else rendered


def build_client_passages(facts: DataFrame) -> DataFrame:
    """Build a ``passage`` per client and theme: the theme's answer, followed by both estimates and their caveats."""
    answers = {
        "overview": "NULL",
        "reliability": "NULL",
        "priorities": _render_template(
            "Lead with {lead}: the ML model puts its gap at {lead_gap}.",
            "No pillar stands out.",
        ),
        "anomalies": _render_template(
            "Anomalies in the top-down model: {findings}. {finding_details}",
            "No anomalies.",
        ),
        "data_gaps": case_when(
            {
                "top_down_reliability IS NULL": quote(
                    "Without recent flow, no pillar has a top-down wallet."
                )
            },
            otherwise=_render_template(
                "No published figure sizes {unsized}.",
                "Published figures size all three pillars.",
            ),
        ),
    }
    min_share, max_share = (
        f"{func}(predicted_share, blended_share_pct)" for func in ("least", "greatest")
    )
    agreement_cases = {
        "coalesce(predicted_gap, total_gap_zar_m) IS NULL": quote(
            "The data supports no conclusion on its wallet."
        ),
        "predicted_share + blended_share_pct IS NULL": "NULL",
        f"{max_share} > {DISAGREEMENT_FACTOR} * {min_share}": quote(
            "The two estimates disagree, so quote neither as a fact."
        ),
    }
    estimate_summary = concat_non_null(
        " ",
        _render_template(
            "The ML model predicts a share of {predicted_share} and a gap of {predicted_gap}.",
            "The ML model gives no prediction.",
        ),
        _render_template(
            "The top-down model gives a share of {top_down_share} and a gap of {top_down_gap},"
            " which is rank {opportunity_rank} in the portfolio.",
            "The top-down model gives no estimate.",
        ),
        f"coalesce({map_lookup('top_down_reliability', _CAVEATS)}, 'It has no benchmark for this client.')",
        case_when(agreement_cases, otherwise=quote("The two estimates broadly agree.")),
    )
    themes = (
        {
            "theme": quote(theme),
            "passage": f"concat_ws(' ', entity_name || ':', {answer}, standing)",
        }
        for theme, answer in answers.items()
    )
    return explode_variants(
        add_columns(facts, standing=estimate_summary),
        ["'client' AS scope", "entity_name AS subject"],
        themes,
    )


def _explode_groups(facts: DataFrame) -> DataFrame:
    groups = [
        {"scope": "'sector'", "subject": "sector"},
        {"scope": "'portfolio'", "subject": quote(WHOLE_PORTFOLIO)},
    ]
    return explode_variants(facts, ["*"], groups).filter("subject IS NOT NULL")


def build_group_passages(facts: DataFrame) -> DataFrame:
    """Build a ``passage`` and the ``list_title`` that follows it per theme, for each sector and for the portfolio."""
    totals = aggregate(
        _explode_groups(facts),
        ["scope", "subject"],
        clients="count(*)",
        predicted_share=percent("sum(predicted_flow)", "sum(predicted_wallet)"),
        predicted_wallet="sum(predicted_wallet)",
        predicted_gap="sum(predicted_gap)",
        literal_gap="sum(if(top_down_reliability = 'moderate', total_gap_zar_m, NULL))",
        flagged="count(findings)",
        findings="coalesce(sum(findings), 0)",
        incomplete="count(unsized)",
        unsized_flow="coalesce(sum(unsized_flow), 0D)",
        **{
            tier: f"count_if(top_down_reliability = {quote(tier)})"
            for tier in wallet.RELIABILITY_TIERS
        },
    )
    estimate_summary = concat_non_null(
        " ",
        _render_template(
            "The ML model gives the bank {predicted_share} of a {predicted_wallet} wallet,"
            " leaving {predicted_gap}.",
            "The ML model gives no prediction.",
        ),
        _render_template(
            "The top-down model leaves {literal_gap} at the {moderate} clients where it can be taken literally."
        ),
    )
    answers = {
        "overview": estimate_summary,
        "priorities": estimate_summary,
        "reliability": _render_template(
            "Of the top-down model's benchmarks, {moderate} rest on rand accounts and can be taken literally,"
            " {low} are of global groups and show only a direction, and {insufficient} lack a revenue."
        ),
        "anomalies": _render_template(
            "The top-down model shows anomalies for {flagged}, {findings} in all."
        ),
        "data_gaps": _render_template(
            "For {incomplete}, the top-down model cannot size flows of {unsized_flow} in all."
        ),
    }
    intro = sentence("Clients in {subject}: {clients}.")
    themes = (
        {
            "theme": quote(theme),
            "passage": f"concat_ws(' ', {intro}, {answer})",
            "list_title": quote(_THEME_LIST_SPECS[theme][0]),
        }
        for theme, answer in answers.items()
    )
    return explode_variants(totals, ["scope", "subject"], themes)


def rank_evidence(facts: DataFrame) -> DataFrame:
    """Rank the clients relevant to each theme within their sector and the portfolio, storing the rank in ``place``."""
    themes = (
        {
            "theme": quote(theme),
            "weight": weight_expr,
            "remark": _render_template(remark_template),
        }
        for theme, (_, weight_expr, remark_template) in _THEME_LIST_SPECS.items()
    )
    entries = explode_variants(
        _explode_groups(facts), ["scope", "subject", "entity_name"], themes
    ).filter("weight IS NOT NULL")
    return with_group_row_number(
        entries, TOPIC_KEY, [desc("weight"), "entity_name"], "place"
    )
