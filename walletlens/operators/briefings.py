"""Generate client briefing notes and anomaly explanations for bankers from the top-down benchmark.

Text is rendered from templates using table values. A sentence with a missing value is omitted or replaced, so every
quoted number passes the audit in ``verification``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from walletlens.domain import CLIENT_KEY, PILLAR_TITLES, PILLARS
from walletlens.functions.frames import (
    aggregate,
    add_columns,
    top_n_per_group,
    select_exprs,
)
from walletlens.functions.sql import case_when, map_lookup, quote
from walletlens.functions.text import (
    format_fixed,
    format_percent,
    concat_non_null,
    format_precise_rand,
    sentence,
)
from walletlens.operators.anomalies import RULE_ORDER, with_peer_scores
from walletlens.operators.notes import extract_client_name
from walletlens.operators.wallet import pillar_columns

_TIER_CAVEATS = {
    "low": "The client reports in a foreign currency as a global group, so read these amounts as a direction only.",
    "insufficient": "No revenue in rand is on record, so there is no blended estimate.",
}
_MULTIPLE_IDENTITIES_TEMPLATE = "The ledgers hold {model_rows} ids, spellings or sectors of this name; one is shown here."


@dataclass(frozen=True)
class RuleInterpretation:
    """An anomaly rule's classification (``finding``, ``limitation`` or ``research_gap``), likely cause and action."""

    classification: str
    likely_cause: str
    action: str


RULE_INTERPRETATIONS = {
    "proxy_breakdown": RuleInterpretation(
        "limitation",
        "The proxy is too small for this kind of business, as when a year's flow is set against year-end balances.",
        "Do not quote the share or treat the account as fully won; size this pillar with the client.",
    ),
    "wallet_unavailable": RuleInterpretation(
        "research_gap",
        "The company does not disclose the figures behind this pillar, or they were not matched to its ledger name.",
        "Check the name match, then ask for the figures, starting with the clients that have the largest flow.",
    ),
    "reliability_insufficient": RuleInterpretation(
        "limitation",
        "No group revenue was found, or its currency has no exchange rate, so the main pillar cannot be sized.",
        "Obtain the group's annual financial statements, and use the predicted wallet until then.",
    ),
    "scale_mismatch_low_reliability": RuleInterpretation(
        "limitation",
        "Worldwide group figures are set against local flows, which inflates the gap beyond what one bank could win.",
        "Keep these gaps out of targets and totals, and look for the local subsidiary's own accounts.",
    ),
    "statistical_outlier_high": RuleInterpretation(
        "finding",
        "The bank is probably the client's main bank, unless the published figures understate its activity.",
        "Defend the relationship, and find out what won it so that it can be repeated with peers.",
    ),
    "statistical_outlier_low": RuleInterpretation(
        "limitation",
        "The client does most of its banking elsewhere, or much of its business lies beyond the bank's reach.",
        "Find out who holds the business, and open with the pillar that has the largest gap.",
    ),
}


def _pillar_summary_expr(pillar: int) -> str:
    internal_col, wallet_col, share_col, gap_col = pillar_columns(pillar).values()
    template_args = {
        "title": quote(PILLAR_TITLES[pillar]),
        "internal": format_precise_rand(internal_col),
        "wallet": format_precise_rand(wallet_col),
        "share": format_percent(share_col),
        "gap": format_precise_rand(gap_col),
    }
    templates = {
        f"{wallet_col} IS NULL": "In {title} we handled {internal}; no published figure sizes that wallet.",
        f"{gap_col} < 0": "In {title} we handled {internal}, above the {wallet} estimate, which is therefore too small.",
        f"{share_col} IS NULL": "In {title} the published figures show no business.",
        "true": "In {title} we hold {share} of {wallet}, leaving {gap}.",
    }
    return case_when(
        {
            condition: sentence(template, **template_args)
            for condition, template in templates.items()
        }
    )


def build_briefing_notes(ranked_model_df: DataFrame) -> DataFrame:
    """Build a Markdown section for each client in the ranked wallet model, with its position, next step and caveats.

    Rows are deduplicated by heading to avoid contradictory notes. Each note uses the row that the audit checks it
    against: the best-ranked row, preferring those whose name matches the heading exactly.
    """
    with_heading_df = add_columns(
        ranked_model_df, heading=extract_client_name("entity_name")
    )
    counts_df = aggregate(with_heading_df, ["heading"], model_rows="count(*)")
    clients_df = top_n_per_group(
        with_heading_df, ["heading"], "entity_name != heading, opportunity_rank"
    ).join(counts_df, "heading")

    gap_cols = {n: pillar_columns(n)["gap_zar_m"] for n in PILLARS}
    lead_pillar = case_when(
        {
            f"{gap} > 0 AND {gap} = greatest({', '.join(gap_cols.values())})": f"{n}"
            for n, gap in gap_cols.items()
        }
    )

    overall_summary = sentence(
        "Overall we hold {share} of an estimated {wallet} wallet, a gap of {gap}.",
        share=format_percent("blended_share_pct"),
        wallet=format_precise_rand("total_wallet_zar_m"),
        gap=format_precise_rand("total_gap_zar_m"),
    )
    next_step = sentence(
        "Next step: lead with {title}, the largest gap.",
        title=map_lookup("lead_pillar", PILLAR_TITLES),
    )
    body_exprs = (
        overall_summary,
        *map(_pillar_summary_expr, PILLARS),
        map_lookup("top_down_reliability", _TIER_CAVEATS),
        f"if(data_vintage_flag = 'stale', {sentence('The published figures date from {fiscal_year}.')}, NULL)",
        f"if(model_rows > 1, {sentence(_MULTIPLE_IDENTITIES_TEMPLATE)}, NULL)",
        f"coalesce({next_step}, 'Next step: ask for current accounts, as no pillar shows a known gap.')",
    )
    note = sentence(
        "## {opportunity_rank}. {entity_name}\n*Sector: {sector} | Reliability: {top_down_reliability}*\n\n{body}\n",
        body=f"concat_ws(' ', {', '.join(body_exprs)})",
    )
    return select_exprs(
        clients_df,
        "opportunity_rank",
        *CLIENT_KEY,
        "top_down_reliability",
        lead_pillar=lead_pillar,
        note=note,
    )


def _interpretation_expr(field_name: str) -> str:
    return map_lookup(
        "rule",
        {
            rule: getattr(interpretation, field_name)
            for rule, interpretation in RULE_INTERPRETATIONS.items()
        },
    )


def triage_anomalies(anomalies_df: DataFrame, ranked_model_df: DataFrame) -> DataFrame:
    """Return each finding with its ``category``, supporting metrics and an ``explanation`` citing only those metrics."""
    share_cases = {f"pillar = '{n}'": pillar_columns(n)["share_pct"] for n in PILLARS}
    findings_df = select_exprs(
        anomalies_df.join(with_peer_scores(ranked_model_df), list(CLIENT_KEY)),
        *CLIENT_KEY,
        "pillar",
        "rule",
        f"{_interpretation_expr('classification')} AS category",
        "opportunity_rank",
        "top_down_reliability",
        "observed",
        "baseline",
        share_pct=case_when(share_cases, otherwise="blended_share_pct"),
        peer_count="if(z_score IS NULL, NULL, peer_count)",
        peer_std_pct="if(z_score IS NULL, NULL, peer_deviation)",
    )

    amount_exprs = {
        "observed": format_precise_rand("observed"),
        "baseline": format_precise_rand("baseline"),
    }
    peer_comparison = sentence(
        "the {peer_count} clients of its tier average {mean}, with a deviation of {deviation} points",
        mean=format_percent("baseline"),
        deviation=format_fixed("peer_std_pct", 1),
    )
    comparison_cases = {
        "peer_count IS NOT NULL": peer_comparison,
        "pillar = 'blended'": sentence(
            "the gap of {observed} is in the top quarter, from {baseline} up",
            **amount_exprs,
        ),
        "baseline IS NULL": sentence(
            "the bank handled {observed}, but the wallet is unknown", **amount_exprs
        ),
        "true": sentence(
            "the bank handled {observed} against an estimated wallet of {baseline}",
            **amount_exprs,
        ),
    }
    share_expr = sentence("the share is {share}", share=format_percent("share_pct"))
    explanation = sentence(
        "{entity_name} (rank {opportunity_rank}), {where}: {figures}. {cause}{action}",
        where=f"coalesce({map_lookup('pillar', PILLAR_TITLES)}, 'overall')",
        figures=f"coalesce({concat_non_null('; ', share_expr, case_when(comparison_cases))}, 'there is no estimate')",
        cause=_interpretation_expr("likely_cause"),
        action=f"if(category = 'finding', ' ' || {_interpretation_expr('action')}, '')",
    )
    return add_columns(findings_df, explanation=explanation)


def explain_anomalies(anomalies_df: DataFrame, quoted_cases: int) -> DataFrame:
    """Summarize each triggered rule: counts, interpretation, action and its ``quoted_cases`` most severe examples."""
    counts_df = aggregate(
        anomalies_df,
        ["rule"],
        finding_count="count(*)",
        client_count="count(DISTINCT entity_name)",
    )

    scored_df = add_columns(
        anomalies_df, mildness="-abs(coalesce(z_score, observed, 0D))"
    )
    most_severe_df = top_n_per_group(
        scored_df,
        ["rule"],
        "mildness, entity_name, entity_id, sector, pillar",
        quoted_cases,
    )
    example_expr = sentence(
        "{entity_name} ({where}): {detail}",
        where="if(pillar = 'blended', pillar, 'pillar ' || pillar)",
    )
    examples_df = aggregate(
        most_severe_df,
        ["rule"],
        cases=f"sort_array(collect_list(struct(mildness, entity_name, {example_expr} AS example)))",
    )

    return select_exprs(
        counts_df.join(examples_df, "rule"),
        f"int({RULE_ORDER}) AS rule_no",
        *counts_df.columns,
        **{
            field_name: _interpretation_expr(field_name)
            for field_name in ("classification", "likely_cause", "action")
        },
        example_clients="array_join(array_distinct(cases.entity_name), '; ')",
        explanation=sentence(
            "## {title} — {kind}\n\nFindings: {finding_count}. Clients affected: {client_count}. {likely_cause}\n\n"
            "- {examples}\n\nWhat to do: {action}\n",
            title="initcap(replace(rule, '_', ' '))",
            kind="replace(classification, '_', ' ')",
            examples="array_join(cases.example, '\n- ')",
        ),
    )
