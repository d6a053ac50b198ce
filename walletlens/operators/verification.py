"""Verify the figures and reliability tiers quoted in prose against the wallet model."""

import sys

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from walletlens.domain import CURRENT_YEAR, PILLARS
from walletlens.functions.frames import (
    aggregate,
    add_columns,
    select_exprs,
    salted_join,
    union_all,
    explode_variants,
)
from walletlens.functions.sql import case_when, double_literal, quote
from walletlens.functions.text import extract_first_group
from walletlens.operators.notes import CLAIM_KEY, SECTION_KEY, extract_claims
from walletlens.operators.wallet import BLENDED_COLUMNS, pillar_columns

# Figures in prose are rounded, so a claim matches a fact if it is within either tolerance.
RELATIVE_TOLERANCE = 0.015
ABSOLUTE_TOLERANCE = 0.5

TIER_CLAIM_PATTERN = r"Reliability:\s*([A-Za-z]+)"


def build_reference_facts(
    benchmarks: DataFrame, panel: DataFrame, year: int = CURRENT_YEAR
) -> DataFrame:
    """Return each client's reference values: its benchmark figures and its foreign revenue percentage in ``year``."""

    def fact_exprs(column: str) -> dict[str, str]:
        claim_type = "rand_zar_m" if "zar_m" in column else "percent"
        return {
            "fact": quote(column),
            "claim_type": quote(claim_type),
            "fact_value": column,
        }

    model_columns = [
        column for pillar in PILLARS for column in pillar_columns(pillar).values()
    ] + list(BLENDED_COLUMNS)
    facts = [
        explode_variants(benchmarks, ["entity_name"], map(fact_exprs, model_columns)),
        explode_variants(
            panel.filter(f"fiscal_year = {year}"),
            ["entity_name"],
            [fact_exprs("foreign_revenue_pct")],
        ),
    ]
    return union_all(facts).filter("fact_value IS NOT NULL")


def within_tolerance_expr(claim: str, fact: str) -> str:
    """Return a SQL predicate for whether the claim is within tolerance of the fact. A zero fact matches only zero."""
    error = f"abs({claim} - {fact})"
    is_close = f"{error} / abs({fact}) <= {double_literal(RELATIVE_TOLERANCE)} OR {error} <= {double_literal(ABSOLUTE_TOLERANCE)}"
    return f"if({fact} = 0, abs({claim}) < 1e-6, {is_close})"


def _matches_any_expr(facts: str) -> str:
    return f"coalesce(exists({facts}, fact -> {within_tolerance_expr('stated_value', 'fact')}), false)"


def _tolerance_bucket_expr(value: str) -> str:
    """Return SQL for a value's bucket on a scale that, like the tolerance, is linear near zero and logarithmic beyond.

    A bucket is wider than the one-sided tolerance of any value in it, but narrower than the two-sided interval.
    """
    crossover = ABSOLUTE_TOLERANCE / RELATIVE_TOLERANCE
    scaled = f"sign({value}) * asinh(least(abs({value}), {double_literal(sys.float_info.max)}) / {double_literal(crossover)})"
    return f"floor({scaled} / {double_literal(1.2 * RELATIVE_TOLERANCE)})"


def flag_portfolio_matches(
    claims: DataFrame, facts: DataFrame, flag_column: str
) -> DataFrame:
    """Append ``flag_column``, which is true if any client has a fact of the claim's type within tolerance of it.

    The values matching a claim form an interval that extends at most into the adjacent buckets and is too wide to fit
    inside one. If it contains any fact, it therefore contains the min or max of one of three buckets. The result is
    exact, although each claim is compared with at most seven values.
    """
    bucketed = add_columns(
        facts, own_band=_tolerance_bucket_expr("fact_value"), is_zero="fact_value = 0"
    )
    bucket_bounds = aggregate(
        bucketed,
        ["claim_type", "own_band", "is_zero"],
        edges="array(min(fact_value), max(fact_value))",
    )
    replicated_bounds = add_columns(
        bucket_bounds, band="explode(array(own_band - 1, own_band, own_band + 1))"
    )
    bucket_lookup = aggregate(
        replicated_bounds,
        ["claim_type", "band"],
        nearby="array_distinct(flatten(collect_list(edges)))",
    )
    # All finite doubles span fewer than 80,000 buckets, which bounds the broadcast regardless of the number of facts.
    joined = add_columns(claims, band=_tolerance_bucket_expr("stated_value")).join(
        broadcast(bucket_lookup), ["claim_type", "band"], "left"
    )
    return select_exprs(
        joined, *claims.columns, **{flag_column: _matches_any_expr("nearby")}
    )


def verify_answers(sections: DataFrame, facts: DataFrame) -> DataFrame:
    """Return each numeric claim in the worked answers, marked ``verified`` if it matches any fact in the portfolio."""
    claims = extract_claims(sections.filter("kind = 'answers'")).drop("kind")
    return flag_portfolio_matches(claims, facts, "verified")


def find_unmatched_briefings(sections: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Return the briefing sections that cannot be audited because their heading matches no wallet model client."""
    briefings = select_exprs(
        sections.filter("kind = 'briefing'"), *SECTION_KEY, "section_no"
    )
    return briefings.join(
        select_exprs(benchmarks, heading="entity_name"), "heading", "left_anti"
    )


def verify_briefings(
    sections: DataFrame, benchmarks: DataFrame, facts: DataFrame
) -> DataFrame:
    """Verify each numeric and tier claim in the briefings of known clients, and report the scope it matched in.

    Briefings compare a client with its peers, so a percentage may also match any other client's blended share.
    """
    tiers = select_exprs(
        benchmarks, heading="entity_name", actual_tier="top_down_reliability"
    )
    briefings = sections.filter("kind = 'briefing'")
    claims = union_all(
        [_verify_figures(briefings, facts), _extract_tier_claims(briefings)]
    )
    audit = add_columns(
        salted_join(claims, tiers, ["heading"], spread_by="note_id"),
        match_scope="coalesce(figure_scope, if(stated_tier = actual_tier, 'client', 'none'))",
    )
    value_columns = (
        "stated_value",
        "stated_tier",
        "if(claim_type = 'tier', actual_tier, NULL) AS actual_tier",
    )
    return select_exprs(
        audit,
        *CLAIM_KEY,
        *value_columns,
        "match_scope != 'none' AS verified",
        "match_scope",
    )


def _verify_figures(briefings: DataFrame, facts: DataFrame) -> DataFrame:
    # A client has at most twelve facts per type, so the collected lists stay small.
    client_facts = aggregate(
        facts,
        ["entity_name AS heading", "claim_type"],
        own_facts="collect_list(fact_value)",
    )
    claims = flag_portfolio_matches(
        extract_claims(briefings),
        facts.filter("fact = 'blended_share_pct'"),
        "of_a_peer",
    )
    scope = case_when(
        {_matches_any_expr("own_facts"): "'client'", "of_a_peer": "'portfolio'"},
        otherwise="'none'",
    )
    joined = salted_join(
        claims,
        client_facts,
        ["heading", "claim_type"],
        spread_by="note_id, claim_no",
        how="left",
    )
    return select_exprs(joined, *CLAIM_KEY, "stated_value", figure_scope=scope)


def _extract_tier_claims(briefings: DataFrame) -> DataFrame:
    stated_tier = f"lower({extract_first_group('body', TIER_CLAIM_PATTERN)})"
    claims = select_exprs(
        briefings,
        *SECTION_KEY,
        claim_type="'tier'",
        claim_no="1",
        stated_tier=stated_tier,
    )
    return claims.filter("stated_tier != ''")


def summarize_verification(audit: DataFrame, kind: str) -> DataFrame:
    """Return a verdict per section: ``PASS`` if all its figures are verified. Tier mismatches are reported separately."""
    counts = aggregate(
        audit,
        SECTION_KEY,
        numeric_claims="count_if(claim_type != 'tier')",
        verified_claims="count_if(claim_type != 'tier' AND verified)",
        tier_mismatch="bool_or(if(claim_type = 'tier', NOT verified, NULL))",
    )
    verdict = case_when(
        {"verified_claims < numeric_claims": "'REVIEW'", "numeric_claims > 0": "'PASS'"}
    )
    return select_exprs(
        counts,
        *SECTION_KEY,
        f"{quote(kind)} AS kind",
        "numeric_claims",
        "verified_claims",
        f"{verdict} AS verdict",
        "tier_mismatch",
    )
