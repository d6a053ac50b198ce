"""Rule-based anomaly detection that flags wallet model rows for review."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from walletlens.domain import CLIENT_KEY, PILLARS
from walletlens.functions.frames import (
    aggregate,
    aggregate_with_total,
    add_columns,
    select_exprs,
    explode_variants,
)
from walletlens.functions.numbers import percent
from walletlens.functions.sql import array, case_when, double_literal, quote
from walletlens.functions.text import (
    format_fixed,
    format_rand,
    format_percent,
    sentence,
)
from walletlens.operators.quantiles import exact_quantiles
from walletlens.operators.profiling import QUANTILE_ACCURACY
from walletlens.operators.wallet import RELIABILITY_TIERS, pillar_columns

SCALE_QUANTILE = 0.75
OUTLIER_DEVIATIONS = 1.5

_PEER_COLUMNS = ("peer_count", "peer_deviation")
_PEER_MEAN_TEMPLATE = "the mean of {baseline_share} among its tier's {peer_count} clients; a deviation is {deviation} points."

# Message template for each rule. The order here determines how a client's findings are listed.
RULES = {
    "proxy_breakdown": "The bank handled {observed_rand}, {excess} the estimated wallet of {baseline_rand}.",
    "wallet_unavailable": "The bank handled {observed_rand}, but no published figure sizes this pillar's wallet.",
    "reliability_insufficient": "Without a published revenue in rand there is no blended wallet, share or gap.",
    "scale_mismatch_low_reliability": (
        "The gap of {observed_rand} is among the largest ({baseline_rand} and up), but rests on global group figures."
    ),
    "statistical_outlier_high": "The share of {observed_share} is {z} deviations above "
    + _PEER_MEAN_TEMPLATE,
    "statistical_outlier_low": "The share of {observed_share} is {z} deviations below "
    + _PEER_MEAN_TEMPLATE,
}
RULE_ORDER = f"array_position({array(map(quote, RULES))}, rule)"

# Columns that identify a finding by client name.
FINDING_SCHEMA = {"entity_name": "string", "rule": "string", "pillar": "string"}
DETAILED_FINDING_SCHEMA = {
    **FINDING_SCHEMA,
    **dict.fromkeys((*CLIENT_KEY, "detail"), "string"),
    "z_score": "double",
}


def _build_finding_exprs(
    rule: str,
    condition: str,
    pillar: int | str = "blended",
    observed: str = "NULL",
    baseline: str = "NULL",
    z: str = "NULL",
) -> dict[str, str]:
    return {
        "pillar": quote(str(pillar)),
        "rule": f"if({condition}, {quote(rule)}, NULL)",
        "observed": f"double({observed})",
        "baseline": f"double({baseline})",
        "z_score": f"double({z})",
    }


def _build_pillar_rules(pillar: int) -> list[dict[str, str]]:
    internal_col, wallet_col, _, _ = pillar_columns(pillar).values()
    return [
        _build_finding_exprs(
            "proxy_breakdown",
            f"gap_flag_pillar{pillar} = 'exceeds_proxy'",
            pillar,
            internal_col,
            wallet_col,
        ),
        _build_finding_exprs(
            "wallet_unavailable", f"{wallet_col} IS NULL", pillar, internal_col
        ),
    ]


def _build_blended_rules(
    gap_threshold: str, z_threshold: float
) -> list[dict[str, str]]:
    is_scale_mismatch = (
        f"top_down_reliability = 'low' AND total_gap_zar_m >= {gap_threshold}"
    )
    outlier_kwargs = {
        "observed": "blended_share_pct",
        "baseline": "peer_mean",
        "z": "peer_z",
    }
    return [
        _build_finding_exprs(
            "reliability_insufficient", "top_down_reliability = 'insufficient'"
        ),
        _build_finding_exprs(
            "scale_mismatch_low_reliability",
            is_scale_mismatch,
            observed="total_gap_zar_m",
            baseline=gap_threshold,
        ),
        _build_finding_exprs(
            "statistical_outlier_high",
            f"peer_z > {double_literal(z_threshold)}",
            **outlier_kwargs,
        ),
        _build_finding_exprs(
            "statistical_outlier_low",
            f"peer_z < {double_literal(-z_threshold)}",
            **outlier_kwargs,
        ),
    ]


def with_peer_scores(model_df: DataFrame) -> DataFrame:
    """Add the reliability tier's row count, mean share and sample standard deviation, and each row's z-score."""
    has_variance = "min(blended_share_pct) < max(blended_share_pct)"
    peer_stats_df = aggregate(
        model_df,
        ["top_down_reliability"],
        peer_count="count(*)",
        peer_mean="avg(blended_share_pct)",
        peer_deviation=f"if({has_variance}, stddev_samp(blended_share_pct), NULL)",
    )
    # There are three tiers, so the broadcast has at most three rows.
    joined_df = model_df.join(broadcast(peer_stats_df), "top_down_reliability", "left")
    return add_columns(
        joined_df, peer_z="try_divide(blended_share_pct - peer_mean, peer_deviation)"
    )


def detect_anomalies(
    model_df: DataFrame,
    scale_quantile: float = SCALE_QUANTILE,
    z_threshold: float = OUTLIER_DEVIATIONS,
) -> DataFrame:
    """Return one row per client, pillar and triggered rule. Materialize ``model_df`` first; it is scanned repeatedly."""
    gap_threshold = double_literal(
        *exact_quantiles(model_df, ["total_gap_zar_m"], scale_quantile)
    )
    rules = [
        rule for pillar in PILLARS for rule in _build_pillar_rules(pillar)
    ] + _build_blended_rules(gap_threshold, z_threshold)
    findings_df = explode_variants(
        with_peer_scores(model_df), [*CLIENT_KEY, *_PEER_COLUMNS], rules
    ).filter("rule IS NOT NULL")
    template_args = {
        "observed_rand": format_rand("observed"),
        "baseline_rand": format_rand("baseline"),
        "observed_share": format_percent("observed"),
        "baseline_share": format_percent("baseline"),
        "z": format_fixed("abs(z_score)", 2),
        "deviation": format_fixed("peer_deviation", 1),
        "excess": f"coalesce({format_percent(percent('observed', 'baseline'))} || ' of', 'more than')",
    }
    detail_cases = {
        f"rule = {quote(rule)}": sentence(template, **template_args)
        for rule, template in RULES.items()
    }
    return add_columns(findings_df, detail=case_when(detail_cases)).drop(*_PEER_COLUMNS)


def sort_for_review(anomalies_df: DataFrame, ranked_model_df: DataFrame) -> DataFrame:
    """Sort findings by rule (outliers by reliability tier instead), then by pillar and opportunity rank."""
    ranks_df = select_exprs(
        ranked_model_df, *CLIENT_KEY, "opportunity_rank", "top_down_reliability"
    )
    tier_order = (
        f"array_position({array(map(quote, RELIABILITY_TIERS))}, top_down_reliability)"
    )
    sort_key = expr(f"if(z_score IS NULL, {RULE_ORDER}, {len(RULES)} + {tier_order})")
    sorted_df = anomalies_df.join(ranks_df, list(CLIENT_KEY)).orderBy(
        sort_key, "pillar", "opportunity_rank"
    )
    return sorted_df.select(anomalies_df.columns)


def approximate_scale_mismatch(
    model_df: DataFrame, scale_quantile: float = SCALE_QUANTILE
) -> DataFrame:
    """Return ``low``-reliability clients, flagging gaps at or above an approximate quantile of all gaps (no sort)."""
    threshold_df = aggregate(
        model_df,
        gap=f"percentile_approx(total_gap_zar_m, {scale_quantile}, {QUANTILE_ACCURACY})",
    )
    return select_exprs(
        model_df.filter("top_down_reliability = 'low'"),
        *CLIENT_KEY,
        "total_gap_zar_m",
        threshold_zar_m=double_literal(threshold_df.first().gap),
        flagged="total_gap_zar_m >= threshold_zar_m",
    )


def anomaly_summary(anomalies_df: DataFrame) -> DataFrame:
    """Count findings, affected clients and distinct rules per rule, with a grand total row labelled ``all``."""
    counts_df = aggregate_with_total(
        anomalies_df,
        "rule",
        anomaly_count="count(rule)",
        client_count="count(DISTINCT entity_name)",
        rule_count="count(DISTINCT rule)",
    )
    return counts_df.fillna("all", ["rule"])


def with_client_anomalies(clients_df: DataFrame, anomalies_df: DataFrame) -> DataFrame:
    """Add the count and sorted list of findings for each client name to ``clients_df``.

    Findings are pre-aggregated, so ``collect_list`` holds at most one entry per rule and pillar for each name.
    """
    counts_df = aggregate(
        anomalies_df, ["entity_name", "rule", "pillar"], times="count(*)"
    )
    sorted_findings = (
        f"sort_array(collect_list(struct({RULE_ORDER} AS place, pillar, rule, times)))"
    )
    finding_labels = f"transform({sorted_findings}, kind -> array_repeat(concat(kind.rule, ':', kind.pillar), int(kind.times)))"
    summary_df = aggregate(
        counts_df,
        ["entity_name"],
        anomaly_count="sum(times)",
        anomalies=f"array_join(flatten({finding_labels}), '; ')",
    )
    return clients_df.join(summary_df, "entity_name", "left").fillna(
        0, ["anomaly_count"]
    )
