"""Aggregate predictions to client level and compare them with the top-down benchmark."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from walletlens.domain import PILLARS, TARGETS
from walletlens.functions.frames import (
    aggregate,
    add_columns,
    top_n_per_group,
    add_exists_flag,
    select_exprs,
    merge_summaries,
    explode_variants,
)
from walletlens.functions.numbers import percent
from walletlens.functions.sql import array, case_when, quote
from walletlens.operators.wallet import get_client_benchmarks

# Predicted shares are mostly small, so the heat map's colour scale starts at this unclaimed percentage.
HEATMAP_FLOOR = 75

TARGET_ORDER = (
    f"array_position({array(quote(target.name) for target in TARGETS)}, target)"
)


def _conditional_total_exprs(condition: str) -> dict[str, str]:
    """Return aggregate expressions over the predictions matching ``condition``. The share is a ratio of sums."""
    internal, wallet, gap = (
        f"sum({value_expr}) FILTER (WHERE {condition})"
        for value_expr in (
            "internal_zar / 1e6",
            "predicted_total_wallet_zar_m",
            "predicted_gap_zar_m",
        )
    )
    return {
        "internal": internal,
        "wallet": wallet,
        "gap": gap,
        "share": percent(internal, wallet),
    }


def value_at_max_gap(value_expr: str) -> str:
    """Return an aggregate expression that takes ``value_expr`` from the prediction with the largest gap.

    Ties are broken by target order. The result is null if all gaps are null.
    """
    return f"max_by({value_expr}, if(predicted_gap_zar_m IS NULL, NULL, struct(predicted_gap_zar_m, -{TARGET_ORDER})))"


def aggregate_opportunities(predictions: DataFrame) -> DataFrame:
    """Sum each client's flow, wallet and gap over its computable targets, excluding clients that have none."""
    totals = _conditional_total_exprs("true")
    return aggregate(
        predictions.filter("predicted_gap_zar_m IS NOT NULL"),
        ["entity_name"],
        computable_targets="int(count(*))",
        internal_zar_m=totals["internal"],
        predicted_total_wallet_zar_m=totals["wallet"],
        total_gap_zar_m=totals["gap"],
        predicted_share_pct=totals["share"],
    )


def get_top_opportunities(clients: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` clients by ``total_gap_zar_m``, with their ``opportunity_rank``."""
    top_clients = (
        clients.filter("total_gap_zar_m IS NOT NULL")
        .orderBy(desc("total_gap_zar_m"), "entity_name")
        .limit(limit)
    )
    rank_expr = "bigint(row_number() OVER (ORDER BY total_gap_zar_m DESC, entity_name))"
    return select_exprs(top_clients, f"{rank_expr} AS opportunity_rank", "*")


def build_live_portfolio(predictions: DataFrame) -> DataFrame:
    """Compute each scored client's blended and per-pillar share and gap over the targets with a positive wallet."""
    has_positive_wallet = "predicted_total_wallet_zar_m > 0"
    pillar_exprs = {}
    for pillar in PILLARS:
        totals = _conditional_total_exprs(
            f"{has_positive_wallet} AND pillar = {pillar}"
        )
        pillar_exprs |= {
            f"share_pct_pillar{pillar}": totals["share"],
            f"gap_zar_m_pillar{pillar}": totals["gap"],
        }
    blended = _conditional_total_exprs(has_positive_wallet)
    return aggregate(
        predictions,
        ["entity_name"],
        internal_zar_m=blended["internal"],
        predicted_total_wallet_zar_m=blended["wallet"],
        total_gap_zar_m=blended["gap"],
        blended_share_pct=blended["share"],
        **pillar_exprs,
    )


def _unpivot_pillars(
    clients: DataFrame, *extra_columns: str, prefix: str = ""
) -> DataFrame:
    """Unpivot the per-pillar share and gap columns into one row per client and pillar."""
    pillars = (
        {
            "pillar": f"{n}",
            f"{prefix}share_pct": f"share_pct_pillar{n}",
            f"{prefix}gap_zar_m": f"gap_zar_m_pillar{n}",
        }
        for n in PILLARS
    )
    return explode_variants(clients, ["entity_name", *extra_columns], pillars)


def whitespace_matrix(portfolio: DataFrame, floor: int = HEATMAP_FLOOR) -> DataFrame:
    """Build the opportunity heat map cells: the unclaimed wallet percentage per client and pillar."""
    return add_columns(
        _unpivot_pillars(portfolio),
        cell_state=case_when(
            {"share_pct IS NULL": "'not_estimated'", "share_pct >= 100": "'full'"},
            otherwise="'open'",
        ),
        heat_value=f"if(share_pct IS NULL, NULL, greatest({floor}, 100 - share_pct))",
        unclaimed_pct="if(share_pct IS NULL, NULL, greatest(0, 100 - share_pct))",
    )


def compute_headline_figures(
    portfolio: DataFrame, predictions: DataFrame, benchmarked_clients: DataFrame
) -> DataFrame:
    """Compute the dashboard's single summary row. ``benchmarked_clients`` lists the clients in the wallet model."""
    client_summary = aggregate(
        add_exists_flag(
            portfolio, benchmarked_clients, ["entity_name"], "has_benchmark"
        ),
        client_count="count(*)",
        avg_share_pct="avg(blended_share_pct)",
        total_gap_zar_m="coalesce(sum(total_gap_zar_m), 0D)",
        benchmarked_clients="count_if(has_benchmark)",
        model_only_clients="count_if(NOT has_benchmark)",
    )
    return merge_summaries(
        client_summary, aggregate(predictions, prediction_rows="count(*)")
    )


def recommend_pillar(predictions: DataFrame) -> DataFrame:
    """Return the pillar with the largest total gap for each client that has a computable target."""
    totals = _conditional_total_exprs("true")
    pillar_totals = aggregate(
        predictions.filter("predicted_gap_zar_m IS NOT NULL"),
        ["entity_name", "pillar"],
        predicted_gap_zar_m=totals["gap"],
        predicted_share_pct=totals["share"],
    )
    return top_n_per_group(
        pillar_totals, ["entity_name"], "predicted_gap_zar_m DESC, pillar"
    )


def compute_gap_breakdown(predictions: DataFrame) -> DataFrame:
    """Return each scored client's total predicted gap and the target that contributes most to it."""
    return aggregate(
        predictions,
        ["entity_name"],
        total_gap_zar_m="sum(predicted_gap_zar_m)",
        largest_target=value_at_max_gap("target"),
        largest_gap_zar_m="max(predicted_gap_zar_m)",
        largest_share_pct=value_at_max_gap("predicted_share_pct"),
    )


def benchmark_reliability(clients: DataFrame, wallet_model: DataFrame) -> DataFrame:
    """Add a ``has_benchmark`` flag and the top-down benchmark's reliability metadata to ``clients``."""
    metadata_columns = (
        "top_down_reliability",
        "currency",
        "fiscal_year",
        "data_vintage_flag",
    )
    benchmarks = select_exprs(
        get_client_benchmarks(wallet_model),
        "entity_name",
        "true AS has_benchmark",
        *metadata_columns,
    )
    return clients.join(benchmarks, "entity_name", "left").fillna(
        False, ["has_benchmark"]
    )


def estimate_cross_check(portfolio: DataFrame, wallet_model: DataFrame) -> DataFrame:
    """Join the predicted and top-down share and gap per client and pillar; ``coverage`` shows which are available."""
    predicted = _unpivot_pillars(portfolio, prefix="predicted_")
    top_down = _unpivot_pillars(
        get_client_benchmarks(wallet_model), "top_down_reliability", prefix="top_down_"
    )
    coverage_cases = {
        "predicted_share_pct IS NOT NULL AND top_down_share_pct IS NOT NULL": "'both'",
        "predicted_share_pct IS NOT NULL": "'predicted_only'",
        "top_down_share_pct IS NOT NULL": "'top_down_only'",
    }
    return select_exprs(
        predicted.join(top_down, ["entity_name", "pillar"], "full"),
        *predicted.columns,
        "top_down_share_pct",
        "top_down_gap_zar_m",
        "top_down_reliability",
        coverage=case_when(coverage_cases, otherwise="'neither'"),
    )
