"""Top-down benchmark that estimates each client's wallet from its published financials.

Pillar 1 is revenue plus cost of sales, pillar 2 is inventory plus receivables plus payables, and pillar 3 is foreign
revenue. These are proxies, so a share may exceed 100% and values are not clipped.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last

from walletlens.domain import (
    CLIENT_KEY,
    COMPANY_YEAR_KEY,
    CURRENT_YEAR,
    HOME_CURRENCY,
    PILLARS,
)
from walletlens.functions.frames import (
    aggregate,
    aggregate_with_total,
    add_columns,
    top_n_per_group,
    select_exprs,
    explode_variants,
)
from walletlens.functions.numbers import percent, round_half_even, sum_non_null
from walletlens.functions.sql import case_when, quote
from walletlens.operators.ordering import with_row_number
from walletlens.sources.schemas import CURRENT_FIGURES, YEARLY_FIGURES

RELIABILITY_TIERS = ("moderate", "low", "insufficient")
BLENDED_COLUMNS = (
    "total_internal_zar_m",
    "total_wallet_zar_m",
    "blended_share_pct",
    "total_gap_zar_m",
)
PANEL_FIGURE_COLUMNS = (
    *(f"{figure}_zar_m" for figure in YEARLY_FIGURES),
    "foreign_revenue_pct",
)

# Wallet model columns needed to select a client's benchmark and report its reliability.
BENCHMARK_SCHEMA = {
    **dict.fromkeys(
        (*CLIENT_KEY, "top_down_reliability", "currency", "data_vintage_flag"), "string"
    ),
    "fiscal_year": "int",
    "total_gap_zar_m": "double",
}

# Aggregates that measure portfolio coverage, for either the current or the multi-year wallet model.
COVERAGE_COUNTS = {
    "row_count": "count(*)",
    **{f"pillar{n}_wallets": f"count(total_wallet_pillar{n}_zar_m)" for n in PILLARS},
    **{f"pillar{n}_shares": f"count(share_pct_pillar{n})" for n in PILLARS},
    **{
        f"{tier}_rows": f"count_if(top_down_reliability = {quote(tier)})"
        for tier in RELIABILITY_TIERS
    },
}


def pillar_columns(pillar: int) -> dict[str, str]:
    """Map a pillar's long-format column names to their names in the wide wallet models."""
    return {
        "internal_zar_m": f"internal_pillar{pillar}_zar_m",
        "wallet_zar_m": f"total_wallet_pillar{pillar}_zar_m",
        "share_pct": f"share_pct_pillar{pillar}",
        "gap_zar_m": f"gap_zar_m_pillar{pillar}",
    }


# All wallet model columns shown in the dashboard and in answers to open-ended questions.
MODEL_SCHEMA = {
    **BENCHMARK_SCHEMA,
    **dict.fromkeys(BLENDED_COLUMNS, "double"),
    **{
        column: "double"
        for pillar in PILLARS
        for column in pillar_columns(pillar).values()
    },
}


def _with_pillar_metrics(df: DataFrame, share_decimals: int) -> DataFrame:
    """Append per-pillar flow, wallet, share and gap, and the reliability tier, to rows with spend and ``*_zar_m`` figures.

    A company that reports in a foreign currency is a global group whose figures overstate what a local bank could win,
    so its tier is ``low``.
    """
    wallets = add_columns(
        df,
        **{f"internal_pillar{n}_zar_m": f"pillar{n}_zar / 1e6" for n in PILLARS},
        total_wallet_pillar1_zar_m="revenue_zar_m + coalesce(cost_of_sales_zar_m, 0D)",
        total_wallet_pillar2_zar_m=sum_non_null(
            "inventory_zar_m", "trade_receivables_zar_m", "trade_payables_zar_m"
        ),
        total_wallet_pillar3_zar_m="revenue_zar_m * (foreign_revenue_pct / 100)",
        pillar1_revenue_only="cost_of_sales_zar_m IS NULL",
    )
    metric_exprs = {}
    for pillar in PILLARS:
        internal, wallet, share, gap = pillar_columns(pillar).values()
        metric_exprs[share] = round_half_even(percent(internal, wallet), share_decimals)
        metric_exprs[gap] = round_half_even(f"{wallet} - {internal}", 1)
    tier_cases = {
        "total_wallet_pillar1_zar_m IS NULL": "'insufficient'",
        f"currency = {quote(HOME_CURRENCY)}": "'moderate'",
    }
    return add_columns(
        wallets,
        **metric_exprs,
        top_down_reliability=case_when(tier_cases, otherwise="'low'"),
    )


def wallet_model(
    spend: DataFrame, financials: DataFrame, panel: DataFrame, year: int = CURRENT_YEAR
) -> DataFrame:
    """Compute per-pillar and blended wallet, share and gap for every row of the wide ``spend`` table.

    Figures come from the current ``financials``, and the foreign revenue percentage from the ``panel`` row for
    ``year``. The blended share includes the flow of all three pillars, even those whose wallet is unknown.
    """
    figures = select_exprs(
        top_n_per_group(financials, ["entity_name"], "folder"),
        *COMPANY_YEAR_KEY,
        "data_vintage_flag",
        "currency",
        **{f"{figure}_zar_m": f"{figure}_zar_millions" for figure in CURRENT_FIGURES},
    )
    foreign_revenue = select_exprs(
        panel.filter(f"fiscal_year = {year}"), "entity_name", "foreign_revenue_pct"
    )
    published = figures.join(foreign_revenue, "entity_name", "left")
    metrics = _with_pillar_metrics(
        spend.join(published, "entity_name", "left"), share_decimals=1
    )

    def pillar_exprs(pillar: int) -> list[str]:
        internal, wallet, share, gap = pillar_columns(pillar).values()
        flag = case_when(
            {f"{wallet} IS NULL": "'unavailable'", f"{gap} < 0": "'exceeds_proxy'"}
        )
        return [internal, wallet, share, gap, f"{flag} AS gap_flag_pillar{pillar}"]

    return select_exprs(
        metrics,
        *CLIENT_KEY,
        "fiscal_year",
        "data_vintage_flag",
        "currency",
        "top_down_reliability",
        *(column for pillar in PILLARS for column in pillar_exprs(pillar)),
        "pillar1_revenue_only",
        pillar3_estimated="foreign_revenue_pct IS NOT NULL",
        total_internal_zar_m=" + ".join(f"internal_pillar{n}_zar_m" for n in PILLARS),
        total_wallet_zar_m=(
            "total_wallet_pillar1_zar_m"
            " + coalesce(total_wallet_pillar2_zar_m, 0D) + coalesce(total_wallet_pillar3_zar_m, 0D)"
        ),
        blended_share_pct=round_half_even(
            percent("total_internal_zar_m", "total_wallet_zar_m"), 1
        ),
        total_gap_zar_m=round_half_even("total_wallet_zar_m - total_internal_zar_m", 1),
    )


def unpivot_wallet_pillars(model: DataFrame) -> DataFrame:
    """Unpivot the wallet model to one row per client and pillar."""
    pillar_variants = (
        {"pillar": f"{n}", **pillar_columns(n), "gap_flag": f"gap_flag_pillar{n}"}
        for n in PILLARS
    )
    return explode_variants(model, CLIENT_KEY, pillar_variants)


def wallet_model_multiyear(fiscal_spend: DataFrame, panel: DataFrame) -> DataFrame:
    """Compute per-pillar wallet, share and gap for each company-year in both the wide fiscal spend and the panel."""
    return select_exprs(
        _with_pillar_metrics(
            fiscal_spend.join(panel, list(COMPANY_YEAR_KEY)), share_decimals=2
        ),
        *COMPANY_YEAR_KEY,
        "currency",
        "top_down_reliability",
        "partial_window",
        *PANEL_FIGURE_COLUMNS,
        *(column for pillar in PILLARS for column in pillar_columns(pillar).values()),
        "pillar1_revenue_only",
        pillar3_estimated="foreign_revenue_pct IS NOT NULL",
        zero_wallet_flag_pillar3="total_wallet_pillar3_zar_m <=> 0D",
    )


def rank_by_gap(model: DataFrame) -> DataFrame:
    """Prepend ``opportunity_rank`` to the wallet model, ordering by gap descending with nulls last."""
    order = [desc_nulls_last("total_gap_zar_m"), "entity_name", "entity_id", "sector"]
    return with_row_number(model, order, "opportunity_rank")


def rank_opportunities(model: DataFrame) -> DataFrame:
    """Return all clients with their blended figures, ranked by total gap in rand."""
    return rank_by_gap(
        select_exprs(
            model,
            *CLIENT_KEY,
            "data_vintage_flag",
            "top_down_reliability",
            *BLENDED_COLUMNS,
        )
    )


def compare_rankings(ranking: DataFrame, previous: DataFrame) -> DataFrame:
    """Left join a ranking to each client's previous rank and gap, which are null for new clients."""
    previous_ranks = select_exprs(
        previous,
        *CLIENT_KEY,
        previous_rank="opportunity_rank",
        previous_gap_zar_m="total_gap_zar_m",
    )
    current_ranks = select_exprs(
        ranking,
        *CLIENT_KEY,
        "opportunity_rank",
        "top_down_reliability",
        "total_gap_zar_m",
    )
    return add_columns(
        current_ranks.join(previous_ranks, list(CLIENT_KEY), "left"),
        places_gained="previous_rank - opportunity_rank",
    )


def get_client_benchmarks(model: DataFrame) -> DataFrame:
    """Deduplicate the wallet model by client name, keeping the highest-ranked row."""
    return top_n_per_group(
        model, ["entity_name"], "total_gap_zar_m DESC NULLS LAST, entity_id, sector"
    )


def get_top_actionable_clients(ranking: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``moderate`` clients, whose rand figures can be taken at face value, with their overall rank."""
    top_clients = (
        ranking.filter("top_down_reliability = 'moderate'")
        .orderBy("opportunity_rank")
        .limit(count)
    )
    return select_exprs(top_clients, "opportunity_rank", *CLIENT_KEY, *BLENDED_COLUMNS)


def wallet_coverage(model: DataFrame, name: str) -> DataFrame:
    """Return one row, labelled ``name``, counting the model's non-null wallets and shares and its rows per tier."""
    return aggregate(model, model=quote(name), **COVERAGE_COUNTS)


def sector_opportunities(model: DataFrame) -> DataFrame:
    """Aggregate flow, wallet and gap of ``moderate`` clients by sector, plus a grand total row with a null sector."""
    actionable_filter = "FILTER (WHERE top_down_reliability = 'moderate')"
    internal = f"coalesce(sum(total_internal_zar_m) {actionable_filter}, 0D)"
    wallet = f"coalesce(sum(total_wallet_zar_m) {actionable_filter}, 0D)"
    return aggregate_with_total(
        model,
        "sector",
        model_rows="count(entity_name)",
        actionable_rows=f"count(*) {actionable_filter}",
        internal_zar_m=internal,
        wallet_zar_m=wallet,
        gap_zar_m=f"coalesce(sum(total_gap_zar_m) {actionable_filter}, 0D)",
        share_pct=percent(internal, wallet),
        top_client=f"min_by(entity_name, struct(-total_gap_zar_m, entity_name)) {actionable_filter}",
    )


def compute_share_trend(multiyear_model: DataFrame) -> DataFrame:
    """Compute the year-over-year change in each pillar's share, using only fiscal years the ledgers fully cover."""
    pillar_variants = (
        {"pillar": f"{n}", "share_pct": f"share_pct_pillar{n}"} for n in PILLARS
    )
    shares = explode_variants(
        multiyear_model.filter("NOT partial_window"), COMPANY_YEAR_KEY, pillar_variants
    )
    previous_year_window = "PARTITION BY entity_name, pillar ORDER BY fiscal_year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    with_previous = add_columns(
        shares, previous_share_pct=f"max(share_pct) OVER ({previous_year_window})"
    ).dropna()
    return add_columns(
        with_previous,
        change_points=round_half_even("share_pct - previous_share_pct", 2),
        trend=case_when(
            {"change_points > 0": "'gained'", "change_points < 0": "'lost'"},
            otherwise="'flat'",
        ),
    )
