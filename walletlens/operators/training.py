"""Build features and labelled training rows for the five share models."""

from pyspark.sql import DataFrame

from walletlens.domain import COMPANY_YEAR_KEY, TARGETS, Target
from walletlens.functions.frames import select_exprs, explode_variants
from walletlens.functions.sql import quote

FEATURE_COLUMNS = ("x1", "x2", "x3")


def feature_exprs(target: Target) -> dict[str, str]:
    """Return SQL for a target's features ``x1`` to ``x3`` over the gold measures, padding unused ones with null."""
    exprs = [
        f"ln(greatest({name}, 1D))" if target.log_space else name
        for name in target.features
    ]
    return dict.fromkeys(FEATURE_COLUMNS, "double(NULL)") | dict(
        zip(FEATURE_COLUMNS, exprs)
    )


def build_training_rows(gold: DataFrame, panel: DataFrame) -> DataFrame:
    """Return one row per target and company-year for which both the bank's flow and the published figure are known.

    All targets of a pillar are trained on the same company-years, so one invalid label drops the year for all of them.
    """
    figures = ("revenue", "cost_of_sales", "trade_receivables", "trade_payables")
    published = select_exprs(
        panel.filter("NOT backfilled"),
        *COMPANY_YEAR_KEY,
        **{figure: f"{figure}_zar_m * 1e6" for figure in figures},
        foreign_revenue="revenue * foreign_revenue_pct / 100",
    )

    def target_exprs(target: Target) -> dict[str, str]:
        has_all_labels = " AND ".join(
            f"{_label_expr(peer)} IS NOT NULL"
            for peer in TARGETS
            if peer.pillar == target.pillar
        )
        return {
            "target": quote(target.name),
            **feature_exprs(target),
            "label": f"if(pillar = {target.pillar} AND {has_all_labels}, {_label_expr(target)}, NULL)",
        }

    rows = explode_variants(
        gold.join(published, list(COMPANY_YEAR_KEY)),
        [*COMPANY_YEAR_KEY, "pillar"],
        map(target_exprs, TARGETS),
    )
    return select_exprs(
        rows.filter("label IS NOT NULL"),
        "target",
        *COMPANY_YEAR_KEY,
        "pillar",
        *FEATURE_COLUMNS,
        "label",
    )


def _label_expr(target: Target) -> str:
    share = f"try_divide({target.flow}, {target.published})"
    return f"if({share} > 0, ln({share}), NULL)" if target.log_space else share
