"""Compare the clients and sectors named in a question, per pillar and under both estimates."""

from pyspark.sql import DataFrame

from walletlens.domain import PILLARS
from walletlens.functions.frames import (
    aggregate,
    add_columns,
    select_exprs,
    salted_join,
    union_all,
    explode_variants,
)
from walletlens.functions.sql import array, case_when, quote
from walletlens.functions.text import sentence
from walletlens.operators.wallet import get_client_benchmarks
from walletlens.session import materialize

QUESTION_KEY = ("source", "question_id")
BLENDED = "blended"

# Maps each estimate's column prefix to its display name.
ESTIMATE_LABELS = {"predicted": "ML model", "top_down": "top-down model"}

_SHARE_AND_GAP_COLUMNS = {
    **{str(n): (f"share_pct_pillar{n}", f"gap_zar_m_pillar{n}") for n in PILLARS},
    BLENDED: ("blended_share_pct", "total_gap_zar_m"),
}
_METRIC_COLUMNS = [
    f"{estimate}_{metric}"
    for estimate in ESTIMATE_LABELS
    for metric in ("share_pct", "gap_zar_m")
]

# Additive components of a mean. Integer parts sum exactly, so subtracting a huge client from its sector loses no precision.
_MEAN_COMPONENTS = {
    "clients": "1L",
    **{f"{metric}_count": f"nvl2({metric}, 1L, 0L)" for metric in _METRIC_COLUMNS},
    **{
        f"{metric}_whole": f"coalesce(rint({metric}), 0D)" for metric in _METRIC_COLUMNS
    },
    **{
        f"{metric}_rest": f"coalesce({metric} - rint({metric}), 0D)"
        for metric in _METRIC_COLUMNS
    },
}


def compare_subjects(
    subjects: DataFrame, portfolio: DataFrame, model: DataFrame
) -> DataFrame:
    """Return metrics, ranks and a verdict per subject and pillar for each question with multiple ``subjects``.

    A sector's metrics are the means over its clients in the live ``portfolio``, excluding clients named in the same
    question. They are computed by subtracting those clients from pre-aggregated sector sums, which avoids joining a
    question to every client in a sector. Top-down gaps only use benchmarks reliable enough to take at face value.
    """
    question_key_sql = ", ".join(QUESTION_KEY)
    with_counts = select_exprs(
        subjects,
        *QUESTION_KEY,
        "scope",
        "subject",
        rivals=f"count(*) OVER (PARTITION BY {question_key_sql}) - 1",
    )
    subject_pillars = add_columns(
        with_counts.filter("rivals > 0"),
        pillar=f"explode({array(map(quote, _SHARE_AND_GAP_COLUMNS))})",
    )
    components = salted_join(
        subject_pillars,
        _aggregate_mean_components(portfolio, model),
        ["scope", "subject", "pillar"],
        "question_id",
        how="left",
    )

    # The window partitions below are small: each holds only the subjects named in a single question.
    sector_window, pillar_window = (
        f"PARTITION BY {question_key_sql}, pillar{extra_key}"
        for extra_key in (", sector", "")
    )
    components = components.repartition(*QUESTION_KEY)

    def net_total_expr(component: str) -> str:
        named_clients_total = (
            f"sum(IF(scope = 'client', {component}, 0)) OVER ({sector_window})"
        )
        return f"({component} - IF(scope = 'sector', {named_clients_total}, 0))"

    def mean_expr(metric: str) -> str:
        return f"try_divide({net_total_expr(f'{metric}_whole')} + {net_total_expr(f'{metric}_rest')}, {net_total_expr(f'{metric}_count')})"

    def rank_expr(gap_col: str) -> str:
        is_comparable = (
            f"{gap_col} IS NOT NULL AND count({gap_col}) OVER ({pillar_window}) > 1"
        )
        return f"IF({is_comparable}, rank() OVER ({pillar_window} ORDER BY {gap_col} DESC), NULL)"

    keys = (*QUESTION_KEY, "scope", "subject", "pillar")
    mean_exprs = {metric: mean_expr(metric) for metric in _METRIC_COLUMNS}
    means = select_exprs(
        components,
        *keys,
        client_count=f"coalesce({net_total_expr('clients')}, 0)",
        **mean_exprs,
    )
    ranked = add_columns(
        means,
        **{
            f"{estimate}_rank": rank_expr(f"{estimate}_gap_zar_m")
            for estimate in ESTIMATE_LABELS
        },
    )
    top_subject_exprs = {
        estimate: f"sort_array(collect_list(IF({estimate}_rank = 1, subject, NULL)) OVER ({pillar_window}))"
        for estimate in ESTIMATE_LABELS
    }
    return select_exprs(
        add_columns(ranked, **top_subject_exprs),
        *ranked.columns,
        verdict=_verdict_expr(),
    )


def _aggregate_mean_components(portfolio: DataFrame, model: DataFrame) -> DataFrame:
    """Compute the additive mean components per pillar for every client and sector."""
    predictions = select_exprs(portfolio, "entity_name", learned="struct(*)")
    benchmarks = select_exprs(
        get_client_benchmarks(model), "entity_name", "sector", benchmark="struct(*)"
    )
    pillar_variants = (
        {
            "pillar": quote(pillar),
            "predicted_share_pct": f"learned.{share_col}",
            "predicted_gap_zar_m": f"learned.{gap_col}",
            "top_down_share_pct": f"benchmark.{share_col}",
            "top_down_gap_zar_m": f"IF(benchmark.top_down_reliability = 'moderate', benchmark.{gap_col}, NULL)",
        }
        for pillar, (share_col, gap_col) in _SHARE_AND_GAP_COLUMNS.items()
    )
    metrics = explode_variants(
        predictions.join(benchmarks, "entity_name", "left"),
        ["entity_name AS subject", "sector"],
        pillar_variants,
    )
    clients = materialize(
        select_exprs(
            metrics, "subject", "sector", "pillar", scope="'client'", **_MEAN_COMPONENTS
        )
    )
    sectors = aggregate(
        clients,
        ["sector", "pillar"],
        **{component: f"sum({component})" for component in _MEAN_COMPONENTS},
    )
    return union_all(
        [clients, add_columns(sectors, scope="'sector'", subject="sector")]
    )


def _verdict_expr() -> str:
    """Build SQL for the verdict text. Expects an array column of top-ranked subjects named after each estimate."""

    def finding_expr(top_subjects_col: str, label: str) -> str:
        subject_list = f"array_join({top_subjects_col}, ', level with ')"
        verdict = sentence(
            f"By the {label}, the larger opportunity is {{listed}}.",
            listed=subject_list,
        )
        no_comparison = quote(
            f"The {label} allows no comparison: fewer than two of them have a gap."
        )
        return f"IF(size({top_subjects_col}) = 0, {no_comparison}, {verdict})"

    findings = ", ".join(
        finding_expr(*estimate) for estimate in ESTIMATE_LABELS.items()
    )
    agreement_cases = {
        "size(predicted) * size(top_down) = 0": "NULL",
        "predicted = top_down": quote("The two models agree."),
    }
    return f"concat_ws(' ', {findings}, {case_when(agreement_cases, otherwise=quote('The two models disagree.'))})"
