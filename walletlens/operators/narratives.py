"""Narrative summaries of each client's predictions, and the client summary that combines them with the benchmark."""

from pyspark.sql import DataFrame

from walletlens.domain import PILLARS, TARGETS
from walletlens.functions.frames import (
    aggregate,
    add_columns,
    top_n_per_group,
    select_exprs,
)
from walletlens.functions.sql import case_when, map_lookup, struct
from walletlens.functions.text import (
    format_rand,
    format_percent,
    concat_non_null,
    sentence,
)
from walletlens.operators.portfolio import TARGET_ORDER, value_at_max_gap
from walletlens.operators.wallet import get_client_benchmarks

_NO_DATA_TEMPLATE = (
    "{client} has no activity that a model covers, so nothing can be predicted."
)
_NOT_COMPUTABLE_TEMPLATE = "No wallet or gap can be derived for {client}."
_LEAD_TEMPLATE = "For {client}, the largest predicted gap is in {title}: of a {wallet} wallet the bank holds {share}, leaving {gap}."
_OTHER_TARGET_TEMPLATE = "{title}, a gap of {gap} at a share of {share}"
_OTHER_TARGETS_TEMPLATE = "Other targets: {listed}."
_SKIPPED_TEMPLATE = "Left out because the predicted share is not positive: {listed}."


def describe_predictions(
    clients: DataFrame, predictions: DataFrame, key: str = "entity_name"
) -> DataFrame:
    """Add to ``clients`` a narrative of their predictions, joined on ``key``, starting with the largest gap."""
    entry = struct(
        place=TARGET_ORDER,
        target="target",
        title=map_lookup("target", {target.name: target.title for target in TARGETS}),
        wallet="predicted_total_wallet_zar_m",
        share="predicted_share_pct",
        gap="predicted_gap_zar_m",
    )
    # collect_list is bounded: a client has at most one prediction for each of the five targets.
    client_predictions = aggregate(
        add_columns(predictions, entry=entry),
        [key],
        entries="sort_array(collect_list(entry))",
        lead=value_at_max_gap("entry"),
    )
    with_predictions = add_columns(
        clients.join(client_predictions, key, "left"),
        others="filter(entries, e -> e.gap IS NOT NULL AND e.target != lead.target)",
        skipped="filter(entries, e -> e.gap IS NULL)",
        client="coalesce(entity_name, 'this client')",
    )

    def format_fields(entry_col: str) -> dict[str, str]:
        amounts = {
            name: format_rand(f"{entry_col}.{name}") for name in ("wallet", "gap")
        }
        return {
            "title": f"{entry_col}.title",
            "share": format_percent(f"{entry_col}.share"),
            **amounts,
        }

    opening_text = case_when(
        {
            "entries IS NULL": sentence(_NO_DATA_TEMPLATE),
            "lead IS NULL": sentence(_NOT_COMPUTABLE_TEMPLATE),
        },
        otherwise=sentence(_LEAD_TEMPLATE, **format_fields("lead")),
    )
    others_text = sentence(
        _OTHER_TARGETS_TEMPLATE,
        listed=concat_non_null(
            "; ",
            f"transform(others, e -> {sentence(_OTHER_TARGET_TEMPLATE, **format_fields('e'))})",
        ),
    )
    skipped_text = sentence(
        _SKIPPED_TEMPLATE, listed=concat_non_null(", ", "skipped.title")
    )
    return select_exprs(
        with_predictions,
        *clients.columns,
        outcome=case_when(
            {"entries IS NULL": "'no_data'", "lead IS NULL": "'not_computable'"},
            otherwise="'described'",
        ),
        lead_target="lead.target",
        lead_wallet_zar_m="lead.wallet",
        lead_share_pct="lead.share",
        lead_gap_zar_m="lead.gap",
        other_targets=concat_non_null(", ", "others.target"),
        skipped_targets=concat_non_null(", ", "skipped.target"),
        narrative=f"concat_ws(' ', {opening_text}, {others_text}, {skipped_text})",
    )


def get_latest_briefings(sections: DataFrame) -> DataFrame:
    """Return the ``briefing_note`` from the latest file for each client named in a briefing heading."""
    briefings = top_n_per_group(
        sections.filter("kind = 'briefing'"), ["heading"], "note_id DESC"
    )
    return select_exprs(briefings, entity_name="heading", briefing_note="body")


def client_summary(
    predictions: DataFrame, model: DataFrame, sections: DataFrame
) -> DataFrame:
    """Return each scored client's narrative, its benchmark and, if it has a benchmark, its latest briefing note."""
    narratives = describe_predictions(
        predictions.selectExpr("entity_name").distinct(), predictions
    )
    summaries = select_exprs(
        narratives, "entity_name", "lead_target", "lead_gap_zar_m", "narrative"
    )
    return with_benchmarks(summaries, model, sections)


def with_benchmarks(
    clients: DataFrame, model: DataFrame, sections: DataFrame
) -> DataFrame:
    """Add top-down shares and gaps to ``clients``, plus the latest briefing note for those with a benchmark."""
    benchmarks = get_client_benchmarks(model).join(
        get_latest_briefings(sections), "entity_name", "left"
    )

    share_to_gap = {f"share_pct_pillar{n}": f"gap_zar_m_pillar{n}" for n in PILLARS} | {
        "blended_share_pct": "total_gap_zar_m"
    }
    benchmark_exprs = (
        column
        for share, gap in share_to_gap.items()
        for column in (share, f"if({share} IS NULL, NULL, {gap}) AS {gap}")
    )
    return select_exprs(
        clients.join(benchmarks, "entity_name", "left"),
        *clients.columns,
        "top_down_reliability IS NOT NULL AS has_benchmark",
        "top_down_reliability",
        *benchmark_exprs,
        "briefing_note",
    )
