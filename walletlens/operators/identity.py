"""Consistency checks on client identity across the ledgers and the published figures.

These checks are diagnostic. All other jobs match on exact names, and these results show what exact matching misses.
"""

from pyspark.sql import DataFrame

from walletlens.domain import CLIENT_KEY, CROSS_BORDER, TRADE, TRANSACTIONAL, Ledgers
from walletlens.functions.frames import (
    aggregate,
    add_columns,
    select_exprs,
    salted_join,
    union_all,
    explode_variants,
)
from walletlens.functions.sql import case_when, quote
from walletlens.functions.text import concat_non_null, normalize_name
from walletlens.operators.cleaning import union_ledgers
from walletlens.operators.components import connected_components
from walletlens.session import materialize


def get_distinct_client_names(ledgers: Ledgers) -> DataFrame:
    """Return the distinct non-null client names across all ledgers."""
    return (
        union_all(df.selectExpr("entity_name") for df in ledgers.values())
        .dropna()
        .distinct()
    )


def check_name_coverage(ledgers: Ledgers, confirmed: DataFrame) -> DataFrame:
    """Compare each ledger's names with the ``entity_name`` values of ``confirmed``.

    A name is ``matched``, ``missing`` from the ledger or ``extra`` in it. An extra name's ``near_match`` is a
    confirmed name that differs only in case and whitespace.
    """
    ledger_entities = select_exprs(union_ledgers(ledgers), "entity_name", "ledger")
    occurrences = union_all(
        [ledger_entities, select_exprs(confirmed, "entity_name", ledger="'confirmed'")]
    )
    sources = ["confirmed", *(ledger.name for ledger in ledgers)]
    presence_flags = aggregate(
        occurrences.dropna(),
        ["entity_name"],
        **{f"in_{source}": f"bool_or(ledger = {quote(source)})" for source in sources},
    )
    normalized_name = f"{normalize_name('entity_name')} AS loose_name"
    suggestions = aggregate(
        confirmed.selectExpr("entity_name", normalized_name),
        ["loose_name"],
        suggestion="min(entity_name)",
    )

    def build_coverage_exprs(ledger_name: str) -> dict[str, str]:
        is_matched = f"in_{ledger_name} AND in_confirmed"
        is_extra = f"in_{ledger_name} AND NOT in_confirmed"
        return {
            "ledger": quote(ledger_name),
            "entity_name": "entity_name",
            "status": case_when(
                {
                    is_matched: "'matched'",
                    is_extra: "'extra'",
                    "in_confirmed": "'missing'",
                }
            ),
            "near_match": f"if({is_extra}, suggestion, NULL)",
        }

    with_suggestions = presence_flags.selectExpr("*", normalized_name).join(
        suggestions, "loose_name", "left"
    )
    return explode_variants(
        with_suggestions, [], (build_coverage_exprs(ledger.name) for ledger in ledgers)
    ).filter("status IS NOT NULL")


def check_cross_ledger_consistency(ledgers: Ledgers) -> DataFrame:
    """For each client id, report the ledgers it is missing from, or whether all three agree on names and sectors."""
    ledger_names = [ledger.name for ledger in (TRANSACTIONAL, CROSS_BORDER, TRADE)]
    presence_flags = aggregate(
        union_ledgers(ledgers),
        CLIENT_KEY,
        **{f"in_{name}": f"bool_or(ledger = {quote(name)})" for name in ledger_names},
    )
    id_summary = aggregate(
        presence_flags,
        ["entity_id"],
        missing_from=concat_non_null(
            ", ",
            *(f"if(bool_or(in_{name}), NULL, {quote(name)})" for name in ledger_names),
        ),
        same_pairs=f"bool_and({' AND '.join(f'in_{name}' for name in ledger_names)})",
        pair_count="count(*)",
    )
    status = case_when(
        {"missing_from IS NOT NULL": "'missing'", "same_pairs": "'match'"},
        otherwise="'differs'",
    )
    return select_exprs(
        id_summary, "entity_id", f"{status} AS status", "missing_from", "pair_count"
    )


def cluster_identities(ledgers: Ledgers) -> DataFrame:
    """Cluster the (id, name) pairs that are transitively connected by a shared id or normalized name."""
    named_pairs = select_exprs(
        union_ledgers(ledgers), "entity_id", "entity_name"
    ).filter("entity_name IS NOT NULL")
    pairs = materialize(
        add_columns(named_pairs.distinct(), loose_name=normalize_name("entity_name"))
    )

    # Linking each id to the smallest id with the same normalized name connects the group with one edge per id.
    min_ids = aggregate(pairs, ["loose_name"], smaller="min(entity_id)")
    with_min_id = salted_join(pairs, min_ids, ["loose_name"], spread_by="entity_id")
    edges = select_exprs(with_min_id, "smaller", node="entity_id").filter(
        "smaller < node"
    )
    roots = connected_components(edges).withColumnRenamed("node", "entity_id")

    with_root = salted_join(
        pairs, roots, ["entity_id"], spread_by="entity_name", how="left"
    )
    members = add_columns(with_root, cluster_id="coalesce(root, entity_id)")
    cluster_sizes = aggregate(
        members,
        ["cluster_id"],
        cluster_ids="count(DISTINCT entity_id)",
        cluster_names="count(DISTINCT entity_name)",
    )
    return select_exprs(
        salted_join(
            members, cluster_sizes, ["cluster_id"], spread_by="entity_id, entity_name"
        ),
        "entity_id",
        "entity_name",
        *cluster_sizes.columns,
        one_to_one="cluster_ids = 1 AND cluster_names = 1",
    )
