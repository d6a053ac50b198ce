"""Tests for section parsing, claim extraction and claim verification. All notes are synthetic."""

import random

from tests.builders import create_df, table, read_part_files, values
from walletlens.operators import verification
from walletlens.operators.notes import extract_claims, split_sections
from walletlens.plans import notes


def test_split_sections_handles_edge_cases(spark):
    note_rows = [
        (
            1,
            "briefing",
            "intro\r\n## 1. Acme-North — up — 3%\rold\n## \n##x\n## 12. Acme-North\xa0\n new \n## Last",
        ),
        (2, "answers", "### Q: 1. Why — now?\n## Acme\nbecause"),
        (3, "briefing", None),
        (4, "minutes", "## Acme\ntext"),
    ]
    assert values(
        split_sections(table(spark, "analyst_notes", note_rows)).drop("kind")
    ) == [
        (1, "Acme-North", 2, "new"),
        (1, "Last", 3, ""),
        (2, "1. Why — now?", 1, "## Acme\nbecause"),
    ]


def test_claims_are_scaled_to_millions_and_numbered_in_text_order(spark):
    body = "R1.5bn, r\xa02 Trillion, sub-3%, R1,5bn, EUR 40m, 4.5\xa0%, R5 months, R7mé"
    sections_df = create_df(
        spark,
        "note_id long, heading string, kind string, body string",
        [(1, "9%", "answers", body)],
    )
    assert values(
        extract_claims(sections_df), "claim_type", "claim_no", "stated_value"
    ) == [
        ("percent", 1, -3.0),
        ("percent", 2, 4.5),
        ("rand_zar_m", 1, 1500.0),
        ("rand_zar_m", 2, 2_000_000.0),
        ("rand_zar_m", 3, 15_000.0),
        ("rand_zar_m", 4, 40.0),
    ]


def is_close(claim, fact):
    if fact == 0:
        return abs(claim) < 1e-6
    return abs(claim - fact) / abs(fact) <= 0.015 or abs(claim - fact) <= 0.5


def test_tolerance_band_lookup_matches_brute_force(spark):
    rng = random.Random(11)
    facts, claims = {"zero": [0.0], "tiny": [0.0, 0.1, 0.2, 0.3], "huge": [1.7e308]}, []
    for i in range(200):
        base_value = rng.choice([-1, 1]) * 10 ** rng.uniform(-1, 4)
        facts[f"type {i}"] = [
            base_value * rng.uniform(0.97, 1.03) for _ in range(rng.randint(1, 4))
        ]
    for claim_type, fact_values in facts.items():
        bounds = [
            bound
            for fact in fact_values
            for bound in (fact * 0.985, fact * 1.015, fact - 0.5, fact + 0.5)
        ]
        boundary_values = [
            bound * factor
            for bound in bounds
            for factor in (1, 1 - 1e-9, 1 + 1e-9, rng.uniform(0.97, 1.03))
        ]
        claims += [
            (claim_type, claim) for claim in (*boundary_values, 0.0, 0.3, float("inf"))
        ]

    flagged_df = verification.flag_portfolio_matches(
        create_df(spark, "claim_type string, stated_value double", claims),
        create_df(
            spark,
            "claim_type string, fact_value double",
            [(kind, f) for kind, fact_values in facts.items() for f in fact_values],
        ),
        "verified",
    )
    assert values(flagged_df) == sorted(
        (kind, c, any(is_close(c, f) for f in facts[kind])) for kind, c in claims
    )


def test_briefing_claims_match_client_facts_before_portfolio_facts(spark):
    text = "## Acme\nReliability: LOW. 4% and 20% and 60%, R102m and R900m.\n## Stranger\n4%\n## Bolt\nReliability: low"
    sections_df = split_sections(table(spark, "analyst_notes", [(1, "briefing", text)]))
    benchmarks_df = create_df(
        spark,
        "entity_name string, top_down_reliability string",
        [("Acme", "moderate"), ("Bolt", "low")],
    )
    facts_df = create_df(
        spark,
        "entity_name string, fact string, claim_type string, fact_value double",
        [
            ("Acme", "blended_share_pct", "percent", 3.9),
            ("Acme", "total_gap_zar_m", "rand_zar_m", 100.0),
            ("Bolt", "blended_share_pct", "percent", 20.0),
            ("Bolt", "share_pct_pillar1", "percent", 60.0),
            ("Bolt", "total_gap_zar_m", "rand_zar_m", 900.0),
        ],
    )
    audit_df = verification.verify_briefings(sections_df, benchmarks_df, facts_df)
    scopes = [
        scope
        for *_, scope in values(
            audit_df.filter("heading = 'Acme'"), "claim_type", "claim_no", "match_scope"
        )
    ]

    assert scopes == ["client", "portfolio", "none", "none", "none", "none"]
    assert values(
        verification.find_unmatched_briefings(sections_df, benchmarks_df), "heading"
    ) == ["Stranger"]
    assert values(
        verification.summarize_verification(audit_df, "briefing").drop(
            "note_id", "kind"
        )
    ) == [
        ("Acme", 5, 2, "REVIEW", True),
        ("Bolt", 0, 0, None, False),
    ]


def test_briefing_verification_writes_audit_report(spark, small_tables, tmp_path):
    audit_rows = notes.verify_briefing_notes(
        spark, small_tables, str(tmp_path)
    ).collect()
    report = read_part_files(tmp_path / "reports")
    assert audit_rows and all(
        f"| {row.note_id} | {row.heading} |" in report for row in audit_rows
    )
    assert (
        "## Tier mismatches" in report and "## Skipped for an unknown client" in report
    )
