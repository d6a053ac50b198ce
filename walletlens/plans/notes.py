"""Jobs that generate briefing notes for bankers, parse analyst notes and audit the figures they quote."""

from pyspark.sql import DataFrame, SparkSession

from walletlens.functions.frames import add_columns, union_all
from walletlens.operators import briefings, verification
from walletlens.operators.anomalies import detect_anomalies
from walletlens.operators.notes import extract_claims, split_sections
from walletlens.operators.wallet import get_client_benchmarks, rank_by_gap
from walletlens.plans.benchmark import build_model
from walletlens.plans.financials import reported_panel
from walletlens.session import materialize, materialize_all
from walletlens.sources.inputs import Inputs, Source
from walletlens.sources.markdown import read_notes
from walletlens.sources.store import Store

BRIEFING_NOTES_EXPORT = "reports/briefing_notes"
TRIAGE_TABLE = "benchmark/anomaly_triage"
BRIEFING_AUDIT_TABLE = "audits/briefing_notes"
ANSWER_AUDIT_TABLE = "audits/worked_answers"

# Cap the notes per exported file, since both bankers and the audit read each file in full.
NOTES_PER_FILE = 200


def _prepare_audit_inputs(
    inputs: Inputs, notes: str | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return note sections, client benchmarks and reference facts, materializing the inputs that audits reuse."""
    sections, benchmarks, panel = materialize_all(
        split_sections(
            read_notes(inputs.spark, notes) if notes else inputs["analyst_notes"]
        ),
        get_client_benchmarks(build_model(inputs)),
        reported_panel(inputs).selectExpr(
            "entity_name", "fiscal_year", "foreign_revenue_pct"
        ),
    )
    return sections, benchmarks, verification.build_reference_facts(benchmarks, panel)


def write_briefing_notes(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Generate a briefing note for each client from the wallet model and export the notes as Markdown in rank order.

    To audit the exported files, pass their folder to ``verify_briefing_notes`` as ``notes``.
    """
    notes = materialize(
        briefings.build_briefing_notes(rank_by_gap(build_model(Inputs(spark, source))))
    )
    export_df = (
        add_columns(notes, kind="'briefing'")
        .orderBy("opportunity_rank")
        .select("kind", "note")
    )
    Store(spark, output).export_texts(
        BRIEFING_NOTES_EXPORT, export_df, by="kind", per_file=NOTES_PER_FILE
    )
    return notes


def _publish_triage(inputs: Inputs, store: Store) -> tuple[DataFrame, DataFrame]:
    """Detect anomalies and write the triage table. Return the findings and the triage table."""
    model = rank_by_gap(materialize(build_model(inputs)))
    findings = detect_anomalies(model)
    return findings, store.replace(
        TRIAGE_TABLE,
        briefings.triage_anomalies(findings, model),
        counts={"findings": "count(*)"},
    )


def anomaly_triage(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Classify each anomaly as a business finding, limitation or research gap and save it with its supporting figures."""
    return _publish_triage(Inputs(spark, source), Store(spark, output))[1]


def explain_anomalies_in_prose(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    quoted_cases: int = 3,
) -> DataFrame:
    """Save an explanation for each anomaly and return a per-rule summary with the likely cause and recommended action."""
    findings, _ = _publish_triage(Inputs(spark, source), Store(spark, output))
    return briefings.explain_anomalies(findings, quoted_cases)


def note_sections(spark: SparkSession, source: Source) -> DataFrame:
    """Split briefings and worked answers into one row per client or question."""
    return split_sections(Inputs(spark, source)["analyst_notes"])


def note_claims(spark: SparkSession, source: Source) -> DataFrame:
    """Extract every percentage and rand amount quoted in the notes."""
    return extract_claims(note_sections(spark, source))


def client_fact_pool(spark: SparkSession, source: Source) -> DataFrame:
    """Build the per-client reference facts used to verify figures quoted in notes."""
    inputs = Inputs(spark, source)
    return verification.build_reference_facts(
        get_client_benchmarks(build_model(inputs)), reported_panel(inputs)
    )


def verify_briefing_notes(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    notes: str | None = None,
) -> DataFrame:
    """Verify briefing note figures and tiers against each client's benchmark, and write the audit table and report.

    Notes are read from the ``notes`` folder if given, otherwise from ``source``.
    """
    store = Store(spark, output)
    sections, benchmarks, facts = _prepare_audit_inputs(Inputs(spark, source), notes)
    audit = store.replace(
        BRIEFING_AUDIT_TABLE, verification.verify_briefings(sections, benchmarks, facts)
    )
    unverified_df = audit.filter("NOT verified").drop("verified", "match_scope")
    report = {
        "Verdicts": verification.summarize_verification(audit, "briefing").drop("kind"),
        "Unverified claims": unverified_df.filter("claim_type != 'tier'").drop(
            "stated_tier", "actual_tier"
        ),
        "Tier mismatches": unverified_df.filter("claim_type = 'tier'").drop(
            "claim_type", "claim_no", "stated_value"
        ),
        "Skipped for an unknown client": verification.find_unmatched_briefings(
            sections, benchmarks
        ),
    }
    store.write_report("reports/briefing_audit", "Audit of the briefing notes", report)
    return audit


def verify_worked_answers(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Verify worked answer figures against portfolio-wide reference facts, and write the audit table and report."""
    store = Store(spark, output)
    sections, _, facts = _prepare_audit_inputs(Inputs(spark, source))
    audit = store.replace(
        ANSWER_AUDIT_TABLE, verification.verify_answers(sections, facts)
    )
    report = {
        "Verdicts": verification.summarize_verification(audit, "answers").drop(
            "kind", "tier_mismatch"
        ),
        "Unverified claims": audit.filter("NOT verified").drop("verified"),
    }
    store.write_report("reports/answer_audit", "Audit of the worked answers", report)
    return audit


def verification_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Assign a PASS or REVIEW verdict to each audited briefing section and worked answer."""
    sections, benchmarks, facts = _prepare_audit_inputs(Inputs(spark, source))
    audits = {
        "briefing": verification.verify_briefings(sections, benchmarks, facts),
        "answers": verification.verify_answers(sections, facts),
    }
    return union_all(
        verification.summarize_verification(audit, kind)
        for kind, audit in audits.items()
    )
