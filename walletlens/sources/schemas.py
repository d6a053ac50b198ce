"""Input schemas, each mapping column names (in file order) to Spark SQL types."""

from collections.abc import Iterable, Mapping

type Schema = Mapping[str, str]

# Published financial figures, in millions of the reporting currency.
CURRENT_FIGURES = (
    "revenue",
    "cost_of_sales",
    "trade_receivables",
    "trade_payables",
    "inventory",
)
YEARLY_FIGURES = (
    "revenue",
    "cost_of_sales",
    "operating_expenses",
    "trade_receivables",
    "trade_payables",
    "inventory",
    "fx_gains_losses",
)

# Free-text fields that an analyst extracts from a current report.
EXTRACT_TEXT_FIELDS = (
    "revenue",
    "cost_of_sales",
    "operating_expenses",
    "trade_receivables",
    "trade_payables",
    "inventory",
    "imports_exports",
    "working_capital_notes",
    "foreign_revenue_pct",
    "geographic_revenue_split",
    "fx_gains_losses",
    "fx_exposure_notes",
    "page_ref",
    "notes",
)


class MissingColumnsError(ValueError):
    """Raised when an input file is missing columns declared in its schema."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def require_columns(path: str, actual_columns: Iterable[str], schema: Schema) -> None:
    """Raise ``MissingColumnsError`` listing any schema columns absent from the ``actual_columns`` at ``path``."""
    present = set(actual_columns)
    if missing := [name for name in schema if name not in present]:
        raise MissingColumnsError(
            f"{path} lacks the required columns: {', '.join(missing)}"
        )


KEYED_FIGURES_SCHEMA = {
    "currency": "string",
    **dict.fromkeys(CURRENT_FIGURES, "double"),
}

_BOOKING_FIELDS = {
    "entity_id": "string",
    "entity_name": "string",
    "sector": "string",
    "date": "date",
}
_FREE_TEXT_FIELDS = {
    "beneficiary_name": "string",
    "reference": "string",
    "memo": "string",
}
_PAGE_SCHEMA = {"doc_path": "string", "page_no": "int", "text": "string"}
_QUESTION_SCHEMA = {"question_id": "bigint", "text": "string"}

SCHEMAS: Mapping[str, Schema] = {
    "transactional_ledger": {
        "transaction_id": "string",
        **_BOOKING_FIELDS,
        "leg_type": "string",
        "direction": "string",
        "amount_zar": "double",
        "currency": "string",
        "channel": "string",
        **_FREE_TEXT_FIELDS,
    },
    "cross_border_ledger": {
        "transaction_id": "string",
        **_BOOKING_FIELDS,
        "direction": "string",
        "currency_pair": "string",
        "value_zar": "double",
        "counterparty_country": "string",
        "corridor_type": "string",
        **_FREE_TEXT_FIELDS,
    },
    "trade_ledger": {
        "instrument_id": "string",
        **_BOOKING_FIELDS,
        "instrument_type": "string",
        "direction": "string",
        "tenor_days": "int",
        "value_zar": "double",
        "counterparty_country": "string",
        "commodity_or_contract_type": "string",
        "status": "string",
        **_FREE_TEXT_FIELDS,
    },
    "company_registry": {
        "canonical": "string",
        "entity_name": "string",
        "folder_aliases": "array<string>",
        "content_fiscal_year": "int",
        "source_unchanged": "boolean",
        "known_flag": "string",
    },
    "fx_rates": {"currency": "string", "rate_to_zar": "double", "rate_date": "date"},
    "figure_records": {
        "record_no": "bigint",
        "canonical": "string",
        "fiscal_year": "int",
        "source_file": "string",
        "currency": "string",
        **dict.fromkeys(YEARLY_FIGURES, "double"),
        "foreign_revenue_pct": "double",
        "fiscal_year_end": "string",
        "page_ref": "string",
        "notes": "string",
    },
    "current_extracts": {
        "folder": "string",
        "figures": f"struct<{to_ddl(KEYED_FIGURES_SCHEMA)}>",
        **dict.fromkeys(EXTRACT_TEXT_FIELDS, "string"),
    },
    "fiscal_fallback": {
        "line_no": "bigint",
        "entity_name": "string",
        "fiscal_year": "int",
        "fiscal_year_end": "string",
    },
    "report_pages": _PAGE_SCHEMA,
    "filing_pages": _PAGE_SCHEMA,
    "analyst_notes": {"note_id": "bigint", "kind": "string", "text": "string"},
    "banker_questions": _QUESTION_SCHEMA,
    "open_questions": _QUESTION_SCHEMA,
    "everyday_words": {"word": "string"},
    "prospects": {
        "prospect_id": "bigint",
        "entity_name": "string",
        "trade_receivables": "double",
        "trade_payables": "double",
        "collections": "double",
        "supplier_payments": "double",
        "cross_border_inflows": "double",
        "txn_count": "double",
        "n_countries": "double",
    },
}

# Ledger column descriptions, shown in data profiling reports.
LEDGER_COLUMN_NOTES = {
    "transaction_id": "payment id; unrelated payments may share one",
    "instrument_id": "instrument id; unrelated instruments may share one",
    "entity_id": "client id, common to the three ledgers",
    "entity_name": "client name, by which published figures are matched",
    "sector": "the client's industry",
    "date": "booking day",
    "leg_type": "purpose of the payment",
    "direction": "which way the money or the goods move",
    "amount_zar": "amount in rand",
    "value_zar": "amount in rand",
    "currency": "currency code of the payment",
    "channel": "payment rail",
    "currency_pair": "currencies exchanged",
    "counterparty_country": "country of the other party",
    "corridor_type": "relation to the other party",
    "instrument_type": "trade finance product",
    "tenor_days": "days from booking to maturity",
    "commodity_or_contract_type": "what is being financed",
    "status": "stage in the instrument's life",
    "beneficiary_name": "who is paid",
    "reference": "the payer's reference",
    "memo": "free text, rarely filled",
}
