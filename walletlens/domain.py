"""Domain types and constants shared by all jobs: ledgers, pillars, periods and model targets."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

HOME_CURRENCY = "ZAR"
CURRENT_YEAR = 2025

# Display names of the product pillars, keyed by pillar number.
PILLAR_TITLES = {
    1: "transactional banking",
    2: "trade and working capital",
    3: "cross-border payments",
}
PILLARS = tuple(PILLAR_TITLES)

CLIENT_KEY = ("entity_id", "entity_name", "sector")
COMPANY_YEAR_KEY = ("entity_name", "fiscal_year")


@dataclass(frozen=True)
class Period:
    """A date range, inclusive of both ends."""

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.first_day > self.last_day:
            raise ValueError(
                f"the period starts on {self.first_day}, after its last day {self.last_day}"
            )

    def contains(self, date_expr: str) -> str:
        """Return a SQL predicate that checks whether ``date_expr`` falls within the period."""
        return f"({date_expr} >= DATE'{self.first_day}' AND {date_expr} <= DATE'{self.last_day}')"


LEDGER_PERIOD = Period(date(2023, 7, 1), date(2026, 6, 30))
TRAILING_YEAR = Period(date(2025, 7, 1), date(2026, 6, 30))


@dataclass(frozen=True, eq=False)
class Ledger:
    """One of the bank's three ledgers, each of which feeds one product pillar.

    ``categories`` maps each categorical column to its allowed values, or to ``None`` if any value is allowed.
    """

    name: str
    pillar: int
    pillar_key: str
    id_column: str
    amount_column: str
    categories: Mapping[str, tuple[str, ...] | None]

    @property
    def table(self) -> str:
        """The name of the ledger's input table."""
        return f"{self.name}_ledger"


TRANSACTIONAL = Ledger(
    name="transactional",
    pillar=1,
    pillar_key="transactional_banking",
    id_column="transaction_id",
    amount_column="amount_zar",
    categories={
        "direction": ("inbound", "outbound"),
        "leg_type": (
            "collections",
            "supplier_payments",
            "intercompany_sweeps",
            "tax",
            "payroll",
        ),
        "channel": ("EFT", "SWIFT", "Internal Transfer", "RTC", "Debit Order"),
        "currency": None,
    },
)
TRADE = Ledger(
    name="trade",
    pillar=2,
    pillar_key="trade_working_capital",
    id_column="instrument_id",
    amount_column="value_zar",
    categories={
        "direction": ("export", "import"),
        "instrument_type": ("letters_of_credit", "export_collections", "guarantees"),
        "status": ("issued", "settled", "active", "expired"),
    },
)
CROSS_BORDER = Ledger(
    name="cross_border",
    pillar=3,
    pillar_key="foreign_cross_border",
    id_column="transaction_id",
    amount_column="value_zar",
    categories={
        "direction": ("inbound", "outbound"),
        "corridor_type": ("intercompany", "trade", "other"),
        "currency_pair": None,
    },
)
LEDGERS = (TRANSACTIONAL, TRADE, CROSS_BORDER)

type Ledgers = Mapping[Ledger, DataFrame]


@dataclass(frozen=True)
class Target:
    """A model target: the bank's own ``flow`` as a fraction of the client's ``published`` financial figure.

    If ``log_space`` is set, the model is fitted on the log-transformed features and share.
    """

    name: str
    title: str
    pillar: int
    features: tuple[str, ...]
    flow: str
    published: str
    log_space: bool = False


_TRADE_FEATURES = ("bank_trade_receivables", "bank_trade_payables")
_PAYMENT_FEATURES = ("collections", "supplier_payments")
_FX_FEATURES = ("cross_border_inflows", "txn_count", "n_countries")

# This order is used for listing targets and for breaking ties between them.
TARGETS = (
    Target(
        "trade_receivables",
        "trade receivables",
        2,
        _TRADE_FEATURES,
        "bank_trade_receivables",
        "trade_receivables",
    ),
    Target(
        "trade_payables",
        "trade payables",
        2,
        _TRADE_FEATURES,
        "bank_trade_payables",
        "trade_payables",
    ),
    Target(
        "transactional_revenue",
        "transactional revenue",
        1,
        _PAYMENT_FEATURES,
        "collections",
        "revenue",
    ),
    Target(
        "transactional_cost",
        "transactional cost",
        1,
        _PAYMENT_FEATURES,
        "supplier_payments",
        "cost_of_sales",
    ),
    Target(
        "fx_foreign_revenue",
        "FX foreign revenue",
        3,
        _FX_FEATURES,
        "cross_border_inflows",
        "foreign_revenue",
        log_space=True,
    ),
)
