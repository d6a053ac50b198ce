"""Top-down benchmark jobs: wallet model, opportunity ranking and anomaly detection."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from walletlens.domain import CLIENT_KEY, CURRENT_YEAR, PILLARS, TRAILING_YEAR, Period
from walletlens.functions.frames import add_columns, select_exprs, union_all
from walletlens.functions.sql import quote
from walletlens.operators import anomalies, portfolio, spend, wallet
from walletlens.plans.financials import current_figures, reported_panel
from walletlens.plans.layers import get_current_clients
from walletlens.plans.spend import build_fiscal_spend
from walletlens.session import materialize, run_concurrently
from walletlens.sources.csv_files import read_export
from walletlens.sources.inputs import Inputs, Source
from walletlens.sources.store import Store

WALLET_MODEL_TABLE = "benchmark/wallet_model"
MULTIYEAR_MODEL_TABLE = "benchmark/wallet_model_multiyear"
RANKING_TABLE = "benchmark/ranking"
RANKING_EXPORT = "exports/opportunity_ranking"
ANOMALIES_TABLE = "benchmark/anomalies"

# Key columns and main metrics of the three exports.
_EXPORT_OVERVIEW_COLUMNS = (
    "export_name",
    "row_no",
    *CLIENT_KEY,
    "fiscal_year",
    "currency",
    "top_down_reliability",
    "partial_window",
    *(
        f"{metric}_pillar{pillar}"
        for pillar in PILLARS
        for metric in ("share_pct", "gap_zar_m")
    ),
    "blended_share_pct",
    "total_gap_zar_m",
    "pillar",
    "rule",
    "observed",
    "baseline",
)


def build_model(
    inputs: Inputs, period: Period = TRAILING_YEAR, year: int = CURRENT_YEAR
) -> DataFrame:
    """Build the wallet model from the raw ledgers and published figures, without writing it."""
    spend_df = spend.pivot_pillar_spend(
        spend.pillar_spend_long(inputs.ledgers(), period)
    )
    return wallet.wallet_model(
        spend_df, current_figures(inputs, year), reported_panel(inputs), year
    )


def build_multiyear_model(inputs: Inputs) -> DataFrame:
    """Build the wallet model for every company-year, without writing it."""
    return wallet.wallet_model_multiyear(
        spend.pivot_fiscal_spend(build_fiscal_spend(inputs)), reported_panel(inputs)
    )


def build_anomalies(inputs: Inputs) -> DataFrame:
    """Build the wallet model and return its anomalies, without writing them."""
    return anomalies.detect_anomalies(materialize(build_model(inputs)))


def publish_anomalies(store: Store) -> DataFrame:
    """Detect anomalies in the stored wallet model and overwrite the anomalies table."""
    rule_counts = {rule: f"count_if(rule = {quote(rule)})" for rule in anomalies.RULES}
    return store.replace(
        ANOMALIES_TABLE,
        anomalies.detect_anomalies(store.read(WALLET_MODEL_TABLE)),
        counts=rule_counts,
    )


def wallet_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    first_day: date = TRAILING_YEAR.first_day,
    last_day: date = TRAILING_YEAR.last_day,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Compute and write each client's wallet, share, gap and reliability tier.

    Spend from ``first_day`` to ``last_day`` is compared with the current figures. Figures older than ``year`` are
    considered stale.
    """
    model_df = build_model(Inputs(spark, source), Period(first_day, last_day), year)
    return Store(spark, output).replace(
        WALLET_MODEL_TABLE, model_df, counts=wallet.COVERAGE_COUNTS
    )


def wallet_pillars(spark: SparkSession, source: Source) -> DataFrame:
    """Return wallet, share and gap with one row per client and pillar."""
    return wallet.unpivot_wallet_pillars(build_model(Inputs(spark, source)))


def opportunity_ranking(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Rank all clients by wallet gap in ZAR and export them to CSV in rank order."""
    ranking_df = wallet.rank_opportunities(build_model(Inputs(spark, source)))
    Store(spark, output).export_csv(RANKING_EXPORT, ranking_df)
    return ranking_df


def top_actionable_clients(
    spark: SparkSession, source: Source, count: int = 5
) -> DataFrame:
    """Return the ``count`` clients with the largest gaps among those with reliable ZAR figures."""
    return wallet.get_top_actionable_clients(
        wallet.rank_opportunities(build_model(Inputs(spark, source))), count
    )


def sector_opportunities(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the actionable gap per sector and overall, excluding global reporters from the ZAR totals."""
    return wallet.sector_opportunities(build_model(Inputs(spark, source)))


def wallet_model_multiyear(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compute and write wallet, share and gap per company-year, using that fiscal year's figures and spend."""
    model_df = build_multiyear_model(Inputs(spark, source))
    stored_df = Store(spark, output).replace(
        MULTIYEAR_MODEL_TABLE, model_df, counts=wallet.COVERAGE_COUNTS
    )
    return stored_df.drop(*wallet.PANEL_FIGURE_COLUMNS)


def wallet_share_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the year-over-year change in the bank's wallet share."""
    return wallet.compute_share_trend(build_multiyear_model(Inputs(spark, source)))


def wallet_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the portfolio coverage of the current and multi-year wallet models."""
    inputs = Inputs(spark, source)
    models = {
        "current": build_model(inputs),
        "multiyear": build_multiyear_model(inputs),
    }
    return union_all(
        wallet.wallet_coverage(model_df, name) for name, model_df in models.items()
    )


def scan_stored_model(spark: SparkSession, output: str) -> DataFrame:
    """Run the anomaly rules on the wallet model stored in ``output`` and write the results."""
    return publish_anomalies(Store(spark, output))


def wallet_anomalies(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the wallet model, run the anomaly rules on it and write the results."""
    store = Store(spark, output)
    store.replace(WALLET_MODEL_TABLE, build_model(Inputs(spark, source)))
    return publish_anomalies(store)


def export_benchmark_tables(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export both wallet models and the anomalies as sorted CSV files, and return the rows read back from them.

    Anomalies are detected on the exported model, so the files are always consistent with each other.
    """
    inputs = Inputs(spark, source)
    store = Store(spark, output)

    def export_and_read_back(name: str, df: DataFrame) -> DataFrame:
        export_dir = store.export_csv(f"exports/{name}", df)
        return add_columns(
            read_export(spark, export_dir, dict(df.dtypes)), export_name=quote(name)
        )

    def export_current_model() -> DataFrame:
        model_df = export_and_read_back(
            "wallet_model",
            wallet.rank_by_gap(build_model(inputs)).drop("opportunity_rank"),
        )
        ranked_df = add_columns(model_df, opportunity_rank="row_no")
        anomalies_df = anomalies.sort_for_review(
            anomalies.detect_anomalies(model_df), ranked_df
        )
        return union_all(
            [model_df, export_and_read_back("wallet_anomalies", anomalies_df)]
        )

    def export_multiyear_model() -> DataFrame:
        model_df = materialize(
            build_multiyear_model(inputs).drop(*wallet.PANEL_FIGURE_COLUMNS)
        )
        return export_and_read_back(
            "wallet_model_multiyear", model_df.orderBy("entity_name", "fiscal_year")
        )

    return select_exprs(
        union_all(
            run_concurrently(spark, export_current_model, export_multiyear_model)
        ),
        *_EXPORT_OVERVIEW_COLUMNS,
    )


def anomaly_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count the anomalies and the affected clients, per rule and overall."""
    return anomalies.anomaly_summary(build_anomalies(Inputs(spark, source)))


def client_anomaly_digest(spark: SparkSession, source: Source) -> DataFrame:
    """Return every current client with an ordered list of its anomalies."""
    inputs = Inputs(spark, source)
    return anomalies.with_client_anomalies(
        get_current_clients(inputs), build_anomalies(inputs)
    )


def approx_scale_mismatch(spark: SparkSession, source: Source) -> DataFrame:
    """Flag global reporters whose gaps are implausibly large relative to the approximate upper quartile of all gaps."""
    return anomalies.approximate_scale_mismatch(
        materialize(build_model(Inputs(spark, source)))
    )


def benchmark_reliability(spark: SparkSession, source: Source) -> DataFrame:
    """Return the benchmark availability and reliability of every current client."""
    inputs = Inputs(spark, source)
    return portfolio.benchmark_reliability(
        get_current_clients(inputs), build_model(inputs)
    )
