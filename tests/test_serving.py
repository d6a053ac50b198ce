"""Tests for serving the dashboard and answers from stored gold tables and models."""

import shutil
from functools import partial

import pytest

from tests.builders import values
from tests.comparison import assert_matches_sql
from walletlens.plans import benchmark, models, portfolio, questions, refresh
from walletlens.plans.serving import serve_stored_portfolio
from walletlens.plans.sql import load_statement
from walletlens.session import run_concurrently
from walletlens.sources.store import Store

TUNED_CLIENTS_SQL = f"""
SELECT entity_name AS subject, sum(predicted_gap_zar_m) FILTER (predicted_total_wallet_zar_m > 0) AS amount_zar_m
FROM ({load_statement("tuned_predictions")}) GROUP BY entity_name
"""


def test_served_sections_reflect_stored_models_before_and_after_retraining(
    spark, small_tables, tmp_path
):
    output = tmp_path / "out"
    source_without_ledgers = str(tmp_path)
    for name in ("banker_questions", "analyst_notes"):
        shutil.copy(f"{small_tables}/{name}.parquet", tmp_path)
    jobs = (refresh.raw_to_portfolio, benchmark.wallet_anomalies)
    run_concurrently(
        spark, *(partial(job, spark, small_tables, output) for job in jobs)
    )
    # Corrupt the silver files so that any attempt to read them fails.
    for file in (output / "silver").rglob("*.parquet"):
        file.write_bytes(b"")
    files_before = sorted(
        [*(output / "models").rglob("*"), *(output / "gold").rglob("*")]
    )

    served_df = serve_stored_portfolio(spark, source_without_ledgers, output)
    store = Store(spark, output)
    clients_df = served_df.filter("section = 'client'").select(
        "subject", "amount_zar_m"
    )
    assert_matches_sql(clients_df, small_tables, TUNED_CLIENTS_SQL)
    expected_total = pytest.approx(
        [sum(filter(None, values(clients_df, "amount_zar_m")))]
    )
    assert (
        values(served_df.filter("section = 'headline'"), "amount_zar_m")
        == expected_total
    )
    assert (
        values(
            portfolio.portfolio_dashboard(spark, small_tables, output),
            "total_gap_zar_m",
        )
        == expected_total
    )
    hyperparameters = values(
        store.read(models.MODELS_TABLE), "target", "alpha", "l1_ratio"
    )
    assert (
        values(served_df.filter("section = 'model'"), "subject", "alpha", "l1_ratio")
        == hyperparameters
    )
    assert (
        sorted([*(output / "models").rglob("*"), *(output / "gold").rglob("*")])
        == files_before
    )

    models.share_model_fit(spark, small_tables, output)
    answers_df = serve_stored_portfolio(spark, source_without_ledgers, output).filter(
        "section = 'answer'"
    )
    published_df = store.read(questions.ANSWERS_TABLE)
    assert values(answers_df, "bigint(subject)", "finding") == values(
        published_df, "question_id", "finding"
    )
    assert_matches_sql(
        published_df.drop("answer"), small_tables, load_statement("question_findings")
    )
    for table_name, statement_name in {
        "headline": "portfolio_dashboard",
        "whitespace": "whitespace_matrix",
    }.items():
        assert_matches_sql(
            store.read(f"dashboard/{table_name}"),
            small_tables,
            load_statement(statement_name),
        )


def test_error_lists_missing_model_and_gold_tables(spark, small_tables, tmp_path):
    with pytest.raises(
        FileNotFoundError, match="models/share_models, gold/transactional"
    ):
        serve_stored_portfolio(spark, small_tables, str(tmp_path))
