"""Tests for backtesting stored models against newer labels."""

import pytest

from tests.builders import create_df, values
from tests.comparison import assert_same_rows, connect_duckdb
from walletlens.operators.backtest import backtest
from walletlens.operators.elastic_net import fit_models
from walletlens.plans import models
from walletlens.plans.sql import load_statement
from walletlens.sources.inputs import Inputs

TRAINING_SCHEMA = "target string, entity_name string, fiscal_year int, x1 double, x2 double, x3 double, label double"


def test_scores_each_novelty_category_separately(spark):
    def create_labelled_df(*rows):
        return create_df(
            spark,
            TRAINING_SCHEMA,
            [(*key, 1.0, 0.0, None, share) for *key, share in rows],
        )

    trained_target = "transactional_revenue"
    unseen_target = "trade_payables"
    training_df = create_labelled_df(
        (trained_target, "A", 2024, 0.25), (trained_target, "B", 2024, 0.75)
    )
    current_df = create_labelled_df(
        (trained_target, "A", 2024, 0.25 + 1e-15),
        (trained_target, "A", 2025, 0.5),
        (trained_target, "B", 2024, 1.0),
        (trained_target, "C", 2024, 0.0),
        (unseen_target, "A", 2024, 0.1),
    )
    errors_df = backtest(fit_models(training_df), training_df, current_df)
    expected = [
        (trained_target, "trained_on", 0.25, 0.0),
        (trained_target, "new_year", 0.0, None),
        (trained_target, "restated", -0.5, 0.0),
        (trained_target, "new_company", 0.5, 0.0),
        (unseen_target, "new_company", None, None),
    ]
    assert_same_rows(values(errors_df, "target", "novelty", "bias", "skill"), expected)


def test_errors_of_models_trained_on_earlier_records_match_reference_sql(
    spark, tables, tmp_path
):
    earlier_df = Inputs(spark, tables)["figure_records"].filter(
        "fiscal_year <= 2024 AND record_no % 3 != 0"
    )
    earlier_df.write.parquet(records_path := str(tmp_path / "figure_records.parquet"))
    models.share_model_fit(
        spark, [tmp_path, tables], output_dir := str(tmp_path / "out")
    )

    with connect_duckdb(
        tables, figure_records=f"{records_path}/*.parquet"
    ) as earlier_db, connect_duckdb(tables) as current_db:
        for view, statement in {
            "stored_terms": "share_model_fit",
            "stored_labels": "share_training_set",
        }.items():
            current_db.register(view, earlier_db.sql(load_statement(statement)).df())
        expected = current_db.sql(load_statement("backtest_errors")).fetchall()
    assert_same_rows(
        models.backtest_stored_models(spark, tables, output_dir).collect(), expected
    )
    assert {row[1] for row in expected} >= {"trained_on", "new_year", "new_company"}


def test_stored_gold_tables_avoid_ledger_scans_and_unchanged_labels_stay_in_sample(
    spark, tables, prepared, tmp_path
):
    errors_df = models.backtest_stored_models(spark, tables, prepared)
    assert not [path for path in errors_df.inputFiles() if "_ledger" in path]
    assert values(errors_df, "novelty") == ["trained_on"] * 5
    with pytest.raises(FileNotFoundError, match=models.MODELS_TABLE):
        models.backtest_stored_models(spark, tables, str(tmp_path))
