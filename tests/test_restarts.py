"""Incremental merges and end-to-end jobs, also when they are stopped midway and run again."""

import logging
from contextlib import contextmanager
from datetime import date

import pytest

from tests.builders import (
    RATES,
    write_inputs,
    create_df,
    make_instrument,
    make_payment,
    make_figure_record,
    table,
    make_transfer,
    values,
)
from tests.comparison import assert_matches_sql, assert_same_rows
from walletlens.domain import TRANSACTIONAL
from walletlens.operators.cleaning import LINEAGE_COLUMNS
from walletlens.plans import benchmark, incremental, layers, models, refresh
from walletlens.plans.financials import (
    MODELLING_PANEL_TABLE,
    financial_panel,
    load_panel,
)
from walletlens.plans.portfolio import prospect_narratives
from walletlens.plans.questions import answer_questions
from walletlens.plans.sql import load_statement
from walletlens.session import run_concurrently
from walletlens.sources.inputs import Inputs, MissingInputError
from walletlens.sources.store import Store


class Stopped(Exception):
    """Stands for a job that was killed."""


@contextmanager
def stopped_before(stopping_table):
    """Expect the enclosed job to be stopped just as it is about to write this table."""
    write = Store._write

    def write_unless_stopped(store, name, *arguments, **options):
        if name == stopping_table:
            raise Stopped
        return write(store, name, *arguments, **options)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Store, "_write", write_unless_stopped)
        yield


def test_silver_takes_each_raw_row_once_across_deliveries(spark, tmp_path, caplog):
    first = [make_payment(), make_payment(), make_payment(date=None)]
    second = [
        make_payment(),
        make_payment(date=None),
        make_payment(memo="again"),
        make_payment(currency="zar"),
    ]
    store = Store(spark, str(tmp_path))
    with caplog.at_level(logging.INFO, "walletlens"):
        for number, rows in (
            (1, first),
            (2, second),
            (2, second),
            (3, second),
            (4, [make_payment(date=None)]),
        ):
            silver = incremental.merge_silver(
                store, TRANSACTIONAL, table(spark, "transactional_ledger", rows), number
            )

    assert (
        values(silver, "first_delivery", "currency")
        == [(1, "ZAR")] * 2 + [(2, "ZAR")] * 2
    )
    assert "delivery=2, rows_received=4, rows_added=2" in caplog.text
    assert "delivery=3, rows_received=4, rows_added=0" in caplog.text


def test_a_stopped_delivery_can_be_applied_again_and_gold_equals_a_rebuild(
    spark, tmp_path
):
    years = [
        make_figure_record(n, canonical=name)
        for n, name in enumerate(("Acme", "Idle", "New"))
    ]
    calendar = write_inputs(
        tmp_path / "calendar", figure_records=years, company_registry=[]
    )
    output = str(tmp_path / "out")
    first = {
        "transactional_ledger": [make_payment(entity_name="Idle")],
        "trade_ledger": [],
        "cross_border_ledger": [make_transfer()],
    }
    second = {
        "transactional_ledger": first["transactional_ledger"],
        "trade_ledger": [make_instrument(entity_name="New")],
        "cross_border_ledger": [
            make_transfer(),
            make_transfer(value_zar=5.0),
            make_transfer(counterparty_country="Peru"),
        ],
    }
    incremental.apply_ledger_delivery(
        spark, [write_inputs(tmp_path / "first", **first), calendar], output, 1
    )
    source = [write_inputs(tmp_path / "second", **second), calendar]
    with stopped_before("gold/cross_border"):
        incremental.apply_ledger_delivery(spark, source, output, 2)
    upserted = incremental.apply_ledger_delivery(spark, source, output, 2)

    assert values(upserted, "entity_name", "n_countries", "change_kind") == [
        ("Acme", 2, "updated"),
        ("Idle", None, "untouched"),
        ("New", None, "inserted"),
    ]
    rebuilt = str(tmp_path / "rebuilt")
    assert values(upserted.drop("change_kind")) == values(
        layers.silver_to_gold(spark, source, rebuilt, silver=output)
    )
    with pytest.raises(ValueError, match="not built from silver"):
        incremental.apply_ledger_delivery(spark, source, rebuilt, 3)

    layers.silver_to_gold(spark, source, output, silver=output)
    assert values(
        incremental.apply_ledger_delivery(spark, source, output, 2)
    ) == values(upserted)


def test_a_delivery_after_a_full_build_equals_a_rebuild_even_if_it_first_came_in_part(
    spark, small_tables, tmp_path
):
    def ledgers_where(name, condition):
        for ledger, rows in Inputs(spark, small_tables).ledgers().items():
            rows.filter(condition).write.parquet(
                str(tmp_path / name / f"{ledger.table}.parquet")
            )
        return [str(tmp_path / name), small_tables]

    output = str(tmp_path / "out")
    refresh.raw_to_portfolio(
        spark, ledgers_where("built", "date < '2026-05-01'"), output
    )
    incremental.apply_ledger_delivery(
        spark, ledgers_where("partial", "date >= '2026-06-01'"), output, 1
    )
    complete = ledgers_where("complete", "date >= '2026-03-01' OR date IS NULL")
    upserted = incremental.apply_ledger_delivery(spark, complete, output, 1)

    assert_matches_sql(
        upserted.drop("change_kind"), small_tables, load_statement("silver_to_gold")
    )
    rebuilt = layers.build_silver(Inputs(spark, small_tables))
    for ledger, merged in layers.load_silver(Store(spark, output)).items():
        assert values(merged.drop(*LINEAGE_COLUMNS)) == values(
            rebuilt[ledger].drop(*LINEAGE_COLUMNS)
        )


def test_gold_that_is_not_from_the_stored_silver_is_refused_and_missing_gold_is_built(
    spark, tmp_path
):
    empty = dict.fromkeys(
        ("company_registry", "trade_ledger", "cross_border_ledger"), ()
    )
    others = write_inputs(
        tmp_path, figure_records=[make_figure_record()], fx_rates=RATES, **empty
    )
    first, second, both = (
        [
            write_inputs(
                tmp_path / name,
                transactional_ledger=[
                    make_payment(amount_zar=amount) for amount in amounts
                ],
            ),
            others,
        ]
        for name, amounts in {
            "first": [1.0],
            "second": [2.0],
            "both": [1.0, 2.0],
        }.items()
    )

    def deliver_after(name, *jobs):
        for job, source in jobs:
            job(spark, source, str(tmp_path / name))
        return values(
            incremental.apply_ledger_delivery(spark, second, str(tmp_path / name), 1),
            "collections",
        )

    def is_refused_after(job):
        with pytest.raises(ValueError, match="not built from silver"):
            deliver_after(job.__name__, (layers.silver_to_gold, first), (job, both))

    *_, collections = run_concurrently(
        spark,
        lambda: is_refused_after(models.prepare_scoring),
        lambda: is_refused_after(layers.bronze_to_silver),
        lambda: deliver_after("no_gold", (layers.bronze_to_silver, first)),
    )
    assert collections == [3.0]


def test_a_stopped_training_never_pairs_the_old_models_with_new_training_rows(
    spark, tmp_path
):
    def train(*features):
        rows = [("transactional_revenue", x, 0.0, None, 0.5) for x in features]
        columns = "target string, x1 double, x2 double, x3 double, label double"
        models.publish_fitted_models(
            Store(spark, tmp_path), create_df(spark, columns, rows)
        )

    def stored():
        fitted, training = Store(spark, tmp_path).read_with_source(models.MODELS_TABLE)
        return values(fitted, "feature_means[0]"), values(training, "x1")

    train(1.0, 3.0)
    with stopped_before(models.MODELS_TABLE):
        train(9.0)
    assert stored() == ([2.0], [1.0, 3.0])
    train(9.0)
    assert (
        stored() == ([9.0], [9.0])
        and len(Store(spark, tmp_path).superseded(models.MODELS_TABLE)) == 2
    )


def test_a_merge_does_not_open_the_files_of_other_months(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    old = make_payment(date=date(2024, 1, 9))
    incremental.merge_silver(
        store,
        TRANSACTIONAL,
        table(spark, "transactional_ledger", [old, make_payment()]),
        1,
    )
    # Spoiled on purpose, so that reading the file would fail.
    (old_file,) = tmp_path.rglob("booking_month=2024-01/*.parquet")
    old_file.write_bytes(bytes(old_file.stat().st_size))

    recent = table(
        spark, "transactional_ledger", [make_payment(), make_payment(memo="")]
    )
    incremental.merge_silver(store, TRANSACTIONAL, recent, 2)
    assert store.read("silver/transactional", "delivery-2").count() == 1


def test_tuned_models_survive_every_job_that_uses_them(spark, small_tables, tmp_path):
    output = str(tmp_path)
    refresh.raw_to_portfolio(spark, small_tables, output)
    model_files = sorted((tmp_path / "models").rglob("*"))
    jobs = (
        models.score_prospects,
        models.prediction_range_check,
        prospect_narratives,
        answer_questions,
    )
    run_concurrently(
        spark,
        *(lambda job=job: job(spark, small_tables, output).collect() for job in jobs),
    )

    tuned = f"SELECT * EXCLUDE (alpha, l1_ratio) FROM ({load_statement('tuned_predictions')})"
    assert_matches_sql(models.score_portfolio(spark, output), small_tables, tuned)
    assert sorted((tmp_path / "models").rglob("*")) == model_files


def test_an_older_record_never_replaces_a_newer_one(spark, tmp_path):
    lookups = write_inputs(tmp_path / "lookups", company_registry=[], fx_rates=RATES)
    output = str(tmp_path / "out")

    def apply(name, *records):
        source = [write_inputs(tmp_path / name, figure_records=records), lookups]
        changes = incremental.apply_figure_delivery(spark, source, output)
        return values(
            changes,
            "record_no",
            "revenue_zar_m",
            "change_kind",
            "previous_revenue_zar_m",
        )

    assert apply("first", make_figure_record(5, revenue=1.0)) == [
        (5, 1.0, "inserted", None)
    ]
    with stopped_before("financials/panel"):
        apply("stopped", make_figure_record(9))
    assert values(load_panel(Store(spark, output)), "record_no") == [5]
    assert apply("restated", make_figure_record(7)) == [(7, None, "replaced", 1.0)]
    assert apply("replayed", make_figure_record(5, revenue=1.0)) == [
        (7, None, "untouched", None)
    ]


def test_a_record_replaces_a_backfilled_year_in_the_panel_and_its_modelling_copy(
    spark, tmp_path
):
    source = write_inputs(
        tmp_path / "in",
        company_registry=[
            {"canonical": "Acme", "entity_name": "Acme", "source_unchanged": True}
        ],
        current_extracts=[{"folder": "Acme"}],
        fx_rates=RATES,
    )
    output = str(tmp_path / "out")
    assert values(financial_panel(spark, source, output), "backfilled") == [True]

    write_inputs(
        tmp_path / "in",
        figure_records=[make_figure_record(fiscal_year=2025, revenue=3.0)],
    )
    assert values(
        incremental.apply_figure_delivery(spark, source, output), "change_kind"
    ) == ["replaced"]
    assert values(
        Store(spark, output).read(MODELLING_PANEL_TABLE), "revenue_zar_m", "backfilled"
    ) == [(3.0, False)]


def test_the_full_build_resumes_after_its_finished_stages(
    spark, small_tables, tmp_path
):
    output = tmp_path / "out"
    with stopped_before(models.MODELS_TABLE):
        refresh.raw_to_portfolio(spark, small_tables, str(output))
    resumed = refresh.raw_to_portfolio(spark, small_tables, str(output))

    assert_matches_sql(resumed, small_tables, load_statement("tuned_predictions"))
    assert [
        len(list(output.glob(f"{stage}/*/*")))
        for stage in ("silver", "gold", "financials")
    ] == [3, 4, 2]
    assert_matches_sql(
        models.train_from_stored(spark, str(output)),
        small_tables,
        load_statement("train_share_models"),
    )


def test_the_full_build_names_what_is_missing(spark, tmp_path):
    with pytest.raises(MissingInputError, match="transactional_ledger.*fx_rates"):
        refresh.raw_to_portfolio(spark, str(tmp_path))


def test_new_clients_are_scored_without_retraining(spark, small_tables, tmp_path):
    trained = tmp_path / "trained"
    output = str(tmp_path / "out")
    terms = models.share_model_fit(spark, small_tables, str(trained), through_year=2024)
    _, training = Store(spark, str(trained)).read_with_source(models.MODELS_TABLE)
    known = training.filter("pillar = 1").first().entity_name
    arrived = write_inputs(
        tmp_path / "in",
        transactional_ledger=[
            make_payment(entity_name=name, amount_zar=5e7)
            for name in (known, "Newcomer", "Undated")
        ],
        trade_ledger=[],
        cross_border_ledger=[],
        figure_records=[],
        fiscal_fallback=[
            (1, "Newcomer", 2026, "30 June 2026"),
            (2, known, 2026, "30 June 2026"),
        ],
    )
    model_files = sorted(trained.rglob("*"))
    scored = refresh.refresh_predictions(
        spark, [arrived, small_tables], str(trained), output
    )

    x1, x2 = sorted(terms.filter("target = 'transactional_revenue'").collect())
    share = x1.intercept + sum(
        t.coefficient * (x - t.feature_mean) / t.feature_scale
        for t, x in ((x1, 5e7), (x2, 0))
    )
    found = values(
        scored.filter("target = 'transactional_revenue'"),
        "entity_name",
        "seen_in_training",
        "predicted_share_pct",
    )
    assert_same_rows(
        found, [(known, True, share * 100), ("Newcomer", False, share * 100)]
    )
    assert (
        max(values(training, "fiscal_year")) == 2024
        and sorted(trained.rglob("*")) == model_files
    )
    assert values(
        Store(spark, output).read(refresh.CLIENTS_WITHOUT_CALENDAR_TABLE), "entity_name"
    ) == ["Undated"]


def test_a_stopped_benchmark_refresh_still_shows_the_movement(spark, tmp_path):
    ledgers = {
        "transactional_ledger": [make_payment(), make_payment(entity_name="Bolt")],
        "trade_ledger": [],
        "cross_border_ledger": [],
    }
    extracts = [
        {"folder": name, "figures": {"currency": "ZAR", "revenue": size}}
        for name, size in (("Acme", 9), ("Bolt", 8))
    ]
    figures = write_inputs(
        tmp_path / "figures",
        current_extracts=extracts,
        fx_rates=RATES,
        company_registry=[],
        figure_records=[],
        report_pages=[],
    )
    output = str(tmp_path / "out")
    refresh.build_benchmark(
        spark, [write_inputs(tmp_path / "ledgers", **ledgers), figures], output
    )

    unsized_abroad = "pillar = '3' AND rule = 'wallet_unavailable'"
    assert values(
        benchmark.scan_stored_model(spark, output).filter(unsized_abroad), "entity_name"
    ) == ["Acme", "Bolt"]

    write_inputs(
        tmp_path / "figures",
        figure_records=[
            make_figure_record(
                canonical="Bolt", fiscal_year=2025, foreign_revenue_pct=50.0
            )
        ],
    )
    with stopped_before(benchmark.RANKING_EXPORT):
        refresh.refresh_benchmark(spark, figures, output)
    moved = refresh.refresh_benchmark(spark, figures, output)
    assert values(
        moved, "entity_name", "total_gap_zar_m", "previous_gap_zar_m", "places_gained"
    ) == [
        ("Acme", 9.0, 9.0, -1),
        ("Bolt", 12.0, 8.0, 1),
    ]
    assert values(
        Store(spark, output).read(benchmark.ANOMALIES_TABLE).filter(unsized_abroad),
        "entity_name",
    ) == ["Acme"]
