"""Tests for the streaming jobs across micro-batches, restarts and batch replay after a crash."""

import csv
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.sql.streaming import DataStreamWriter

from tests.builders import (
    write_inputs,
    create_df,
    make_instrument,
    make_payment,
    make_figure_record,
    table,
    make_transfer,
    values,
)
from walletlens.operators.cleaning import to_silver
from walletlens.operators.fiscal import assign_fiscal_year
from walletlens.plans import layers
from walletlens.plans.incremental import apply_ledger_delivery
from walletlens.plans.models import publish_fitted_models
from walletlens.session import materialize
from walletlens.sources import csv_files
from walletlens.sources.inputs import Inputs
from walletlens.sources.schemas import SCHEMAS
from walletlens.sources.store import Store
from walletlens.streaming import deliveries, ledgers, questions
from walletlens.streaming.runner import Pace


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def replay(spark, tmp_path, monkeypatch):
    """Run a job on two successive sets of inputs, crashing the first run after its write but before Spark's commit."""

    def run(job, first_inputs, second_inputs, **job_kwargs):
        original_write = Store._write

        def write_then_crash(*args, **kwargs):
            original_write(*args, **kwargs)
            raise RuntimeError("crashed on purpose")

        source = write_inputs(tmp_path / "in", **first_inputs)
        output = str(tmp_path / "out")
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="crashed on purpose"
        ):
            patch.setattr(Store, "_write", write_then_crash)
            job(spark, source, output=output, **job_kwargs)
        return job(
            spark,
            write_inputs(tmp_path / "in", **second_inputs),
            output=output,
            **job_kwargs,
        )

    return run


CALENDAR_INPUTS = {
    "company_registry": [],
    "figure_records": [
        make_figure_record(1),
        make_figure_record(2, fiscal_year=2025, fiscal_year_end="30 June 2025"),
    ],
}
PRIOR_YEAR_DATE = date(2025, 1, 15)


def test_silver_ingest_deduplicates_raw_rows_across_batches(replay):
    first_rows = [make_payment(), make_payment(), make_payment(date=None)]
    second_rows = [
        make_payment(),
        make_payment(date=None),
        make_payment(currency="zar"),
        make_payment(date=date(1999, 1, 1)),
    ]
    silver_df = replay(
        ledgers.stream_silver_ingest,
        {"transactional_ledger": first_rows},
        {"transactional_ledger": second_rows},
    )
    assert values(silver_df, "year(date)", "currency") == [
        (None, "ZAR"),
        (1999, "ZAR"),
        (2025, "ZAR"),
        (2025, "ZAR"),
    ]


def test_silver_ingest_streams_csv_and_rejects_table_from_another_writer(
    spark, tmp_path
):
    raw_df = table(
        spark,
        "transactional_ledger",
        [make_payment(reference='two\n"lines"'), make_payment(reference="")],
    )
    raw_df.write.options(**csv_files.WRITE_OPTIONS).csv(
        str(tmp_path / "transactional_ledger.csv")
    )
    silver_df = ledgers.stream_silver_ingest(
        spark, str(tmp_path), str(tmp_path / "streamed")
    )
    assert values(silver_df) == values(raw_df.drop("memo"))

    Store(spark, str(tmp_path / "rebuilt")).replace("silver/transactional", silver_df)
    with pytest.raises(ValueError, match="not written by this stream"):
        ledgers.stream_silver_ingest(spark, str(tmp_path), str(tmp_path / "rebuilt"))


def test_streaming_and_batch_reads_match_for_crlf_csv(spark, tmp_path):
    (tmp_path / "transactional_ledger.csv").mkdir()
    with open(tmp_path / "transactional_ledger.csv" / "1.csv", "w", newline="") as file:
        writer = csv.DictWriter(file, sorted(SCHEMAS["transactional_ledger"]))
        writer.writeheader()
        writer.writerows(
            [
                make_payment(reference="a\r\nb"),
                make_payment(reference="a\nb"),
                make_payment(amount_zar="NaN"),
            ]
        )

    streamed_df = ledgers.stream_silver_ingest(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    assert values(streamed_df) == values(
        to_silver(Inputs(spark, tmp_path)["transactional_ledger"])
    )
    assert values(streamed_df, "reference", "amount_zar") == [
        (None, None),
        ("a\nb", 10.0),
        ("a\r\nb", 10.0),
    ]


def test_gold_stream_does_not_modify_gold_from_full_build(spark, tmp_path):
    ledger_rows = {
        "cross_border_ledger": [make_transfer()],
        "transactional_ledger": [],
        "trade_ledger": [],
    }
    source = write_inputs(tmp_path / "in", **ledger_rows, **CALENDAR_INPUTS)
    output = str(tmp_path / "out")
    stream_sources = [
        write_inputs(
            tmp_path / "new", cross_border_ledger=[make_transfer(value_zar=1.0)]
        ),
        source,
    ]
    ledgers.stream_gold_features(spark, stream_sources, output)
    with pytest.raises(ValueError, match="not built from silver"):
        apply_ledger_delivery(spark, source, output, 1)

    layers.silver_to_gold(spark, source, output)
    with pytest.raises(ValueError, match="not written by this stream"):
        ledgers.stream_gold_features(spark, stream_sources, output)
    assert values(layers.load_gold(Store(spark, output)), "cross_border_inflows") == [
        10.0
    ]


def test_stream_without_input_files_produces_empty_table(spark, tmp_path):
    (tmp_path / "transactional_ledger.parquet").mkdir()
    assert ledgers.stream_silver_ingest(
        spark, str(tmp_path), str(tmp_path / "out")
    ).isEmpty()


def test_interval_trigger_ingests_new_files_until_stopped(spark, tmp_path):
    source = write_inputs(tmp_path / "in", transactional_ledger=[make_payment()])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            ledgers.stream_silver_ingest,
            spark,
            source,
            tmp_path / "out",
            pace=Pace(interval="1 second"),
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                write_inputs(
                    tmp_path / "in",
                    transactional_ledger=[make_payment(), make_payment(amount_zar=1.0)],
                )
                # Wait twice: the first call may return after a directory listing that started before the file landed.
                query.processAllAvailable()
                query.processAllAvailable()
            finally:
                query.stop()
    assert values(future.result(), "amount_zar") == [1.0, 10.0]


def test_streamed_deliveries_count_each_row_once_in_gold(replay):
    first_inputs = {
        "transactional_ledger": [make_payment()] * 2,
        "trade_ledger": [],
        "cross_border_ledger": [make_transfer()],
    }
    second_inputs = {
        "cross_border_ledger": [
            make_transfer(),
            make_transfer(counterparty_country="Peru"),
            make_transfer(date=PRIOR_YEAR_DATE),
        ]
    }
    gold_df = replay(
        deliveries.stream_ledger_deliveries,
        first_inputs | CALENDAR_INPUTS,
        second_inputs,
    )
    assert values(
        gold_df, "fiscal_year", "collections", "txn_count", "n_countries"
    ) == [
        (2025, None, 1, 1),
        (2026, 10, 2, 2),
    ]


def test_large_csv_delivery_is_read_in_parallel_and_merged_into_full_build(
    spark, tmp_path, configure
):
    initial_ledgers = {
        "transactional_ledger": [make_payment()],
        "trade_ledger": [],
        "cross_border_ledger": [],
    }
    full_build_source = write_inputs(
        tmp_path / "built", **CALENDAR_INPUTS, **initial_ledgers
    )
    layers.silver_to_gold(spark, full_build_source, output := str(tmp_path / "out"))

    edge_case_rows = [make_payment(memo='5" pipe'), make_payment(memo="two\nlines")]
    (tmp_path / "transactional_ledger.csv").mkdir()
    with (tmp_path / "transactional_ledger.csv" / "May [1] 100%.csv").open(
        "w", newline=""
    ) as file:
        writer = csv.DictWriter(file, SCHEMAS["transactional_ledger"])
        writer.writeheader()
        writer.writerows(
            [
                *[make_payment()] * 500,
                *edge_case_rows,
                *(make_payment(transaction_id=f"N{n}") for n in range(500)),
            ]
        )
    configure({"spark.sql.files.maxPartitionBytes": "8192"})
    source = [str(tmp_path), full_build_source]
    assert (
        len(
            Inputs(spark, source)
            .read_files("transactional_ledger", [file.name])
            .inputFiles()
        )
        > 5
    )
    assert values(
        deliveries.stream_ledger_deliveries(spark, source, output), "collections"
    ) == [10 * (1 + 2 + 500)]

    layers.bronze_to_silver(spark, full_build_source, output)
    with pytest.raises(ValueError, match="not built from silver"):
        deliveries.stream_ledger_deliveries(spark, source, output)


def test_spend_deduplicates_rows_differing_only_in_currency_case(replay):
    first_inputs = {
        "transactional_ledger": [make_payment()],
        "trade_ledger": [make_instrument()],
        "cross_border_ledger": [],
    }
    second_inputs = {
        "transactional_ledger": [
            make_payment(currency="zar"),
            make_payment(memo="other"),
            make_payment(date=PRIOR_YEAR_DATE),
        ]
    }
    spend_df = replay(ledgers.stream_pillar_spend, first_inputs, second_inputs)
    assert values(spend_df, "pillar", "internal_spend_zar", "transaction_count") == [
        (1, 20.0, 2),
        (2, 10.0, 1),
    ]


def test_gold_counts_distinct_countries_exactly_and_includes_late_rows(replay):
    second_rows = [
        make_transfer(),
        make_transfer(value_zar=1.0),
        make_transfer(counterparty_country="Peru"),
        make_transfer(date=PRIOR_YEAR_DATE),
    ]
    gold_df = replay(
        ledgers.stream_gold_features,
        {"cross_border_ledger": [make_transfer()], **CALENDAR_INPUTS},
        {"cross_border_ledger": second_rows},
    )
    assert values(gold_df) == [
        ("Acme", 2025, 10.0, 0.0, 1, 1),
        ("Acme", 2026, 21.0, 0.0, 3, 2),
    ]


def test_gold_stream_preaggregates_by_client_and_day_before_fiscal_window_join(
    spark, tmp_path, monkeypatch
):
    join_inputs = []

    def assign_fiscal_year_spy(df, windows):
        join_inputs.append(df := materialize(df))
        return assign_fiscal_year(df, windows)

    monkeypatch.setattr(
        "walletlens.operators.gold.assign_fiscal_year", assign_fiscal_year_spy
    )
    same_day_transfers = [make_transfer(transaction_id=f"X{n}") for n in range(5000)]
    source = write_inputs(
        tmp_path / "in", cross_border_ledger=same_day_transfers, **CALENDAR_INPUTS
    )
    assert values(
        ledgers.stream_gold_features(spark, source, str(tmp_path / "out")), "txn_count"
    ) == [5000]
    assert [df.count() for df in join_inputs] == [1]


def test_quality_counts_duplicates_across_batches(replay):
    rows = [make_payment(), make_payment(date=None)]
    first_inputs = {
        "transactional_ledger": rows,
        "trade_ledger": [],
        "cross_border_ledger": [],
    }
    quality_df = replay(
        ledgers.stream_ledger_quality,
        first_inputs,
        {"transactional_ledger": [*rows, make_payment(amount_zar=-1.0)]},
    )
    assert values(quality_df.drop("ledger")) == [
        (None, 2, 1, 2),
        (date(2025, 8, 1), 3, 1, 1),
    ]


def test_quality_reads_each_input_row_once(spark, tmp_path, monkeypatch):
    queries = []
    original_start = DataStreamWriter.start
    monkeypatch.setattr(
        DataStreamWriter,
        "start",
        lambda writer: queries.append(original_start(writer)) or queries[-1],
    )
    rows = [make_payment(), make_payment(), make_payment(transaction_id=None), {}, {}]
    source = write_inputs(
        tmp_path / "in",
        transactional_ledger=rows,
        trade_ledger=[],
        cross_border_ledger=[],
    )
    quality_df = ledgers.stream_ledger_quality(spark, source, str(tmp_path / "out"))

    assert values(quality_df.drop("ledger")) == [
        (None, 2, 1, 2),
        (date(2025, 8, 1), 3, 1, 0),
    ]
    assert sum(progress.numInputRows for progress in queries[0].recentProgress) == len(
        rows
    )


def test_late_row_does_not_restore_stale_prediction(spark, replay):
    schema = "target string, x1 double, x2 double, x3 double, label double"
    model_store = Store(spark)
    publish_fitted_models(
        model_store,
        create_df(spark, schema, [("transactional_revenue", 0.0, 0.0, None, 0.5)]),
    )
    first_inputs = {
        "transactional_ledger": [
            make_payment(amount_zar=2e6),
            make_payment(date=PRIOR_YEAR_DATE),
        ],
        **CALENDAR_INPUTS,
    }
    second_inputs = {
        "transactional_ledger": [make_payment(date=PRIOR_YEAR_DATE, amount_zar=9e6)]
    }

    scores_df = replay(
        ledgers.stream_live_scores,
        first_inputs,
        second_inputs,
        models=model_store.folder,
    )
    assert values(scores_df) == [
        ("Acme", "transactional_revenue", 2026, 1, 2e6, 50.0, 4.0, 2.0)
    ]


def test_routes_each_question_to_exactly_one_queue(replay):
    client_inputs = {
        "transactional_ledger": [make_payment()],
        "trade_ledger": [],
        "cross_border_ledger": [],
        **CALENDAR_INPUTS,
    }
    first_questions = [(1, "Brief me on Acme"), (2, None)]
    second_questions = [(3, "Brief me on Acme"), (4, "top 2 gaps")]
    routed_df = replay(
        questions.stream_question_routing,
        {"banker_questions": first_questions, **client_inputs},
        {"banker_questions": second_questions},
    )
    assert values(routed_df) == [
        (1, "Acme", "summary", None, "automatic"),
        (2, None, "unmatched", None, "escalation"),
        (3, "Acme", "summary", None, "automatic"),
        (4, None, "top", 2, "automatic"),
    ]
