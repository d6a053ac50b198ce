"""Scalability tests: large ledgers must stay out of shuffles and hash tables, and be parsed only once."""

import csv
import gzip
import random
from datetime import date, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyarrow import parquet

from tests.builders import (
    RATES,
    write_inputs,
    create_df,
    make_payment,
    make_figure_record,
    table,
    values,
)
from walletlens.domain import LEDGERS, TRANSACTIONAL
from walletlens.functions import frames
from walletlens.operators import anomalies, answers, cleaning, fiscal, gold, wallet
from walletlens.plans import benchmark, incremental, layers, quality, refresh, spend
from walletlens.sources import csv_records
from walletlens.sources.inputs import Inputs
from walletlens.sources.schemas import SCHEMAS
from walletlens.sources.store import Store

ROWS = 3000
ROW_WIDTH = 1000
MAX_SHUFFLE_BYTES = ROWS * ROW_WIDTH // 10


def make_wide_payments(prefix="T"):
    """Return ``NUM_ROWS`` distinct wide payments of ZAR 10 each, plus a duplicate of the first."""
    return [
        make_payment(transaction_id=f"{prefix}{n % ROWS}", reference="x" * ROW_WIDTH)
        for n in range(ROWS + 1)
    ]


def write_csv_ledgers(directory, transactions):
    directory.mkdir()
    for ledger in LEDGERS:
        with (directory / f"{ledger.table}.csv").open("w", newline="") as file:
            writer = csv.DictWriter(file, list(SCHEMAS[ledger.table]))
            writer.writeheader()
            writer.writerows(transactions if ledger is TRANSACTIONAL else [])
    return str(directory)


def max_shuffle_bytes(df):
    """Execute the DataFrame and return the uncompressed size of its largest shuffle, in bytes."""

    def max_exchange_size(node):
        node_size = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        children = node.children()
        return max(
            [
                node_size,
                *(max_exchange_size(children.apply(n)) for n in range(children.size())),
            ]
        )

    execution = df.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    return max_exchange_size(execution.executedPlan())


def scanned_row_counts(df, directory):
    """Execute the DataFrame and return the output row count of each Parquet scan under ``directory``."""

    def collect_scan_counts(node):
        if (
            node.nodeName().startswith("Scan parquet")
            and str(directory) in node.relation().inputFiles()[0]
        ):
            return [node.metrics().apply("numOutputRows").value()]
        children = node.children()
        return [
            count
            for n in range(children.size())
            for count in collect_scan_counts(children.apply(n))
        ]

    execution = df.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    return collect_scan_counts(execution.executedPlan())


@pytest.fixture(autouse=True)
def fixed_plans(configure):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "2"}
    )


@pytest.fixture
def shuffles(spark, monkeypatch):
    """Return a list that records ``max_shuffle_bytes`` for every DataFrame that is written or checkpointed."""
    shuffle_sizes = []

    def instrument(cls, method_name, df_arg_index):
        original_method = getattr(cls, method_name)

        def wrapper(*args, **kwargs):
            shuffle_sizes.append(max_shuffle_bytes(args[df_arg_index]))
            return original_method(*args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    instrument(Store, "_write", 2)
    instrument(type(spark.range(0)), "checkpoint", 0)
    return shuffle_sizes


def test_line_number_lookup_shuffles_only_invalid_rows(spark, tmp_path, shuffles):
    invalid_rows = [
        make_payment(amount_zar=-1.0),
        make_payment(currency="USD", memo="two\nlines"),
        make_payment(amount_zar=-1.0),
    ]
    located_df = quality.locate_failing_rows(
        spark, write_csv_ledgers(tmp_path / "csv", make_wide_payments() + invalid_rows)
    )

    expected = [(ROWS + 3, "amount"), (ROWS + 4, "currency"), (ROWS + 6, "amount")]
    assert values(located_df, "source_line", "reasons") == expected
    assert 0 < max(shuffles) < MAX_SHUFFLE_BYTES


@pytest.fixture
def source(tmp_path):
    ledgers = {
        "transactional_ledger": make_wide_payments(),
        "trade_ledger": [],
        "cross_border_ledger": [],
    }
    return write_inputs(
        tmp_path / "source",
        **ledgers,
        figure_records=[make_figure_record()],
        company_registry=[],
    )


def test_silver_build_does_not_shuffle_unique_rows(spark, source, shuffles):
    assert values(layers.silver_to_gold(spark, source), "collections") == [10.0 * ROWS]
    assert 0 < max(shuffles) < MAX_SHUFFLE_BYTES


def test_publish_silver_uses_small_splits_and_restores_session_config(
    spark, source, monkeypatch
):
    session = spark.newSession()
    config_key = "spark.sql.files.maxPartitionBytes"
    observed_values = set()
    monkeypatch.setattr(
        Store,
        "replace",
        lambda *_, **__: observed_values.add(session.conf.get(config_key)),
    )
    layers.publish_silver(Store(session), layers.build_silver(Inputs(session, source)))
    assert observed_values == {"16m"} and session.conf.get(config_key, None) is None


@pytest.mark.parametrize("slots", [1, frames.PREFILTER_SLOTS])
def test_deduplicate_rows_matches_distinct(spark, monkeypatch, slots):
    monkeypatch.setattr(frames, "PREFILTER_SLOTS", slots)
    rows = [make_payment(transaction_id=f"T{n % 200}") for n in range(230)]
    rows += [
        make_payment(amount_zar=amount, date=None)
        for amount in (0.0, -0.0, None, None, float("nan"), float("nan"))
    ]
    rows += [
        make_payment(memo=""),
        make_payment(currency="zar"),
        make_payment(transaction_id=None, amount_zar=-0.0),
        {},
        {},
    ]
    raw_df = table(spark, "transactional_ledger", rows)
    assert sorted(map(repr, cleaning.deduplicate_rows(raw_df).collect())) == sorted(
        map(repr, raw_df.distinct().collect())
    )


def test_movements_use_daily_grain_only_in_months_split_by_year_end(spark):
    daily_df = table(
        spark,
        "transactional_ledger",
        [make_payment(date=date(2025, 1, 1) + timedelta(n)) for n in range(365)],
    )
    windows_df = create_df(
        spark,
        "entity_name string, fiscal_year int, window_start date, window_end date",
        [
            ("Acme", 2025, date(2024, 3, 3), date(2025, 3, 2)),
            ("Acme", 2026, date(2025, 3, 1), date(2026, 2, 28)),
        ],
    )
    movements_df = gold.compute_movements({TRANSACTIONAL: daily_df}, windows_df)
    yearly_df = frames.aggregate(
        movements_df, ["fiscal_year"], payments="sum(payments_in)", totals="count(*)"
    )
    assert values(yearly_df) == [(2025, 61, 2 + 2), (2026, 306, 31 + 9)]


def test_merge_does_not_shuffle_new_rows_of_large_delivery(spark, tmp_path, shuffles):
    store = Store(spark)
    for delivery_number, rows in (
        (1, make_wide_payments()),
        (2, make_wide_payments("U") + make_wide_payments()[:5]),
    ):
        inputs = Inputs(
            spark,
            write_inputs(tmp_path / str(delivery_number), transactional_ledger=rows),
        )
        silver_df = incremental.merge_silver(
            store, TRANSACTIONAL, inputs[TRANSACTIONAL.table], delivery_number
        )

    assert values(silver_df.groupBy("first_delivery").count()) == [(1, ROWS), (2, ROWS)]
    assert 0 < max(shuffles) < MAX_SHUFFLE_BYTES


@pytest.fixture
def rows_to_merge(spark, tmp_path, monkeypatch):
    """Return a function that stores one delivery under ``out`` and returns the rows another, under ``second``, would append."""

    def merge(first_delivery, second_delivery):
        store = Store(spark, tmp_path / "out")
        appended_dfs = []
        incremental.merge_silver(
            store,
            TRANSACTIONAL,
            table(spark, "transactional_ledger", first_delivery),
            1,
        )
        monkeypatch.setattr(
            store, "append", lambda _, df, *__, **___: appended_dfs.append(df)
        )
        raw_df = Inputs(
            spark,
            write_inputs(tmp_path / "second", transactional_ledger=second_delivery),
        )[TRANSACTIONAL.table]
        incremental.merge_silver(store, TRANSACTIONAL, raw_df, 2)
        return appended_dfs[0]

    return merge


def test_merge_reads_full_stored_rows_only_in_months_with_matching_keys(
    rows_to_merge, tmp_path
):
    stored_rows = [make_payment(date=date(2025, month, 1)) for month in range(1, 7)]
    appended_df = rows_to_merge(
        stored_rows,
        [stored_rows[0], *({**row, "amount_zar": 20.0} for row in stored_rows)],
    )
    assert values(appended_df, "amount_zar") == [20.0] * 6
    assert scanned_row_counts(appended_df, tmp_path / "out") == [1]


def test_delivery_with_only_duplicate_keys_is_fully_scanned_once(
    rows_to_merge, tmp_path
):
    appended_df = rows_to_merge(
        [make_payment()], [make_payment(), make_payment(channel="RTC")]
    )
    assert values(appended_df, "channel") == ["RTC"]
    assert scanned_row_counts(appended_df, tmp_path / "second") == [2]


@pytest.mark.parametrize(
    ("slots", "adaptive"), [(1, "false"), (frames.PREFILTER_SLOTS, "true")]
)
def test_merge_appends_exactly_the_new_distinct_rows(
    spark, configure, monkeypatch, slots, adaptive
):
    configure({"spark.sql.adaptive.enabled": adaptive})
    monkeypatch.setattr(frames, "PREFILTER_SLOTS", slots)
    edge_cases = [
        {},
        make_payment(transaction_id=None),
        make_payment(date=date(1925, 8, 1)),
        make_payment(date=None, amount_zar=0.0),
    ]
    initial_rows = [
        *edge_cases,
        make_payment(amount_zar=float("nan")),
        *(make_payment(transaction_id=f"T{n}") for n in range(50)),
    ]
    all_rows = [
        *initial_rows,
        make_payment(date=None, amount_zar=-0.0),
        make_payment(amount_zar=-0.0),
        make_payment(memo=""),
    ]
    all_rows += [make_payment(date=date(2025, 9, 1))] * 2 + [
        make_payment(transaction_id=f"U{n}") for n in range(50)
    ]
    store = Store(spark)
    for delivery_number, rows in enumerate(
        (initial_rows, [], all_rows, edge_cases), start=1
    ):
        silver_df = incremental.merge_silver(
            store,
            TRANSACTIONAL,
            table(spark, "transactional_ledger", rows),
            delivery_number,
        )

    expected_df = cleaning.select_silver_columns(
        table(spark, "transactional_ledger", all_rows).distinct()
    )
    assert sorted(
        map(repr, silver_df.drop(*cleaning.LINEAGE_COLUMNS).collect())
    ) == sorted(map(repr, expected_df.collect()))
    assert values(silver_df.groupBy("first_delivery").count()) == [(1, 55), (3, 53)]


def test_moving_year_end_to_mid_month_does_not_shuffle_silver(
    spark, source, tmp_path, shuffles
):
    output_dir = str(tmp_path / "out")
    layers.silver_to_gold(
        spark,
        write_inputs(
            Path(source), transactional_ledger=[make_payment(date=date(2025, 8, 2))]
        ),
        output_dir,
    )
    calendar_source = write_inputs(
        tmp_path / "moved",
        figure_records=[make_figure_record(fiscal_year_end="1 August 2026")],
    )
    changed_df = incremental.apply_calendar_change(
        spark, [calendar_source, source], output_dir
    )

    assert values(changed_df, "collections", "window_change") == [(10.0, "moved")]
    assert 0 < max(shuffles) < MAX_SHUFFLE_BYTES


def test_parsed_ledgers_and_silver_use_zstd_compression(spark, tmp_path):
    inputs = Inputs(spark, write_csv_ledgers(tmp_path / "csv", [make_payment()]))
    silver = layers.publish_silver(Store(spark), layers.build_silver(inputs))
    for df in (inputs.ledgers()[TRANSACTIONAL], silver[TRANSACTIONAL]):
        footers = (
            parquet.read_metadata(urlparse(file).path) for file in df.inputFiles()
        )
        assert {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        } == {"ZSTD"}


def test_duplicate_candidates_are_limited_to_dates_in_delivery(spark):
    days = [None, date(1925, 8, 1), *(date(2025, 8, day) for day in (1, 15, 31))]
    store = Store(spark)
    stored_df = table(
        spark, "transactional_ledger", [make_payment(date=day) for day in days]
    )
    incremental.merge_silver(store, TRANSACTIONAL, stored_df, 1)

    raw_df = stored_df.filter("NOT date <=> DATE'2025-08-15'")
    candidates_df = incremental.load_duplicate_candidates(
        store, TRANSACTIONAL, raw_df, incremental.collect_booking_month_stats(raw_df)
    )
    assert values(candidates_df, "date") == [*days[:3], days[4]]


def test_malformed_records_get_line_numbers_in_single_scan(
    spark, tmp_path, monkeypatch
):
    scans, read_pieces = [], csv_records.read_pieces
    monkeypatch.setattr(
        csv_records,
        "read_pieces",
        lambda *args: scans.append(args) or read_pieces(*args),
    )
    # Synthetic rows; one amount is deliberately malformed.
    rows = [
        make_payment(memo="two\nlines"),
        make_payment(),
        make_payment(amount_zar="R 10"),
        make_payment(),
    ]
    parsed_df, malformed_df = Inputs(
        spark, write_csv_ledgers(tmp_path / "csv", rows)
    ).salvage(TRANSACTIONAL.table)

    assert values(parsed_df, "memo") == [None, None, "two\nlines"]
    assert values(malformed_df, "source_line", "faults") == [(5, "amount_zar")]
    assert len(scans) == 1


def test_build_from_csv_parses_each_ledger_once(spark, tmp_path):
    inputs = Inputs(spark, write_csv_ledgers(tmp_path / "csv", [make_payment()]))
    first_files, second_files = (
        layers.build_silver(inputs)[TRANSACTIONAL].inputFiles() for _ in range(2)
    )
    assert sorted(first_files) == sorted(second_files) and {
        Path(file).suffix for file in first_files
    } == {".parquet"}


def test_bronze_to_silver_does_not_shuffle_csv_ledger_rows(spark, tmp_path, shuffles):
    silver_df = layers.bronze_to_silver(
        spark, write_csv_ledgers(tmp_path / "csv", make_wide_payments())
    )
    assert values(silver_df, "record_id") == sorted(f"T{n}" for n in range(ROWS))
    assert 0 < max(shuffles) < MAX_SHUFFLE_BYTES


def test_spend_aggregation_does_not_shuffle_ledger_rows(spark, source, shuffles):
    assert values(spend.pillar_spend_long(spark, source), "transaction_count") == [ROWS]
    assert values(spend.fiscal_pillar_spend(spark, source), "transaction_count") == [
        0,
        0,
        ROWS,
    ]
    assert 0 < max(shuffles) < MAX_SHUFFLE_BYTES


def test_build_gold_from_raw_ledgers_does_not_shuffle_ledger_rows(spark, source):
    features_df = layers.build_gold(Inputs(spark, source))
    assert values(features_df, "collections") == [10.0 * ROWS]
    assert 0 < max_shuffle_bytes(features_df) < MAX_SHUFFLE_BYTES


def test_writing_wallet_model_does_not_shuffle_ledger_rows(spark, source, shuffles):
    model_df = benchmark.wallet_model(
        spark, write_inputs(Path(source), current_extracts=[], fx_rates=RATES)
    )
    assert values(model_df, "entity_name") == ["Acme"]
    assert 0 < max(shuffles) < MAX_SHUFFLE_BYTES


def test_only_rows_with_reused_ids_are_grouped_by_all_columns(spark, source):
    other_client_row = make_payment(transaction_id="T7", entity_id="E2")
    reused_df = quality.reused_ledger_ids(
        spark, write_inputs(Path(source), transactional_ledger=[other_client_row])
    )
    assert values(reused_df, "record_id", "entity_ids", "reuse_kind") == [
        ("T0", 1, "exact_repeat"),
        ("T7", 2, "reused"),
    ]
    assert 0 < max_shuffle_bytes(reused_df) < MAX_SHUFFLE_BYTES


def create_yearly_windows_df(spark, entity_names):
    schema = "entity_name string, fiscal_year int, window_start date, window_end date"
    return create_df(
        spark,
        schema,
        [(name, 2026, date(2025, 7, 1), date(2026, 6, 30)) for name in entity_names],
    )


def test_fiscal_window_time_buckets_are_not_broadcast(spark, capsys):
    payments_df = table(spark, "transactional_ledger", [make_payment()])
    assigned_df = fiscal.assign_fiscal_year(
        payments_df, create_yearly_windows_df(spark, ["Acme"])
    )
    assigned_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert values(assigned_df, "fiscal_year") == [2026]


def test_gold_shuffle_partitions_scale_with_input_size(spark, source, monkeypatch):
    session = spark.newSession()
    observed_configs = []
    original_replace = Store.replace
    session.conf.set("spark.sql.shuffle.partitions", "2")
    config_keys = (
        "coalescePartitions.initialPartitionNum",
        "advisoryPartitionSizeInBytes",
    )

    def get_aqe_config():
        return [
            session.conf.get(f"spark.sql.adaptive.{key}", None) for key in config_keys
        ]

    partition_bytes = (
        sum(file.stat().st_size for file in Path(source).glob("*_ledger.parquet/*"))
        // 5
    )
    monkeypatch.setattr(
        "walletlens.session.SHUFFLE_PART_BYTES", partition_bytes, raising=False
    )
    monkeypatch.setattr(
        Store,
        "replace",
        lambda *args: observed_configs.append(get_aqe_config())
        or original_replace(*args),
    )
    silver = layers.build_silver(Inputs(session, source))
    features_df = layers.publish_gold(
        Store(session), silver, create_yearly_windows_df(session, ["Acme"])
    )

    assert values(features_df, "collections") == [10.0 * ROWS]
    assert observed_configs[0] == ["5", f"{partition_bytes}"] and get_aqe_config() == [
        None,
        None,
    ]


def test_monthly_totals_join_does_not_replicate_windows(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    windows_df = create_yearly_windows_df(
        spark, ["Acme", *(f"C{n}" for n in range(ROWS))]
    )
    features_df = gold.build_gold(
        {TRANSACTIONAL: table(spark, "transactional_ledger", [make_payment()])},
        windows_df,
    )
    assert values(features_df, "entity_name", "fiscal_year", "collections") == [
        ("Acme", 2026, 10.0)
    ]
    assert 0 < max_shuffle_bytes(features_df) < 100 * ROWS


def test_gzip_ledger_is_split_into_row_groups_for_parallel_reads(spark, tmp_path):
    # Use random references so the data compresses poorly.
    rng = random.Random(0)
    rows = [
        make_payment(transaction_id=f"T{n}", reference=rng.randbytes(ROW_WIDTH).hex())
        for n in range(20_000)
    ]
    csv_dir = tmp_path / f"{TRANSACTIONAL.table}.csv"
    csv_dir.mkdir()
    with gzip.open(csv_dir / "all.csv.gz", "wt", compresslevel=1, newline="") as file:
        writer = csv.DictWriter(file, list(SCHEMAS[TRANSACTIONAL.table]))
        writer.writeheader()
        writer.writerows(rows)

    parsed_df = Inputs(spark, tmp_path).columnar(TRANSACTIONAL.table)
    footers = [
        parquet.read_metadata(urlparse(file).path) for file in parsed_df.inputFiles()
    ]
    row_group_sizes = [
        footer.row_group(n).num_rows
        for footer in footers
        for n in range(footer.num_row_groups)
    ]
    assert sum(row_group_sizes) == len(rows) and max(row_group_sizes) < len(rows) // 2


def test_full_build_materializes_fiscal_windows_before_gold(spark, source, monkeypatch):
    def abort_publish_gold(store, silver, windows, label):
        raise InterruptedError(windows)

    monkeypatch.setattr(layers, "publish_gold", abort_publish_gold)
    with pytest.raises(InterruptedError) as exc_info:
        refresh.raw_to_portfolio(spark, write_inputs(Path(source), fx_rates=RATES))

    (windows_df,) = exc_info.value.args
    assert values(windows_df, "entity_name", "window_end") == [
        ("Acme", date(2026, 6, 30))
    ]
    assert not any(source in file for file in windows_df.inputFiles())


def test_salted_join_replicates_only_requested_answers(spark, monkeypatch):
    lookup_dfs = []

    def salted_join_spy(df, lookup_df, *args, **kwargs):
        lookup_dfs.append(lookup_df)
        return frames.salted_join(df, lookup_df, *args, **kwargs)

    monkeypatch.setattr(answers, "salted_join", salted_join_spy)
    questions_df = create_df(
        spark,
        "question_id long, intent string, entity_name string, top_n int",
        [(1, "explain", "Acme")],
    )
    metric_columns = (
        "internal_zar",
        "predicted_share_pct",
        "predicted_total_wallet_zar_m",
        "predicted_gap_zar_m",
    )
    prediction_schema = f"entity_name string, target string, fiscal_year int, pillar int, {' double, '.join(metric_columns)} double"
    predictions_df = create_df(
        spark,
        prediction_schema,
        [("Acme", "collections", 2026, 1, 1e6, 25.0, 4.0, 3.0)],
    )
    empty_dfs = (
        frames.create_empty_df(spark, schema)
        for schema in (wallet.BENCHMARK_SCHEMA, anomalies.FINDING_SCHEMA)
    )
    answers_df = answers.answer_questions(
        questions_df, predictions_df.select("entity_name"), predictions_df, *empty_dfs
    )

    assert values(answers_df, "question_id", "finding", "amount_zar_m") == [
        (1, "collections", 3.0)
    ]
    assert values(lookup_dfs[-1], "intent", "subject") == [("explain", "Acme")]
