"""Tests for data skew: a hot key must not end up in a single task, even when no table is small enough to broadcast."""

from datetime import date

import pytest

from tests.builders import create_df, table, values
from walletlens.domain import TRANSACTIONAL
from walletlens.functions import frames
from walletlens.operators import answers, fiscal, gold, report_pages
from walletlens.operators.anomalies import FINDING_SCHEMA
from walletlens.operators.linking import NameIndex, generate_candidate_spans
from walletlens.operators.ordering import with_row_number, with_group_row_number
from walletlens.operators.wallet import BENCHMARK_SCHEMA

ROWS = 20_000


@pytest.fixture(autouse=True)
def large_cluster(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "48",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )


def max_partition_share(df):
    sizes = [
        size
        for _, size in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(sizes) == ROWS
    return max(sizes) / ROWS


def test_fiscal_window_join_distributes_hot_client(spark):
    transactions = spark.range(ROWS).selectExpr(
        "'Acme' AS entity_name", f"DATE'2023-07-01' + int(id * 1096 / {ROWS}) AS date"
    )
    windows = create_df(
        spark,
        "entity_name string, fiscal_year int, window_start date, window_end date",
        [
            ("Acme", year, date(year - 1, 7, 1), date(year, 6, 30))
            for year in (2024, 2025, 2026)
        ],
    )
    assert max_partition_share(fiscal.assign_fiscal_year(transactions, windows)) < 0.25


def test_page_filter_distributes_large_document(spark):
    pages = spark.range(ROWS).selectExpr(
        "'huge.pdf' AS doc_path", "int(id) AS page_no", "'Rm inventories' AS text"
    )
    assert max_partition_share(report_pages.filter_relevant_pages(pages)) < 0.3


def test_row_numbering_distributes_tied_values(spark):
    tied_df = spark.range(ROWS).selectExpr("id", "7 AS gap")
    assert max_partition_share(with_row_number(tied_df, ["gap", "id"], "place")) < 0.1
    assert (
        max_partition_share(
            with_group_row_number(tied_df, ["gap"], ["id"], "place").filter(
                "place = id + 1"
            )
        )
        < 0.1
    )


def test_hot_client_day_is_aggregated_to_one_row(spark):
    transactions = spark.range(ROWS).selectExpr(
        "'Acme' AS entity_name",
        "DATE'2025-01-01' AS date",
        "'collections' AS leg_type",
        "0.1D AS amount_zar",
    )
    windows = frames.add_columns(
        transactions.limit(1),
        fiscal_year="2025",
        window_start="date",
        window_end="date",
    )
    assert values(
        gold.compute_movements({TRANSACTIONAL: transactions}, windows),
        "money_in",
        "payments_in",
    ) == [(ROWS / 10, ROWS)]


@pytest.mark.parametrize("how, unmatched", [("inner", 0), ("left", 2 * ROWS // 5)])
def test_skew_join_distributes_hot_and_null_keys(spark, monkeypatch, how, unmatched):
    monkeypatch.setattr(frames, "HOT_KEYS", 1)
    df = spark.range(ROWS, numPartitions=20).selectExpr(
        "array(NULL, -id, 0, 0, id % 100 + 1)[id % 5] AS key"
    )
    totals = frames.aggregate(df.filter("key >= 0"), ["key"], size="count(*)")
    joined = frames.skew_join_totals(df, totals, ["key"], "size", how)

    assert (
        values(joined.groupBy("size").count())
        == [(None, unmatched), (200, 4000), (8000, 8000)][not unmatched :]
    )
    assert how == "inner" or max_partition_share(joined) < 0.1


def test_undersized_prefilter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(frames, "PREFILTER_SLOTS", 1)
    retained_ids = values(
        frames.prefilter(spark.range(1000), spark.range(10), "id"), "id"
    )
    assert retained_ids[:10] == list(range(10)) and len(retained_ids) < 300


@pytest.mark.parametrize(
    "text", ["'Brief me on Acme'", "'Good morning'", "string(NULL)"]
)
def test_entity_linking_distributes_duplicate_questions(spark, text):
    questions = spark.range(ROWS, numPartitions=20).selectExpr(
        "id AS question_id", f"{text} AS text"
    )
    assert (
        max_partition_share(
            NameIndex(create_df(spark, "entity_name string", [("Acme",)])).link(
                questions
            )
        )
        < 0.1
    )


def test_answer_questions_distributes_hot_intents(spark):
    labelled = spark.range(ROWS, numPartitions=20).selectExpr(
        "id AS question_id",
        "if(id % 2 = 0, 'top', 'unmatched') AS intent",
        "5 AS top_n",
        "string(NULL) AS entity_name",
    )
    predictions = create_df(
        spark,
        "entity_name string, target string, pillar int, internal_zar double, predicted_share_pct double,"
        " predicted_total_wallet_zar_m double, predicted_gap_zar_m double",
        [("Acme", "trade_payables", 2, 1e6, 50.0, 2.0, 1.0)],
    )
    model, findings = (
        frames.create_empty_df(spark, schema)
        for schema in (BENCHMARK_SCHEMA, FINDING_SCHEMA)
    )
    answered = answers.answer_questions(
        labelled, predictions.select("entity_name"), predictions, model, findings
    )
    assert max_partition_share(answered.filter("answer != ''")) < 0.2


def test_long_name_does_not_inflate_candidate_spans_for_other_texts(spark):
    long_name = "Acme-" + "x" * 5000
    positions = create_df(
        spark,
        "anchor string, room int",
        [("good mor", 12), ("acme-xxx", 12), ("acme-xxx", 20)],
    )
    names = create_df(spark, "anchor string, span int", [("acme-xxx", len(long_name))])
    assert values(generate_candidate_spans(positions, names), "span") == [
        len(long_name) % 64
    ]

    index = NameIndex(create_df(spark, "entity_name string", [(long_name,), ("Bolt",)]))
    questions = table(
        spark,
        "banker_questions",
        enumerate([f"Bolt or {long_name}?", f"Bolt or {long_name[:-1]}?"]),
    )
    assert values(index.link(questions), "question_id", "entity_name") == [
        (0, long_name),
        (1, "Bolt"),
    ]
