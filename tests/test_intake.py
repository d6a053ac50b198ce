"""Tests for ingesting CSV ledgers with malformed records. All data is synthetic and deliberately corrupted."""

import csv
import random
from datetime import date
from pathlib import Path

import pytest

from tests.builders import make_instrument, make_payment, table, values
from walletlens.domain import LEDGERS, TRANSACTIONAL
from walletlens.plans import incremental, intake, layers
from walletlens.sources import csv_records
from walletlens.sources.csv_files import read_csv_permissive
from walletlens.sources.schemas import SCHEMAS
from walletlens.sources.splits import MalformedFileError
from walletlens.sources.store import Store

SCHEMA = {"id": "int", "day": "date", "record": "string"}
HEADER = "id,day,record"
DAY = date(2025, 8, 1)

MALFORMED_ROWS = {
    "x,2025-08-01,plain": "id",
    "99999999999,2025-08-01,plain": "id",
    "1,2025-02-30,plain": "day",
    '"1,5",01/08/2025,': "id,day",
    'x,2025-08-01,"two\nlines"': "id",
    "1,2025-08-01,one,too many": "field_count",
    "1,2025-08-01": "field_count",
    "Total": "field_count",
}
# Raw CSV fields and their parsed values. The last embeds the text of a malformed record but is itself valid.
CSV_FIELD_CASES = {
    "": None,
    '""': "",
    '5" pipe': '5" pipe',
    '"see\nx,2025-08-01,plain\n"': "see\nx,2025-08-01,plain\n",
}


@pytest.fixture
def small_splits(configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1501",
            "spark.sql.files.openCostInBytes": "0",
        }
    )


def export_ledgers(folder, **ledgers):
    folder.mkdir()
    for ledger in LEDGERS:
        with open(folder / f"{ledger.table}.csv", "w", newline="") as file:
            writer = csv.DictWriter(file, SCHEMAS[ledger.table])
            writer.writeheader()
            writer.writerows(ledgers.get(ledger.name, ()))
    return folder


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_every_record_is_parsed_or_quarantined_with_line_number(
    spark, tmp_path, small_splits, line_end
):
    rng = random.Random(1)
    valid_rows = []
    corrupt_rows = []
    for name in ("a.csv", "b.csv"):
        text = HEADER + line_end
        for row_id in range(150):
            if rng.random() < 0.2:
                record = rng.choice(list(MALFORMED_ROWS))
                corrupt_rows.append(
                    (name, text.count("\n") + 1, MALFORMED_ROWS[record], record)
                )
            else:
                raw_field = rng.choice(list(CSV_FIELD_CASES))
                record = f"{row_id},{DAY},{raw_field}"
                valid_rows.append((name, row_id, DAY, CSV_FIELD_CASES[raw_field]))
            text += record + line_end
        (tmp_path / name).write_bytes(text.encode())

    for actual, expected in zip(
        read_csv_permissive(spark, str(tmp_path), SCHEMA), (valid_rows, corrupt_rows)
    ):
        assert [(Path(file).name, *rest) for file, *rest in values(actual)] == expected


def test_line_number_lookup_does_not_shuffle_other_records(
    spark, tmp_path, small_splits
):
    (tmp_path / "a.csv").write_text(
        "\n".join([HEADER, *(f"{row_id},{DAY},plain" for row_id in range(500))])
    )
    target_df = spark.sql(f"SELECT '400,{DAY},plain' AS record")
    assert values(
        csv_records.read_numbered_records(
            spark, str(tmp_path), HEADER, 3, among=target_df
        ),
        "line",
    ) == [402]


def test_corrected_record_merges_into_silver_after_intake(spark, tmp_path):
    malformed_payment = make_payment(transaction_id="T2", amount_zar="R 5")
    source = export_ledgers(
        tmp_path / "in",
        transactional=[make_payment(), make_payment(), malformed_payment],
        trade=[make_instrument()],
    )
    store = Store(spark, tmp_path / "out")

    assert values(
        intake.intake_ledger_files(spark, source, store.folder, tolerance=1 / 3)
    ) == [
        ("cross_border", 0, 0, 0.0, None, None),
        ("trade", 1, 0, 10.0, DAY, DAY),
        ("transactional", 2, 1, 20.0, DAY, DAY),
    ]
    assert values(
        store.read(intake.corrupt_records_table(TRANSACTIONAL)), "source_line", "faults"
    ) == [(4, "amount_zar")]

    redelivery = table(
        spark,
        TRANSACTIONAL.table,
        [make_payment(), {**malformed_payment, "amount_zar": 5.0}],
    )
    silver = incremental.merge_silver(store, TRANSACTIONAL, redelivery, delivery=1)
    assert values(silver, "transaction_id", "amount_zar", "first_delivery") == [
        ("T1", 10.0, 0),
        ("T2", 5.0, 1),
    ]


def test_malformed_export_is_rejected_and_leaves_silver_unchanged(spark, tmp_path):
    store = Store(spark, tmp_path / "out")
    store.replace(
        layers.silver_table(TRANSACTIONAL),
        table(spark, TRANSACTIONAL.table, [make_payment()]),
    )
    source = export_ledgers(
        tmp_path / "in",
        transactional=[make_payment(transaction_id="T2")],
        trade=[make_instrument(tenor_days="3m")],
    )

    with pytest.raises(MalformedFileError, match="1 in trade"):
        intake.intake_ledger_files(spark, source, store.folder)
    assert values(store.read(layers.silver_table(TRANSACTIONAL)), "transaction_id") == [
        "T1"
    ]
    assert values(
        store.read(intake.RECEIPTS_TABLE), "ledger", "unreadable_records"
    ) == [("trade", 1), ("transactional", 0)]
