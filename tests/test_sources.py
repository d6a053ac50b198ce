"""Tests for the input readers (all formats) and the output data store."""

import csv
import json
import logging
import random
import shutil
from datetime import date
from pathlib import Path

import pytest

from tests.builders import (
    write_inputs,
    create_df,
    make_payment,
    table,
    read_part_files,
    values,
)
from walletlens.plans.reports import list_report_files
from walletlens.sources import store as store_module
from walletlens.sources.csv_files import read_csv
from walletlens.sources.files import Location
from walletlens.sources.inputs import Inputs, MissingInputError
from walletlens.sources.schemas import MissingColumnsError
from walletlens.sources.store import Store, build_partition_filter
from walletlens.streaming.runner import append_batch

EDGE_CASE_TEXTS = [
    None,
    "",
    " padded ",
    "NULL",
    'a "quote", a comma',
    "C:\\path\\",
    "a\nb",
    "a\r\nb",
    "a\rb",
    "付款",
    "#1",
]


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    ledger_df = table(
        spark,
        "transactional_ledger",
        [make_payment(memo=text, reference=text) for text in EDGE_CASE_TEXTS],
    )
    export_dir = Store(spark, str(tmp_path)).export_csv("ledger", ledger_df)
    assert values(read_csv(spark, export_dir, dict(ledger_df.dtypes))) == values(
        ledger_df
    )


def test_csv_with_bom_and_crlf_resolves_columns_by_name(spark, tmp_path):
    (tmp_path / "sheet.csv").write_bytes(
        '\ufeffsize,extra,note\r\nNaN,x,"a\r\nb"\r\n2,y,plain\r\n'.encode()
    )
    df = read_csv(
        spark, str(tmp_path / "sheet.csv"), {"note": "string", "size": "double"}
    )
    assert values(df) == [("a\r\nb", None), ("plain", 2.0)]


def write_notes_csv(folder, notes, line_end="\n"):
    """Write the notes to a single CSV file with sequential IDs and return its path."""
    with open(folder / "notes.csv", "w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file, lineterminator=line_end, quoting=csv.QUOTE_STRINGS)
        writer.writerows(
            [
                ("first", "id", "last"),
                *((note, n, note) for n, note in enumerate(notes)),
            ]
        )
    return str(folder / "notes.csv")


NOTE_SCHEMA = {"id": "int", "first": "string", "last": "string"}


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_csv_is_split_across_partitions(spark, tmp_path, configure, line_end):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "997",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    notes = random.Random(1).choices(
        [*EDGE_CASE_TEXTS, '"\n\n"\n', "long\n" * 500], [*[9] * 12, 1], k=300
    )
    df = read_csv(spark, write_notes_csv(tmp_path, notes, line_end), NOTE_SCHEMA)
    assert values(df) == [(n, note, note) for n, note in enumerate(notes)]
    assert len(set(values(df, "spark_partition_id()"))) > 5


def test_record_like_line_in_quoted_field_is_not_parsed_as_record(spark, tmp_path):
    notes = ["pasted:\na,7,b\nend", "plain"]
    assert (
        values(read_csv(spark, write_notes_csv(tmp_path, notes), NOTE_SCHEMA), "first")
        == notes
    )


@pytest.mark.parametrize(
    "other_file",
    ["last,id,first\na,1,b\n", "first,id,last\na,one,b\n", "first,id,last\na,1\n"],
)
def test_header_mismatch_or_malformed_record_raises(spark, tmp_path, other_file):
    (tmp_path / "1.csv").write_text("first,id,last\na longer one,1,b\n\n")
    (tmp_path / "2.csv").write_text(other_file)
    with pytest.raises(
        Exception, match="2.csv does not start with the header|MALFORMED"
    ):
        read_csv(spark, str(tmp_path), NOTE_SCHEMA).collect()


def test_missing_columns_error_lists_column_names(spark, tmp_path):
    (tmp_path / "fiscal_fallback.csv").write_text("entity_name,year\nAcme,2025\n")
    spark.range(1).selectExpr("id AS question_id").write.parquet(
        str(tmp_path / "banker_questions.parquet")
    )
    inputs = Inputs(spark, str(tmp_path))
    with pytest.raises(MissingColumnsError, match="fiscal_year, fiscal_year_end"):
        inputs.optional("fiscal_fallback")
    with pytest.raises(MissingColumnsError, match="columns: text"):
        inputs.require("banker_questions")


def test_missing_inputs_raise_unless_optional(spark, tmp_path):
    inputs = Inputs(spark, str(tmp_path))
    assert inputs.optional("current_extracts").isEmpty()
    with pytest.raises(MissingInputError, match="trade_ledger, fx_rates"):
        inputs.require("trade_ledger", "fx_rates")


def test_first_folder_containing_input_takes_precedence(spark, tmp_path):
    newer_dir = write_inputs(tmp_path / "newer", banker_questions=[(1, "new")])
    older_dir = write_inputs(
        tmp_path / "older",
        banker_questions=[(1, "old")],
        analyst_notes=[(1, "briefing", "kept")],
    )
    inputs = Inputs(spark, [newer_dir, older_dir])
    assert values(inputs["banker_questions"], "text") + values(
        inputs["analyst_notes"], "text"
    ) == ["new", "kept"]


def test_missing_line_and_record_numbers_are_assigned_in_file_order(spark, tmp_path):
    (tmp_path / "fiscal_fallback.csv").write_text(
        "entity_name,fiscal_year,fiscal_year_end\nZed,2025,x\nAcme,2025,y\n"
    )
    csv_rows = values(
        Inputs(spark, str(tmp_path))["fiscal_fallback"], "line_no", "entity_name"
    )
    (tmp_path / "figure_records.json").write_text(
        json.dumps([{"canonical": "Zed"}, {"canonical": "Acme"}])
    )
    json_rows = values(
        Inputs(spark, tmp_path)["figure_records"], "record_no", "canonical"
    )
    assert (
        [name for _, name in csv_rows]
        == [name for _, name in json_rows]
        == ["Zed", "Acme"]
    )


def test_reads_json_feeds(spark, tmp_path):
    feeds = {
        "figure_records": [
            {"record_no": 1, "canonical": "acme", "fiscal_year": 2025, "revenue": 7}
        ],
        "fx_rates": {
            "date": "2026-07-01",
            "rates_to_zar": {"ZAR": 1, "USD": 17.5},
            "note": "spot",
        },
        "current_extracts": [{"folder": "acme", "notes": "read"}, {"folder": "unread"}],
        "current_figures": {
            "_meta": "in millions",
            "acme": {"currency": "USD", "revenue": 5},
            "bare": {},
        },
    }
    for name, content in feeds.items():
        (tmp_path / f"{name}.json").write_text(json.dumps(content, indent=2))
    inputs = Inputs(spark, str(tmp_path))

    assert values(inputs["figure_records"], "canonical", "revenue", "inventory") == [
        ("acme", 7.0, None)
    ]
    assert values(inputs["fx_rates"]) == [
        ("USD", 17.5, date(2026, 7, 1)),
        ("ZAR", 1.0, date(2026, 7, 1)),
    ]
    assert values(inputs["current_figures"], "folder", "figures.revenue") == [
        ("acme", 5.0),
        ("bare", None),
    ]
    assert values(inputs["current_extracts"], "notes", "figures.currency") == [
        (None, None),
        ("read", "USD"),
    ]


def test_reads_notes_from_markdown_files(spark, tmp_path):
    for name, text in {
        "briefing/12.md": "## Société\r\nbody",
        "answers/week 3.md": "### Q: why?",
    }.items():
        (tmp_path / "analyst_notes" / name).parent.mkdir(parents=True)
        (tmp_path / "analyst_notes" / name).write_bytes(text.encode())
    notes_df = Inputs(spark, str(tmp_path))["analyst_notes"]
    assert values(notes_df, "kind", "note_id = 12", "text") == [
        ("answers", False, "### Q: why?"),
        ("briefing", True, "## Société\r\nbody"),
    ]


def test_lists_report_files_from_report_folders(spark, tmp_path):
    for name in (
        "reports-2024/acme sa/AFS 100% #2.pdf",
        "reports/acme/notes.txt",
        "reports/_extracted/copy.pdf",
    ):
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_text("made up")
    assert values(
        list_report_files(spark, str(tmp_path)),
        "doc_path",
        "target_year",
        "is_statement",
        "size_bytes",
    ) == [("reports-2024/acme sa/AFS 100% #2.pdf", 2024, True, 7)]


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def test_replace_exposes_only_last_committed_write(spark, store):
    store.replace("numbers", spark.range(1))
    store.replace("numbers", spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        store.replace(
            "numbers",
            spark.range(3).selectExpr("if(id < 2, id, raise_error('stopped')) AS id"),
        )

    assert values(Store(spark, store.folder).read("numbers"), "id") == [0, 1]
    assert [Path(path).name for path in store.superseded("numbers")] == [
        "00000001-full"
    ]
    assert values(store.replace("numbers", spark.range(3)), "id") == [0, 1, 2]


def test_append_batch_is_idempotent_without_probing_earlier_batches(
    spark, store, monkeypatch
):
    for batch_id in (1, 2, 1):
        append_batch(store, "numbers", spark.range(2), batch_id)
    assert (
        store.read("numbers").count(),
        store.read("numbers", "batch-2").count(),
    ) == (4, 2)

    monkeypatch.setattr(Location, "has", lambda _, path: pytest.fail(f"probed {path}"))
    append_batch(store, "numbers", spark.range(2), 3)
    with pytest.raises(ValueError, match="label"):
        store.append("numbers", spark.range(2), "../elsewhere")


def test_replayed_batch_is_skipped_after_compaction(
    spark, store, monkeypatch, tmp_path_factory
):
    monkeypatch.setattr(store_module, "MERGE_WIDTH", 3)
    for batch_id in range(14):
        append_batch(
            store,
            "numbers",
            spark.range(batch_id, batch_id + (batch_id != 4), numPartitions=1),
            batch_id,
        )
    assert [version.tier for version in store.versions("numbers")] == [2, 1, 0, 0]

    # Simulate a retention policy by copying the store without its superseded versions.
    retained_dir = tmp_path_factory.mktemp("kept")
    expired_versions = [Path(path).name for path in store.superseded("numbers")]
    shutil.copytree(
        store.folder,
        retained_dir,
        ignore=shutil.ignore_patterns(*expired_versions),
        dirs_exist_ok=True,
    )
    for target_store in (store, Store(spark, retained_dir)):
        for batch_id in (0, 4, 10, 13):
            append_batch(target_store, "numbers", spark.range(1), batch_id)
        assert values(target_store.read("numbers")) == [
            (n,) for n in range(14) if n != 4
        ]
        assert values(target_store.read("numbers", "batch-7")) == [(7,)]
    assert len(list((retained_dir / "numbers").iterdir())) == 4

    store.replace("numbers", spark.range(1))
    assert not store.has("numbers", "batch-7")


def test_failed_compaction_loses_no_data_and_retry_preserves_partitions(
    spark, store, monkeypatch
):
    def append_delivery(number):
        df = spark.range(2).selectExpr(f"{number} AS number", "id AS month")
        store.append("numbers", df, f"delivery-{number}", by="month")

    def fail_on_compaction(self, table, df, kind, *args, **kwargs):
        output_df = (
            df.filter("raise_error('stopped') IS NULL") if kind == "merged" else df
        )
        return original_write(self, table, output_df, kind, *args, **kwargs)

    monkeypatch.setattr(store_module, "MERGE_WIDTH", 2)
    original_write = Store._write
    append_delivery(1)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(Store, "_write", fail_on_compaction)
        append_delivery(2)
    assert values(store.read("numbers"), "number") == [1, 1, 2, 2]
    for number in (3, 4, 1):
        append_delivery(number)
    assert [version.tier for version in store.versions("numbers")] == [1, 0]
    assert values(
        store.read("numbers").filter(build_partition_filter("month", ["1"]))
    ) == [(1,), (1,), (2,), (3,), (4,)]
    assert values(store.read("numbers", "delivery-1"), "number") == [1] * 4


def test_upsert_keeps_latest_row_per_key_after_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "COMPACT_AFTER", 2)
    for rows in ([(None, 1), ("a", 1)], [("a", 2), ("b", 2)], [(None, 3)], [("b", 4)]):
        store.upsert("totals", create_df(spark, "key string, total int", rows), ["key"])
    assert values(store.read_latest("totals", ["key"])) == [
        (None, 3),
        ("a", 2),
        ("b", 4),
    ]
    assert len(store.versions("totals")) == 2


def test_logs_row_counts_even_for_empty_table(spark, store, caplog):
    with caplog.at_level(logging.INFO, "walletlens"):
        for row_count in (3, 0):
            store.replace(
                "numbers",
                spark.range(row_count).distinct(),
                counts={"written": "count(*)"},
            )
    assert [line for line in caplog.messages if "written" in line] == [
        "numbers: written=3",
        "numbers: written=0",
    ]


def test_report_renders_each_dataframe_as_markdown_table(spark, store):
    names_df = create_df(spark, "name string, n int", [("b|c", 2), ("a\nz", None)])
    assert read_part_files(
        store.write_report(
            "report", "Names", {"All": names_df, "None": names_df.limit(0)}
        )
    ) == (
        "# Names\n\n## All\n\n| name | n |\n|---|---|\n| a z | (null) |\n| b\\|c | 2 |\n"
        "\n## None\n\n| name | n |\n|---|---|\n"
    )
