"""Tests that reading large CSV and JSON files in parallel splits gives the same rows and order as a sequential read.

All test data is synthetic, and some of it is deliberately malformed.
"""

import csv
import io
import json
import random

import pytest

from tests.builders import write_inputs, make_payment, values
from walletlens.plans import layers, quality
from walletlens.sources import csv_records
from walletlens.sources.csv_files import read_csv, read_csv_with_positions
from walletlens.sources.inputs import Inputs
from walletlens.sources.json_entries import read_array_elements, read_object_members
from walletlens.sources.json_feeds import read_json_records
from walletlens.sources.schemas import SCHEMAS
from walletlens.sources.splits import MalformedFileError

SCHEMA = {"id": "int", "first": "string", "last": "string"}
HEADER = "first,id,last\n"

# Raw CSV fields as they appear in a file, including quotes and escapes.
CSV_FIELD_CASES = [
    '5" pipe',
    'a"b"c"',
    '"a,b"',
    '""""',
    '"\n"',
    '","',
    '",\n,"',
    '"""\n""\n"""',
    '"pasted:\nplain,7,plain\nend"',
    '"pasted:\n"",7,""\n"',
    '"' + "plain,1,plain\n" * 150 + '"',
]


@pytest.fixture(autouse=True)
def small_splits(configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "701",
            "spark.sql.files.openCostInBytes": "0",
        }
    )


def write_text_file(folder, name, text):
    (folder / name).write_bytes(text.encode())
    return str(folder / name)


def count_nonempty_partitions(df):
    return len(set(values(df, "spark_partition_id()")))


def test_edge_case_fields_match_sequential_parser_rows_and_line_numbers(
    spark, tmp_path
):
    rng = random.Random(1)
    fields = iter(rng.choices(["plain", *CSV_FIELD_CASES], [80, *[8] * 10, 1], k=800))
    text = (
        HEADER
        + "plain,7,plain\n" * 2
        + "".join(f"{next(fields)},{n},{next(fields)}\n" for n in range(400))
    )
    reader = csv.reader(io.StringIO(text.removeprefix(HEADER)))
    expected = []
    line_no = 2
    for first, row_id, last in reader:
        expected.append((line_no, int(row_id), first, last))
        line_no = reader.line_num + 2

    path = write_text_file(tmp_path, "odd.csv", text)
    assert values(read_csv(spark, path, SCHEMA)) == sorted(row[1:] for row in expected)
    assert (
        values(read_csv_with_positions(spark, path, SCHEMA).drop("source_file"))
        == expected
    )


@pytest.mark.parametrize(
    "cell, value, most_followed",
    [
        ('5" pipe', '5" pipe', 2),
        ('"5 pipe', '"5 pipe', 2),
        ('"see\nplain,7,plain\n"', "see\nplain,7,plain\n", 100),
    ],
)
def test_single_edge_case_field_does_not_affect_other_splits(
    spark, tmp_path, monkeypatch, cell, value, most_followed
):
    followed_counts = []
    original_follow = csv_records._follow

    def follow_spy(path, lines):
        followed_counts.append(lines.filter("is_followed").count())
        return original_follow(path, lines)

    monkeypatch.setattr(csv_records, "_follow", follow_spy)
    text = HEADER + "".join(
        f"{cell if n == 300 else 'plain'},{n},plain\n" for n in range(800)
    )
    df = read_csv(spark, write_text_file(tmp_path, "one.csv", text), SCHEMA)
    assert values(df, "id", "first") == [
        (n, value if n == 300 else "plain") for n in range(800)
    ]
    assert max(followed_counts) <= most_followed and count_nonempty_partitions(df) > 15


def test_unclosed_quote_does_not_consume_later_records(
    spark, tmp_path, configure, caplog
):
    lines = [
        '"stray,1,a',
        "b,2,b",
        'c,3,"c,c"',
        '12",4,d',
        'e,5,"two',
        'lines"',
        'f,6,"stray',
    ]
    df = read_csv(
        spark, write_text_file(tmp_path, "stray.csv", HEADER + "\n".join(lines)), SCHEMA
    )
    # A later scan may use different split boundaries, e.g. after executors are added or removed.
    configure({"spark.sql.files.maxPartitionBytes": "13"})
    assert [row[1:] for row in values(df)] == [
        ('"stray', "a"),
        ("b", "b"),
        ("c", "c,c"),
        ('12"', "d"),
        ("e", "two\nlines"),
        ("f", '"stray'),
    ]
    assert "2 opening quotes are never closed" in caplog.text


def test_later_correction_overrides_earlier_multiline_record(spark, tmp_path):
    header = "entity_name,fiscal_year,fiscal_year_end,remark\n"
    folder = tmp_path / "fiscal_fallback.csv"
    folder.mkdir()
    first_file_body = 'Acme,2025,31 May 2025,"a guess,\nto be checked"\nAcme,2025,30 June 2025,\nBolt,2025,31 May 2025,\n'
    write_text_file(folder, "1.csv", header + first_file_body)
    write_text_file(
        folder,
        "2.csv",
        header + "Bolt,2025,30 April 2025,\n" * 99 + "Bolt,2025,31 July 2025,\n",
    )
    inputs = Inputs(
        spark, write_inputs(tmp_path, figure_records=[], company_registry=[])
    )
    assert values(layers.windows(inputs), "entity_name", "month(window_end)") == [
        ("Acme", 6),
        ("Bolt", 7),
    ]


def make_edge_case_strings(count):
    rng = random.Random(2)
    return [
        "".join(rng.choices('{}[]",:\\ \né}"', k=rng.choice([0, 3, 9, 9, 30, 900])))
        for _ in range(count)
    ]


@pytest.mark.parametrize("indent", [None, 2])
def test_json_array_is_split_across_partitions_in_file_order(
    spark, tmp_path, configure, indent
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    notes = make_edge_case_strings(60)
    nested = [{"a": {}}, []]
    records = [
        {"notes": note, "unread": nested if n % 3 else 1, "fiscal_year": n}
        for n, note in enumerate(notes)
    ]
    path = write_text_file(
        tmp_path, "figure_records.json", json.dumps(records, indent=indent)
    )
    df = Inputs(spark, tmp_path)["figure_records"]
    assert values(df, "record_no", "fiscal_year", "notes") == [
        (n + 1, n, note) for n, note in enumerate(notes)
    ]
    assert count_nonempty_partitions(read_array_elements(spark, path)) > 5


@pytest.mark.parametrize("ending", [{}, {"_meta": [{"unit": "}"}, {}]}])
def test_json_object_is_split_at_member_boundaries(spark, tmp_path, ending):
    figures = {
        f"{n}{key}": {"revenue": n, "unread": {"a": [{}]}}
        for n, key in enumerate(make_edge_case_strings(60))
    }
    text = json.dumps(figures | ending) + "\n" * len(ending)
    path = write_text_file(tmp_path, "current_figures.json", text)
    df = Inputs(spark, tmp_path)["current_figures"]
    assert values(df, "folder", "figures.revenue") == sorted(
        (key, entry["revenue"]) for key, entry in figures.items()
    )
    assert max(values(read_object_members(spark, path), "length(json)")) < len(text) / 5


def test_reads_empty_json_files_and_top_level_objects(spark, tmp_path):
    for n, text in enumerate(
        ["[]", " [ ]\n", "", '{"id": 1}', '﻿[{"id": 2}]', '{"id": 3}\n{"id": 4}\n']
    ):
        write_text_file(tmp_path, f"{n}.json", text)
    assert values(read_json_records(spark, str(tmp_path), SCHEMA), "id") == [1, 2, 3, 4]


def test_empty_input_folders_return_empty_dataframes(spark, tmp_path):
    for name in (
        "trade_ledger.csv",
        "fiscal_fallback.csv",
        "figure_records.json",
        "current_figures.json",
    ):
        (tmp_path / name).mkdir()
        assert Inputs(spark, tmp_path)[name.partition(".")[0]].isEmpty()


@pytest.mark.parametrize(
    "text",
    ['[{"id": 1}, {"id": 2}', '[{"id": 1}, {"first": "a}]', '[{"id": 1}, {"id" 2}]'],
)
def test_truncated_or_malformed_json_raises(spark, tmp_path, text):
    with pytest.raises(Exception, match="is cut short|MALFORMED"):
        read_json_records(
            spark, write_text_file(tmp_path, "broken.json", text), SCHEMA
        ).collect()


def test_header_mismatch_error_includes_file_name(spark, tmp_path):
    write_text_file(tmp_path, "1.csv", HEADER + "the longest one,1,b\n")
    write_text_file(tmp_path, "2.csv", '"first","id","last"\r\na,2,b\r\n')
    assert values(read_csv(spark, str(tmp_path), SCHEMA), "id") == [1, 2]
    write_text_file(tmp_path, "3.csv", "last,id,first\na,3,b\n")
    with pytest.raises(
        MalformedFileError, match="3.csv does not start with the header"
    ):
        read_csv(spark, str(tmp_path), SCHEMA)


def test_failing_row_reports_its_starting_line_number(spark, tmp_path):
    ledgers = {
        "transactional_ledger": [
            make_payment(memo="three\nshort\nlines"),
            make_payment(amount_zar=-1.0, memo="a\nb"),
        ]
    }
    for name in ("transactional_ledger", "trade_ledger", "cross_border_ledger"):
        with open(tmp_path / f"{name}.csv", "w", newline="") as file:
            writer = csv.DictWriter(file, SCHEMAS[name])
            writer.writeheader()
            writer.writerows(ledgers.get(name, []))
    [failing_row] = quality.locate_failing_rows(spark, tmp_path).collect()
    assert failing_row.source_file.endswith("/transactional_ledger.csv")
    assert (failing_row.source_line, failing_row.reasons) == (5, "amount")
