"""Tests for JSON feed validation. All entries are synthetic, with deliberate data entry errors."""

import json

import pytest

from tests.builders import values
from walletlens.plans.intake import figure_feed_problems
from walletlens.sources.inputs import MissingInputError
from walletlens.sources.splits import MalformedFileError

FINDING_COLUMNS = ("entry_no", "company", "field", "problem", "value")


def test_array_feed_reports_each_error_type_with_entry_number(spark, tmp_path):
    entries = [
        '{"canonical": "A", "fiscal_year": 2025, "revenue": 1, "inventory": null, "notes": "NaN }"}',
        '{"canonical": "B", "fiscal_year": 2025.5, "revenue": "1,200", "inventory": {"total": 3}, "cost_of_sales": 2}',
        '{"canonical": "C" "fiscal_year": 2025}',
        '{"canonical": "D", "Revenue": 5}',
        '{"canonical": "E", "fiscal_year": 2025, "revenue": 1, "revenue": 2, "inventory": NaN}',
        "null",
    ]
    (tmp_path / "figure_records.json").write_text("[\n" + ",\n".join(entries) + "\n]\n")
    assert values(figure_feed_problems(spark, tmp_path), *FINDING_COLUMNS) == [
        (2, "B", "fiscal_year", "wrong_type", "2025.5"),
        (2, "B", "inventory", "wrong_type", '{"total":3}'),
        (2, "B", "revenue", "wrong_type", "1,200"),
        (3, "C", None, "malformed", entries[2]),
        (4, "D", "Revenue", "unknown_field", "5"),
        (4, "D", "fiscal_year", "missing", None),
        (5, "E", "inventory", "not_finite", "NaN"),
        (5, "E", "revenue", "overwritten", "1"),
        (6, None, None, "malformed", None),
    ]


def test_keyed_feed_validation_skips_metadata(spark, tmp_path):
    malformed_member = '"c": {"revenue": 1,}'
    members = [
        '"_meta": {"unit": "m"}',
        '"a": {"revenue": ""}',
        '"b": null',
        '"a": {}',
        malformed_member,
        '"d": 7',
    ]
    (tmp_path / "current_figures.json").write_text("{" + ", ".join(members) + "}")
    (tmp_path / "company_registry.json").write_text("[]")
    assert values(figure_feed_problems(spark, tmp_path), *FINDING_COLUMNS) == [
        (2, "a", "revenue", "wrong_type", ""),
        (4, "a", None, "repeated_company", "2"),
        (5, "c", None, "malformed", malformed_member),
        (6, "d", None, "malformed", "7"),
    ]


def test_entries_are_numbered_per_file_across_splits(spark, tmp_path, configure):
    (folder := tmp_path / "figure_records.json").mkdir()
    for name, indent in {"one_line": None, "indented": 2}.items():
        records = [
            {"canonical": f'}}"{n}', "fiscal_year": 2025 if n % 70 else "FY25"}
            for n in range(1, 300)
        ]
        (folder / name).write_text(json.dumps(records, indent=indent))
    configure({"spark.sql.files.maxPartitionBytes": "2048"})
    findings = values(
        figure_feed_problems(spark, tmp_path),
        "right(source_file, 8)",
        "entry_no",
        "company",
    )
    assert findings == [
        (name, n, f'}}"{n}')
        for name in ("indented", "one_line")
        for n in (70, 140, 210, 280)
    ]


def test_missing_or_truncated_feed_raises(spark, tmp_path):
    with pytest.raises(MissingInputError, match="figure_records.json"):
        figure_feed_problems(spark, tmp_path)
    (tmp_path / "figure_records.json").write_text('[{"canonical": "A"}, {"canonical"')
    with pytest.raises(MalformedFileError, match="cut short"):
        figure_feed_problems(spark, tmp_path)
