"""Tests for the command-line interface."""

from datetime import date

import pytest

from tests.builders import write_inputs, make_instrument, make_payment, values
from walletlens.cli import discover_jobs, main
from walletlens.sources.store import Store


def test_job_accepts_parameters_as_options(spark, tmp_path, capsys):
    rows = [make_payment(date=date(2020, 1, 5)), make_payment(amount_zar=99.0)]
    source = write_inputs(
        tmp_path / "in",
        transactional_ledger=rows,
        trade_ledger=[],
        cross_border_ledger=[],
    )
    period_args = ["--first-day", "2020-01-01", "--last-day", "2020-12-31"]
    main(
        [
            "pillar_spend_long",
            "--source",
            source,
            *period_args,
            "--save",
            str(tmp_path / "saved"),
        ]
    )

    assert "transactional_banking" in capsys.readouterr().out
    assert values(
        Store(spark, str(tmp_path / "saved")).read("pillar_spend_long"),
        "internal_spend_zar",
    ) == [10.0]


def test_streaming_job_accepts_ledger_and_batch_size_options(spark, tmp_path):
    for amount in (1.0, 2.0):
        source = write_inputs(
            tmp_path / "in", trade_ledger=[make_instrument(value_zar=amount)]
        )
    output = str(tmp_path / "out")
    main(
        [
            "stream_silver_ingest",
            "--source",
            source,
            "--output",
            output,
            "--ledger=trade",
            "--files-per-batch=1",
        ]
    )
    assert [
        version.label for version in Store(spark, output).versions("silver/trade")
    ] == ["batch-0", "batch-1"]


def test_missing_input_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["cleaning_audit", "--source", str(tmp_path)])
    assert "transactional_ledger" in capsys.readouterr().err


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in discover_jobs())
