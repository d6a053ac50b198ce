"""CSV files with a header row, read with text preserved exactly: an empty field is null and ``""`` is the empty string.

Columns are resolved by name, so column order and extra columns are ignored. A missing column, a type mismatch or
inconsistent headers across files raise an error. NaN is treated as missing and read as null.
``read_csv_permissive`` returns malformed records separately instead of failing.
"""

import csv
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, from_csv, inline_outer, struct
from pyspark.sql.streaming import DataStreamReader

from walletlens.functions.frames import select_exprs, union_all
from walletlens.functions.sql import quote
from walletlens.operators.ordering import with_row_number
from walletlens.session import materialize, spool
from walletlens.sources.csv_records import (
    read_numbered_records,
    separate_suspect_records,
    split_records,
)
from walletlens.sources.schemas import Schema, to_ddl, require_columns
from walletlens.sources.splits import Paths

_PARSE_OPTIONS = {
    "escape": '"',
    # Spark maps an empty field to this Unicode noncharacter and then to null; by default "" would become null as well.
    "nullValue": "\uffff",
    "mode": "FAILFAST",
}
WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

POSITION_COLUMNS = ("source_file", "source_line")

# Reported in ``faults`` when a record's field count differs from the header's.
FIELD_COUNT_COLUMN = "field_count"


@dataclass(frozen=True)
class _Layout:
    """The header line of the files at a path, and the schema requested from them."""

    first_line: str
    wanted: Schema

    @classmethod
    def of(cls, spark: SparkSession, path: Paths, schema: Schema) -> "_Layout":
        """Read and validate the header, falling back to the schema's column order if there are no files yet."""
        first_row = spark.read.text(path, lineSep="\n").first()
        first_line = (
            first_row.value.removeprefix("\ufeff") if first_row else ",".join(schema)
        )
        require_columns(path, next(csv.reader([first_line])), schema)
        return cls(first_line, schema)

    @property
    def columns(self) -> Schema:
        return {
            name: self.wanted.get(name, "string")
            for name in next(csv.reader([self.first_line]))
        }

    def parse(self, records: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Parse each ``record`` and return ``passthrough_cols`` followed by the requested columns."""
        parsed = from_csv("record", to_ddl(self.columns), _PARSE_OPTIONS)
        aliased_cols = (F.col(name).alias(f"_{name}") for name in passthrough_cols)
        # The generator ensures each record is parsed only once, however many downstream filters reference its fields.
        fields = records.select(*aliased_cols, inline_outer(array(parsed)))
        return self.select(fields, *(f"_{name} AS {name}" for name in passthrough_cols))

    def attempt(self, records: DataFrame) -> DataFrame:
        """Parse permissively, prepending ``source_file`` and ``unreadable``, the raw text of a malformed record."""
        parsed = inline_outer(array(_parse_permissive(self.columns)))
        fields = records.select(F.col("file").alias("_file"), parsed)
        return self.select(fields, "_file AS source_file", "_unreadable AS unreadable")

    def diagnose(self, numbered_records: DataFrame) -> DataFrame:
        """Return the malformed records with their position and ``faults``, the columns with a type mismatch."""
        parsed_cols = {
            "typed": _parse_permissive(self.columns),
            "cells": _parse_permissive(dict.fromkeys(self.columns, "string")),
        }
        parsed_struct = struct(*(col.alias(name) for name, col in parsed_cols.items()))
        malformed = numbered_records.select(
            "*", inline_outer(array(parsed_struct))
        ).filter("typed._unreadable IS NOT NULL")
        type_errors = (
            f"IF(typed.{name} IS NULL AND cells.{name} != '', {quote(name)}, NULL)"
            for name in self.wanted
        )
        faults_expr = f"IF(cells._unreadable IS NULL, concat_ws(',', {', '.join(type_errors)}), {quote(FIELD_COUNT_COLUMN)}) AS faults"
        return select_exprs(
            malformed,
            "file AS source_file",
            "line AS source_line",
            faults_expr,
            "record",
        )

    def select(self, df: DataFrame, *passthrough_exprs: str) -> DataFrame:
        value_exprs = (
            f"nanvl({name}, NULL) AS {name}" if dtype == "double" else name
            for name, dtype in self.wanted.items()
        )
        return select_exprs(df, *passthrough_exprs, *value_exprs)


def _parse_permissive(schema: Schema) -> Column:
    """Parse ``record`` in PERMISSIVE mode, with ``_unreadable`` as the corrupt record column."""
    options = {
        **_PARSE_OPTIONS,
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "_unreadable",
    }
    return from_csv("record", to_ddl({**schema, "_unreadable": "string"}), options)


def read_csv(spark: SparkSession, path: Paths, schema: Schema) -> DataFrame:
    """Read the schema's columns from a file, a directory or a list of either.

    Large files are split across tasks, even if their fields contain line breaks, stray quotes or embedded records.
    """
    layout = _Layout.of(spark, path, schema)
    return layout.parse(
        split_records(spark, path, layout.first_line, len(layout.columns))
    )


def read_csv_permissive(
    spark: SparkSession, path: Paths, schema: Schema
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows with ``source_file`` prepended, and the malformed records that would fail ``read_csv``.

    Malformed records include their full text, position and ``faults``, and are not deduplicated. Valid rows are parsed
    once and not shuffled. Lines are counted in the same scan.
    """
    layout = _Layout.of(spark, path, schema)
    scan_args = (spark, path, layout.first_line, len(layout.columns))
    plain, suspect = separate_suspect_records(
        *scan_args, _parse_permissive(layout.columns), "reading._unreadable IS NOT NULL"
    )
    valid_dfs = [
        layout.select(
            select_exprs(plain, "file AS _file", "reading.*"), "_file AS source_file"
        ),
        spool(layout.attempt(suspect).filter("unreadable IS NULL").drop("unreadable")),
    ]
    return union_all(valid_dfs), layout.diagnose(suspect)


def read_csv_with_positions(
    spark: SparkSession, path: str, schema: Schema, where: str | None = None
) -> DataFrame:
    """Like ``read_csv``, but prepend each row's ``source_file`` and starting ``source_line``; the header is line 1.

    Numbering records requires a shuffle, so the rows matching ``where`` are identified first, without one.
    """
    layout = _Layout.of(spark, path, schema)
    scan_args = (spark, path, layout.first_line, len(layout.columns))
    matching_records = None
    if where:
        parsed = layout.parse(
            select_exprs(split_records(*scan_args), "record", source_text="record"),
            "source_text",
        )
        matching_records = materialize(
            select_exprs(parsed.filter(where), record="source_text")
        )
    records = select_exprs(
        read_numbered_records(*scan_args, among=matching_records),
        "record",
        source_file="file",
        source_line="line",
    )
    return layout.parse(records, *POSITION_COLUMNS).filter(where or "true")


def read_csv_in_order(
    spark: SparkSession, path: str, schema: Schema, row_number_col: str
) -> DataFrame:
    """Read rows with ``row_number_col`` prepended. If the files lack it, number from 1 by file name and line."""
    if row_number_col in _Layout.of(spark, path, schema).columns:
        return read_csv(spark, path, {row_number_col: "bigint", **schema})
    return with_row_number(
        read_csv_with_positions(spark, path, schema), POSITION_COLUMNS, row_number_col
    ).drop(*POSITION_COLUMNS)


def stream_csv(
    spark: SparkSession, reader: DataStreamReader, path: str, schema: Schema
) -> DataFrame:
    """Stream the same rows as ``read_csv`` from files that land in a directory. Each file is parsed by one task."""
    layout = _Layout.of(spark, path, schema)
    # An explicit line separator stops the parser from normalizing line breaks inside quoted fields.
    line_sep = "\r\n" if layout.first_line.endswith("\r") else "\n"
    reader = reader.schema(to_ddl(layout.columns)).options(**_PARSE_OPTIONS)
    return layout.select(
        reader.csv(
            path, header=True, enforceSchema=False, multiLine=True, lineSep=line_sep
        )
    )


def read_export(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read an export with ``row_no`` prepended, the 1-based row number across its files in name order."""
    return read_csv_in_order(spark, path, schema, "row_no")
