"""Validate manually maintained JSON feeds, reporting the file and entry of each error.

The readers fail on the first type mismatch without reporting its location, and treat a misspelled field as missing.
This module parses each entry twice, as a typed struct and as a map of raw strings, and compares the results. Like
the readers, it splits large files across tasks, and a malformed entry does not prevent validation of the others.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from walletlens.functions.frames import (
    aggregate,
    add_columns,
    select_exprs,
    union_all,
    explode_variants,
)
from walletlens.functions.sql import array, case_when, is_in, quote, struct
from walletlens.operators.ordering import with_group_row_number
from walletlens.sources.json_entries import read_array_elements, read_object_members
from walletlens.sources.json_feeds import METADATA_KEY
from walletlens.sources.schemas import KEYED_FIGURES_SCHEMA, SCHEMAS, Schema, to_ddl


@dataclass(frozen=True)
class FeedSpec:
    """Schema and ``required`` fields of a feed's entries. The first required field identifies the company.

    A feed with no required fields is a JSON object keyed by company rather than an array.
    """

    fields: Schema
    required: Sequence[str] = ()
    one_entry_per_company: bool = True


FEED_SPECS = {
    "figure_records": FeedSpec(
        SCHEMAS["figure_records"],
        ("canonical", "fiscal_year"),
        one_entry_per_company=False,
    ),
    "company_registry": FeedSpec(
        SCHEMAS["company_registry"], ("canonical", "entity_name")
    ),
    "current_extracts": FeedSpec(SCHEMAS["current_extracts"], ("folder",)),
    "current_figures": FeedSpec(KEYED_FIGURES_SCHEMA),
}


def feed_problems(spark: SparkSession, path: str, spec: FeedSpec) -> DataFrame:
    """Validate a feed and return one row per error.

    The columns are ``source_file``, ``entry_no`` (1-based per file), ``company``, ``field``, ``problem`` and the raw
    ``value``.

    Two problems make the readers fail: ``malformed`` (the value is the entry's full text) and ``wrong_type``. The
    readers silently accept the rest: ``unknown_field``, ``overwritten`` (the key recurs later in the entry),
    ``missing`` (a required field), ``not_finite``, and ``repeated_company`` (reported at the company's last entry,
    with the entry count as the value).

    Unbalanced quotes or braces make entry boundaries undetectable, and raise an error that names the file.
    """
    entries_df = (
        _read_array_entries(spark, path)
        if spec.required
        else _read_keyed_entries(spark, path)
    )
    parse_exprs = {
        "typed": f"from_json(entry, {quote(to_ddl(spec.fields))})",
        "cells": _parse_string_map_expr("entry"),
    }
    # Parse inside a generator so each parse expression runs once per entry, however many checks reference it.
    validated_df = select_exprs(
        explode_variants(entries_df, ["*"], [parse_exprs]),
        "position",
        "place",
        source_file="position.file",
        company=_field_text_expr(spec.required[0]) if spec.required else "key",
        problems=f"IF(key <=> {quote(METADATA_KEY)}, NULL, {_validation_errors_expr(spec)})",
    )
    numbered_df = with_group_row_number(
        validated_df, ["source_file"], ["position", "place"], "entry_no"
    )
    errors_df = select_exprs(
        numbered_df, "source_file", "entry_no", "company", "inline(problems)"
    )
    return (
        union_all([errors_df, _find_duplicate_companies(numbered_df)])
        if spec.one_entry_per_company
        else errors_df
    )


def _read_array_entries(spark: SparkSession, path: str) -> DataFrame:
    entries_expr = f"coalesce(from_json(json, 'array<string>'), array({_strip_brackets_expr('json')}))"
    elements_df = read_array_elements(spark, path)
    return select_exprs(
        elements_df,
        "position",
        f"posexplode({entries_expr}) AS (place, entry)",
        key="string(NULL)",
    )


def _read_keyed_entries(spark: SparkSession, path: str) -> DataFrame:
    first_key_expr = f"regexp_extract(json, {quote(r'"([^"]*)"')})"
    members_expr = f"coalesce({_parse_string_map_expr('json')}, map({first_key_expr}, {_strip_brackets_expr('json')}))"
    return select_exprs(
        read_object_members(spark, path),
        "position",
        f"posexplode({members_expr}) AS (place, key, entry)",
    )


def _parse_string_map_expr(json_expr: str) -> str:
    return f"from_json({json_expr}, 'map<string, string>')"


def _field_text_expr(field: str) -> str:
    """Build an expression for a field's raw value, falling back to regex extraction if the entry is malformed."""
    value_pattern = quote(rf'"{field}"\s*:\s*"([^"]*)"')
    return f"IF(cells IS NULL, nullif(regexp_extract(entry, {value_pattern}), ''), cells[{quote(field)}])"


def _strip_brackets_expr(json_expr: str) -> str:
    return f"btrim(substring({json_expr}, 2, length({json_expr}) - 2), ' \t\r\n')"


def _validation_errors_expr(spec: FeedSpec) -> str:
    """Build an expression for an entry's array of validation errors from its raw ``cells`` and ``typed`` values."""
    is_parsed_null = case_when(
        {f"cell.key = {quote(name)}": f"typed.{name} IS NULL" for name in spec.fields}
    )
    is_double_field = is_in(
        "cell.key",
        [
            "",
            *(name for name, data_type in spec.fields.items() if data_type == "double"),
        ],
    )
    validation_rules = {
        f"NOT {is_in('cell.key', spec.fields)}": "'unknown_field'",
        "array_contains(slice(map_keys(cells), n + 2, size(cells)), cell.key)": "'overwritten'",
        f"cell.value IS NOT NULL AND {is_parsed_null}": "'wrong_type'",
        f"{is_double_field} AND abs(try_cast(cell.value AS double)) >= double('Infinity')": "'not_finite'",
    }
    field_check = struct(
        field="cell.key", problem=case_when(validation_rules), value="cell.value"
    )
    required_checks = array(
        struct(
            field=quote(name),
            problem=f"IF(cells[{quote(name)}] IS NULL, 'missing', NULL)",
            value="string(NULL)",
        )
        for name in spec.required
    )
    all_checks = f"transform(map_entries(cells), (cell, n) -> {field_check}) || {required_checks}"
    malformed_error = struct(field="string(NULL)", problem="'malformed'", value="entry")
    # A keyed feed may map a company to null, but a null array element would become an all-null row.
    is_malformed = (
        "cells IS NULL" if spec.required else "cells IS NULL AND entry IS NOT NULL"
    )
    return f"IF({is_malformed}, array({malformed_error}), filter({all_checks}, found -> found.problem IS NOT NULL))"


def _find_duplicate_companies(entries_df: DataFrame) -> DataFrame:
    company_entries_df = entries_df.filter(f"company != {quote(METADATA_KEY)}")
    counts_df = aggregate(
        company_entries_df,
        ["company"],
        entries="count(*)",
        last="max(struct(source_file, entry_no))",
    )
    duplicates_df = add_columns(
        counts_df.filter("entries > 1"),
        problem="'repeated_company'",
        value="string(entries)",
    )
    return duplicates_df.select("last.*", "company", "problem", "value")
