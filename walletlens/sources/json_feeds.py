"""Readers for the JSON feeds of published financials and exchange rates. Each path may be a file or a directory."""

from pyspark.sql import DataFrame, SparkSession

from walletlens.functions.frames import top_n_per_group, select_exprs
from walletlens.functions.sql import quote
from walletlens.operators.ordering import with_row_number
from walletlens.session import materialize_with_metrics
from walletlens.sources.json_entries import read_array_elements, read_object_members
from walletlens.sources.schemas import KEYED_FIGURES_SCHEMA, Schema, to_ddl

METADATA_KEY = "_meta"


def read_json_records(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read JSON arrays as one row per object. Missing fields are null."""
    return _read_records_with_positions(spark, path, schema).select(*schema)


def read_json_in_order(
    spark: SparkSession, path: str, schema: Schema, row_number_col: str
) -> DataFrame:
    """Like ``read_json_records``, but fill nulls in ``row_number_col`` with the record's position.

    Positions start at 1 and continue across files in file name order.
    """
    positioned_df = _read_records_with_positions(spark, path, schema)
    records_df, metrics = materialize_with_metrics(
        positioned_df, unnumbered=f"count_if({row_number_col} IS NULL)"
    )
    if not metrics["unnumbered"]:
        return records_df.select(*schema)
    column_exprs = (
        f"coalesce({name}, _number) AS {name}" if name == row_number_col else name
        for name in schema
    )
    return select_exprs(
        with_row_number(records_df, ["_entry", "_element"], "_number"), *column_exprs
    )


def read_keyed_figures(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON objects keyed by company as ``folder`` and a ``figures`` struct, skipping the metadata key."""
    members_expr = (
        f"explode({_parse_json_expr('json', 'map<string, string>')}) AS (folder, entry)"
    )
    companies_df = select_exprs(read_object_members(spark, path), members_expr).filter(
        f"folder != {quote(METADATA_KEY)}"
    )
    return select_exprs(
        companies_df,
        "folder",
        figures=_parse_json_expr("entry", to_ddl(KEYED_FIGURES_SCHEMA)),
    )


def read_fx_rates(spark: SparkSession, path: str) -> DataFrame:
    """Explode the nested ``rates_to_zar`` map and return the latest rate for each currency across all files."""
    reader = spark.read.schema("date date, rates_to_zar map<string, double>")
    quotes_df = reader.json(path, multiLine=True, mode="FAILFAST")
    rates_df = quotes_df.selectExpr(
        "explode(rates_to_zar) AS (currency, rate_to_zar)", "date AS rate_date"
    )
    return top_n_per_group(rates_df, ["currency"], "rate_date DESC, rate_to_zar")


def _read_records_with_positions(
    spark: SparkSession, path: str, schema: Schema
) -> DataFrame:
    elements_expr = f"posexplode({_parse_json_expr('json', f'array<struct<{to_ddl(schema)}>>')}) AS (_element, record)"
    return select_exprs(
        read_array_elements(spark, path), "position AS _entry", elements_expr
    ).select("_entry", "_element", "record.*")


def _parse_json_expr(json_expr: str, schema: str) -> str:
    return f"from_json({json_expr}, {quote(schema)}, map('mode', 'FAILFAST'))"
