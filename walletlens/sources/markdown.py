"""Read analyst notes from Markdown files and render DataFrames as Markdown reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from walletlens.functions.frames import select_exprs, union_all, explode_variants
from walletlens.functions.sql import quote
from walletlens.functions.text import regex_literal


def read_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per UTF-8 file at ``<folder>/<kind>/<name>.md`` or, for exports, ``kind=<kind>/<name>.txt``.

    A numeric ``.md`` file name is used as the ``note_id``; other files get a stable hash of their kind and name.
    """
    files_df = spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.{md,txt}"
    )
    kind_and_name_expr = "substring_index(_metadata.file_path, '/', -2)"
    numeric_id_expr = f"try_cast(regexp_extract(_metadata.file_name, {regex_literal(r'^(-?[0-9]+)\.md$')}) AS bigint)"
    return select_exprs(
        files_df,
        note_id=f"coalesce({numeric_id_expr}, xxhash64({kind_and_name_expr}))",
        kind=f"replace(substring_index({kind_and_name_expr}, '/', 1), 'kind=')",
        text="value",
    )


def render_report(title: str, sections: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ordered lines of a Markdown report that renders each DataFrame in full as a table under its heading."""
    spark = next(iter(sections.values())).sparkSession
    headers = [f"# {title}"] + [
        f"\n## {heading}\n\n| {' | '.join(df.columns)} |\n{'|---' * len(df.columns)}|"
        for heading, df in sections.items()
    ]
    headers_df = explode_variants(
        spark.range(1, numPartitions=1),
        [],
        (
            {"place": f"{2 * index}", "line": quote(header)}
            for index, header in enumerate(headers)
        ),
    )
    table_dfs = (
        select_exprs(df, place=f"{2 * index + 1}", line=_table_row_expr(df.columns))
        for index, df in enumerate(sections.values(), start=1)
    )
    return union_all([headers_df, *table_dfs]).orderBy("place", "line").select("line")


def _table_row_expr(columns: list[str]) -> str:
    cell_exprs = (
        f"replace(translate(coalesce(string({column}), '(null)'), '\r\n', '  '), '|', {quote(r'\|')})"
        for column in columns
    )
    return f"concat('| ', concat_ws(' | ', {', '.join(cell_exprs)}), ' |')"
