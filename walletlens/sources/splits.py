"""Read text files as fragments with position metadata, so parser state can be propagated across input splits.

A task does not know the parser state at the start of its split. Each split's fragments are therefore first evaluated
for every possible initial state, producing one summary row per split. Only those rows are then scanned across the file.
"""

from pyspark.sql import DataFrame, SparkSession

from walletlens.functions.frames import select_exprs

type Paths = str | list[str]

SPLIT_KEY = ["file", "split"]

# Window specs over the fragments within a split, and over the split summaries within a file.
SPLIT_WINDOW = "PARTITION BY file, split ORDER BY place NULLS LAST"
FILE_WINDOW = "PARTITION BY file ORDER BY split"


class MalformedFileError(ValueError):
    """Raised when an input file is structurally invalid for its format."""


def read_pieces(spark: SparkSession, path: Paths, separator: str) -> DataFrame:
    """Read one row per ``text`` fragment between separators, with its ``file``, split range and sequence number.

    ``split`` and ``split_end`` are the split's byte offsets. The sequence number, ``place``, is consecutive within a
    split. Neither the sequence numbers nor the split boundaries are stable across scans.
    """
    return select_exprs(
        spark.read.text(path, lineSep=separator),
        text="value",
        file="_metadata.file_path",
        split="_metadata.file_block_start",
        split_end="_metadata.file_block_start + _metadata.file_block_length",
        place="monotonically_increasing_id()",
    )


def running_agg(agg_expr: str, window: str) -> str:
    """Build a window aggregate over all preceding rows and the current row."""
    return f"{agg_expr} OVER ({window} ROWS UNBOUNDED PRECEDING)"


def preceding_agg(agg_expr: str, window: str) -> str:
    """Build a window aggregate over all preceding rows, excluding the current row."""
    return (
        f"{agg_expr} OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )


def preceding_sum(value_expr: str, window: str) -> str:
    """Build a running sum of ``value_expr`` that excludes the current row and is 0 for the first row."""
    return f"coalesce({preceding_agg(f'sum({value_expr})', window)}, 0)"


def count_occurrences(text_expr: str, char_literal: str) -> str:
    """Build an expression that counts occurrences of an ASCII character, given as a SQL literal, in ``text_expr``."""
    return f"(octet_length({text_expr}) - octet_length(replace({text_expr}, {char_literal})))"
