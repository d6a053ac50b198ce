"""Global row numbering without shuffling the whole table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from walletlens.functions.frames import (
    aggregate,
    add_columns,
    skew_join_totals,
    select_exprs,
)
from walletlens.functions.sql import array
from walletlens.session import materialize


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Prepend a 1-based row number as ``output_col``, ordered by ``order_by``, which should have no ties."""
    return _number_and_count_rows(df, order_by, output_col)[0]


def with_group_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Append a 1-based row number by ``order_by`` within each group of non-null ``keys``, and the ``group_size``."""
    numbered = with_row_number(df, [*keys, *order_by], "_number")
    group_stats = materialize(
        aggregate(numbered, keys, _first="min(_number)", group_size="count(*)")
    )
    with_group_stats = skew_join_totals(numbered, group_stats, keys, "group_size")
    return select_exprs(
        with_group_stats,
        *df.columns,
        f"_number - _first + 1 AS {output_col}",
        "group_size",
    )


def _number_and_count_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> tuple[DataFrame, int]:
    """Return the numbered rows and the total row count.

    Rows are range-partitioned and sorted, and Spark's generated ids are consecutive within each partition. One summary
    row per partition then gives the offset to add to its ids. The checkpoint pins the partitioning and ids, which
    could otherwise change if a task is recomputed.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    with_ids = materialize(
        add_columns(
            sorted_df,
            _range="spark_partition_id()",
            _id="monotonically_increasing_id()",
        )
    )
    partition_stats = sorted(
        aggregate(with_ids, ["_range"], first_id="min(_id)", size="count(*)").collect()
    )

    offsets, row_count = {}, 0
    for partition_id, first_id, size in partition_stats:
        offsets[partition_id] = row_count + 1 - first_id
        row_count += size
    offset_array = array(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return (
        select_exprs(
            with_ids, f"_id + {offset_array}[_range] AS {output_col}", *df.columns
        ),
        row_count,
    )
