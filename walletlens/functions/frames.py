"""Common DataFrame transformations used by the operators. Expressions are passed as SQL strings."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc

from walletlens.functions.sql import array, struct

NUM_SALTS = 8

# Maximum number of keys that ``skew_join_totals`` broadcasts. Any key beyond these has under 1 / HOT_KEYS of the rows.
HOT_KEYS = 10_000
_SKEW_THRESHOLD_ROWS = 100

# Maximum number of 64-bit hash slots in the bitmap that ``prefilter`` broadcasts.
PREFILTER_SLOTS = 1 << 18


def to_aliased_columns(**exprs: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by their keyword names."""
    return [F.expr(f"{expr} AS {name}") for name, expr in exprs.items()]


def select_exprs(rows: DataFrame, /, *columns: str, **exprs: str) -> DataFrame:
    """Select ``columns`` followed by the aliased expressions. An expression may reference an earlier alias."""
    return rows.selectExpr(
        *columns, *(f"{expr} AS {name}" for name, expr in exprs.items())
    )


def add_columns(rows: DataFrame, /, **exprs: str) -> DataFrame:
    """Append the SQL expressions as new columns."""
    return select_exprs(rows, "*", **exprs)


def aggregate(
    rows: DataFrame, keys: Sequence[str] = (), /, **agg_exprs: str
) -> DataFrame:
    """Group by ``keys`` and compute the aggregates. Without keys, the result has exactly one row."""
    return rows.groupBy(*map(F.expr, keys)).agg(*to_aliased_columns(**agg_exprs))


def aggregate_with_total(rows: DataFrame, key: str, /, **agg_exprs: str) -> DataFrame:
    """Aggregate by a non-null key and add a grand total row with a null key.

    An all-null row is included in the total so that it exists even for empty input; the aggregates must ignore nulls.
    """
    exploded_df = add_columns(rows, _group=f"explode(array({key}, NULL))")
    padded_df = union_all([exploded_df, rows.sparkSession.sql("SELECT NULL AS _group")])
    return aggregate(padded_df, ["_group"], **agg_exprs).withColumnRenamed(
        "_group", key
    )


def explode_variants(
    rows: DataFrame, columns: Sequence[str], variants: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Explode each row into one row per variant. Every variant maps the same new column names to SQL expressions."""
    return rows.selectExpr(
        *columns, f"inline({array(struct(**variant) for variant in variants)})"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_summaries(*summaries: DataFrame) -> DataFrame:
    """Merge single-row DataFrames with different columns into one row."""
    unioned_df = union_all(summaries)
    return aggregate(
        unioned_df, **{column: f"max({column})" for column in unioned_df.columns}
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: str, count: int = 1
) -> DataFrame:
    """Return the first ``count`` rows of each group, ranked by the SQL ``order`` clause.

    Spark also applies the limit before the shuffle, so even a huge group shuffles at most ``count`` rows per task.
    """
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order})"
    )
    return (
        add_columns(rows, _place=row_number_expr)
        .filter(f"_place <= {count}")
        .drop("_place")
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join potentially skewed ``rows`` to a per-key aggregate using a salted join key.

    Adaptive query execution (AQE) cannot split a skewed join whose other side comes directly from an aggregate. Salting
    on the ``spread_by`` expressions spreads each key up front and gives both sides a shuffle AQE can split further.
    """
    salted_df = add_columns(rows, _salt=f"pmod(hash({spread_by}), {NUM_SALTS})")
    replicated_df = add_columns(
        lookup_df, _salt=f"explode(sequence(0, {NUM_SALTS - 1}))"
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def skew_join_totals(
    rows: DataFrame,
    totals: DataFrame,
    keys: Sequence[str],
    size: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``totals``, which has one narrow row per key with that key's row count in the ``size`` column.

    Up to ``HOT_KEYS`` of the most frequent keys use a broadcast join, and rows with a null key never match, so neither
    kind of row is shuffled. Both inputs are read twice. ``how`` must be ``inner`` or ``left``.
    """
    hot_keys_df = (
        totals.filter(f"{size} > {_SKEW_THRESHOLD_ROWS}")
        .orderBy(desc(size), *keys)
        .limit(HOT_KEYS)
    )
    broadcast_joined_df = rows.join(broadcast(hot_keys_df), list(keys), "left")
    is_resolved = " OR ".join(
        [f"{size} IS NOT NULL", *(f"{key} IS NULL" for key in keys if how == "left")]
    )
    shuffle_joined_df = (
        broadcast_joined_df.filter(f"NOT ({is_resolved})")
        .select(*rows.columns)
        .join(totals, list(keys), how)
    )
    return broadcast_joined_df.filter(is_resolved).unionByName(shuffle_joined_df)


def prefilter(
    rows: DataFrame, wanted: DataFrame, key: str, how: str = "semi"
) -> DataFrame:
    """Drop most rows whose ``key`` is not in ``wanted`` using a broadcast hash bitmap, without shuffling ``rows``.

    Like a Bloom filter, this has false positives but no false negatives, so follow it with an exact join.
    ``how="anti"`` returns the complement: rows that are definitely not in ``wanted``. ``how="left"`` returns every row
    exactly once, with a null ``_slot`` for the definite non-matches.
    """
    slot = f"pmod(hash({key}), {PREFILTER_SLOTS})"
    bit = f"shiftrightunsigned(hash({key}), 26)"
    bitmap_df = broadcast(
        aggregate(wanted, [f"{slot} AS _slot"], _bits=f"bit_or(shiftleft(1L, {bit}))")
    )
    return rows.join(
        bitmap_df, F.expr(f"_slot = {slot} AND bit_get(_bits, {bit}) = 1"), how
    )


def split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those with definitely unique ``keys`` and possible duplicates. Nulls compare as equal.

    Only a hash of the keys is shuffled, so exact processing of full rows can be limited to the second DataFrame. The
    input is read up to three times and must be deterministic.
    """
    hashed_df = add_columns(rows, _key_hash=f"xxhash64({', '.join(keys)})")
    duplicate_hashes_df = aggregate(
        hashed_df, ["_key_hash"], _copies="count(*)"
    ).filter("_copies > 1")
    unique_df, candidates_df = (
        prefilter(hashed_df, duplicate_hashes_df, "_key_hash", how).drop("_key_hash")
        for how in ("anti", "semi")
    )
    return unique_df, candidates_df


def add_exists_flag(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], flag: str
) -> DataFrame:
    """Add a boolean ``flag`` column indicating whether the row's ``keys`` exist in ``others``."""
    existing_keys_df = select_exprs(others, *keys, **{flag: "true"}).distinct()
    return rows.join(existing_keys_df, list(keys), "left").fillna(False, [flag])


def create_empty_df(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame from a mapping of column names to SQL types."""
    return select_exprs(
        spark.range(1),
        **{name: f"CAST(NULL AS {data_type})" for name, data_type in schema.items()},
    ).limit(0)
