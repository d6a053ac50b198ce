"""Helpers for writing streams to a store exactly once, so a query can restart without losing or duplicating rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from walletlens.functions.frames import create_empty_df
from walletlens.session import default_settings, materialize
from walletlens.sources.files import Location
from walletlens.sources.store import Store

# State grows with the number of distinct rows, so use RocksDB to keep it on executor disk instead of the JVM heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_BATCH_LABEL_PREFIX = "batch-"


@dataclass(frozen=True)
class Pace:
    """Trigger and rate-limit settings for a file stream.

    A micro-batch reads at most ``files_per_batch`` files per input. With an ``interval``, such as ``"1 minute"``, the
    query runs until stopped; without one it processes the available files and terminates.
    """

    files_per_batch: int = 1000
    interval: str | None = None


DEFAULT_TRIGGER_CONFIG = Pace()


@dataclass(frozen=True)
class IncrementalAggregation:
    """Defines how to aggregate a batch by ``keys`` (``of_batch``) and how to merge partial aggregates (``add_up``)."""

    keys: Sequence[str]
    of_batch: Callable[[DataFrame], DataFrame]
    add_up: Callable[[list[DataFrame]], DataFrame]


def run_stream(
    stream_df: DataFrame,
    store: Store,
    checkpoint_name: str,
    output_mode: str,
    pace: Pace,
    write_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``write_batch`` on each micro-batch until the query ends, checkpointing in the store under ``checkpoint_name``.

    If no file has ever landed, ``write_batch`` is called once with an empty batch so that its tables are created.
    """
    checkpoint_path = f"{store.folder}/checkpoints/{checkpoint_name}"
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(write_batch)
    )
    with default_settings(store.spark, STATE_STORE_CONFIG):
        query = writer.option("checkpointLocation", checkpoint_path).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not any(Location(store.spark, f"{checkpoint_path}/commits").matching("*")):
        write_batch(create_empty_df(store.spark, dict(stream_df.dtypes)), -1)


def append_batch(store: Store, table: str, batch: DataFrame, batch_id: int) -> None:
    """Append a batch idempotently. An already stored batch goes to the noop sink so that streaming state still updates."""
    if store.has(table, f"{_BATCH_LABEL_PREFIX}{batch_id}"):
        batch.write.format("noop").mode("append").save()
    else:
        store.append(table, batch, f"{_BATCH_LABEL_PREFIX}{batch_id}")


def append_stream(
    stream_df: DataFrame, store: Store, table: str, pace: Pace
) -> DataFrame:
    """Append a stream's rows exactly once to a dedicated table and return the table."""
    _require_stream_owned_table(store, table)
    run_stream(
        stream_df, store, table, "append", pace, partial(append_batch, store, table)
    )
    return store.read(table)


def upsert_stream(
    aggregated_df: DataFrame, store: Store, table: str, keys: Sequence[str], pace: Pace
) -> DataFrame:
    """Upsert the updated rows of a streaming aggregation into a dedicated table. Replaying a batch is idempotent."""

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        _require_stream_owned_table(store, table)
        store.upsert(table, updates_df, keys, f"{_BATCH_LABEL_PREFIX}{batch_id}")

    _require_stream_owned_table(store, table)
    run_stream(aggregated_df, store, table, "update", pace, upsert_batch)
    return store.read_latest(table, keys)


def accumulate_stream(
    stream_df: DataFrame,
    store: Store,
    table: str,
    aggregation: IncrementalAggregation,
    pace: Pace,
    then: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Merge each batch exactly once into the running totals in a dedicated table and return the table.

    Unlike a streaming aggregation, this allows multi-stage aggregation and adaptive joins. Only the affected totals are
    shuffled and rewritten. The ``then`` callback receives their keys after every batch, including replayed ones.
    """

    def accumulate_batch(batch: DataFrame, batch_id: int) -> None:
        _require_stream_owned_table(store, table)
        batch_totals_df = materialize(aggregation.of_batch(batch))
        label = f"{_BATCH_LABEL_PREFIX}{batch_id}"
        affected_keys_df = batch_totals_df.select(*aggregation.keys)
        if not store.has(table, label):
            existing_dfs = (
                [store.read_latest(table, aggregation.keys, among=affected_keys_df)]
                if store.has(table)
                else []
            )
            store.upsert(
                table,
                aggregation.add_up([batch_totals_df, *existing_dfs]),
                aggregation.keys,
                label,
            )
        if then:
            then(affected_keys_df)

    _require_stream_owned_table(store, table)
    run_stream(stream_df, store, table, "append", pace, accumulate_batch)
    return store.read_latest(table, aggregation.keys)


def _require_stream_owned_table(store: Store, table: str) -> None:
    """Raise if the table has rows from another writer, which the stream would duplicate or overwrite as its state omits them."""
    has_checkpoint = Location(store.spark, store.folder).has(f"checkpoints/{table}")
    if not all(
        has_checkpoint and (label or "").startswith(_BATCH_LABEL_PREFIX)
        for label in store.labels(table)
    ):
        raise ValueError(
            f"{table} in {store.folder} was not written by this stream; "
            "stream into another folder, or add the files with apply_ledger_delivery"
        )
