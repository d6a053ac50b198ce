"""Streaming job that routes bankers' questions to queues."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from walletlens.functions.frames import add_columns, union_all
from walletlens.functions.sql import quote
from walletlens.operators.intents import label_intents
from walletlens.plans.questions import build_client_name_index
from walletlens.session import run_concurrently
from walletlens.sources.inputs import Inputs, Source
from walletlens.sources.store import Store
from walletlens.streaming.runner import (
    DEFAULT_TRIGGER_CONFIG,
    Pace,
    append_batch,
    run_stream,
)

QUEUE_TABLES = {"automatic": "queues/automatic", "escalation": "queues/escalation"}


def stream_question_routing(
    spark: SparkSession,
    source: Source,
    output: str,
    pace: Pace = DEFAULT_TRIGGER_CONFIG,
) -> DataFrame:
    """Link each question to clients, label its intent and append it with its text to the automatic or escalation queue."""
    inputs = Inputs(spark, source)
    store = Store(spark, output)
    name_index = build_client_name_index(inputs)

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        routed_df = add_columns(
            label_intents(name_index.link(batch_df)),
            queue="if(intent = 'unmatched', 'escalation', 'automatic')",
        )
        queue_dfs = {
            table: routed_df.filter(f"queue = {quote(queue)}")
            for queue, table in QUEUE_TABLES.items()
        }
        routed_df.persist()
        try:
            run_concurrently(
                spark,
                *(
                    partial(append_batch, store, table, df, batch_id)
                    for table, df in queue_dfs.items()
                ),
            )
        finally:
            routed_df.unpersist()

    run_stream(
        inputs.stream("banker_questions", pace.files_per_batch),
        store,
        "queues",
        "append",
        pace,
        route_batch,
    )
    return union_all(map(store.read, QUEUE_TABLES.values())).drop("text")
