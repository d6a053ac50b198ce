"""File-level ingestion: stream only the paths of new files and merge each micro-batch as one delivery.

The other ledger streams read each file in a single task and track every row in the state store. This one suits large
files: they are split across tasks like any batch input, duplicates are reduced before the shuffle, and the stored
silver tables replace the streaming state. It can therefore also continue from a full build.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from walletlens.domain import LEDGERS
from walletlens.functions.frames import aggregate, union_all
from walletlens.operators.gold import pivot_gold_by_client_year
from walletlens.plans import layers
from walletlens.plans.incremental import merge_delivery, require_gold_from_silver
from walletlens.session import spool, run_concurrently
from walletlens.sources.inputs import Inputs, Source
from walletlens.sources.store import Store
from walletlens.streaming.runner import DEFAULT_TRIGGER_CONFIG, Pace, run_stream


def stream_ledger_deliveries(
    spark: SparkSession,
    source: Source,
    output: str,
    pace: Pace = DEFAULT_TRIGGER_CONFIG,
) -> DataFrame:
    """Merge new ledger files of any size into the silver and gold tables in ``output`` and return the gold data.

    Each micro-batch is one delivery, numbered from 1. A number can safely be reused, whether by a batch replayed
    after a restart or by ``apply_ledger_delivery``. Each batch also picks up changes to fiscal year ends.
    """
    inputs = Inputs(spark, source)
    store = Store(spark, output)
    require_gold_from_silver(store)
    inputs.require("company_registry")

    def merge_batch(files_df: DataFrame, batch_id: int) -> None:
        require_gold_from_silver(store)
        paths_by_table = dict(
            aggregate(files_df, ["input"], paths="collect_list(path)").collect()
        )
        read_tasks = (
            partial(
                inputs.read_files, ledger.table, paths_by_table.get(ledger.table, ())
            )
            for ledger in LEDGERS
        )
        fiscal_windows, *raw_dfs = run_concurrently(
            spark, lambda: spool(layers.windows(Inputs(spark, source))), *read_tasks
        )
        merge_delivery(
            store,
            dict(zip(LEDGERS, raw_dfs)),
            fiscal_windows,
            delivery=max(batch_id, 0) + 1,
        )

    file_stream = union_all(
        inputs.landed_files(ledger.table, pace.files_per_batch) for ledger in LEDGERS
    )
    run_stream(file_stream, store, "deliveries", "append", pace, merge_batch)
    return pivot_gold_by_client_year(layers.load_gold(store))
