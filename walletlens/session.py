"""Spark session setup, checkpointing and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import partial
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession

from walletlens.functions.frames import to_aliased_columns
from walletlens.sources.files import scanned_bytes

# These settings only improve performance and housekeeping; they do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Tasks are short in local mode, so the fixed overhead of memory pages, codegen and plan strings dominates.
LOCAL_SETTINGS = {
    "spark.buffer.pageSize": "4m",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m -XX:InitialRAMPercentage=10"
        " -XX:MaxNewSize=1500m -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
    ),
    "spark.driver.memory": "4g",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}

# Parquet write options for full ledgers, where the smaller files justify the slower codec.
COMPRESSION_OPTIONS = {"compression": "zstd"}

# Approximate maximum shuffle read per task under ``small_tasks``. The data is 25 times larger once grouped in memory.
SHUFFLE_PART_BYTES = 4 << 20

_SHIP_PACKAGE_LOCK = Lock()


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings, locally on ``local_cores`` cores or on spark-submit's master."""
    builder = SparkSession.builder.appName("walletlens").config(
        map=RECOMMENDED_SETTINGS
    )
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(map=LOCAL_SETTINGS)
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    return builder.config(map=settings or {}).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, skipping any key that is already set on the session."""
    unset_settings = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in unset_settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in unset_settings:
            spark.conf.unset(key)


def use_small_input_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily use small input splits, unless already configured, for tasks that sort or group their entire input.

    Ledger rows are over ten times larger in memory than in Parquet, so Spark's default split size would need gigabytes.
    """
    return default_settings(spark, {"spark.sql.files.maxPartitionBytes": "16m"})


@contextmanager
def small_tasks(spark: SparkSession, *frames: DataFrame) -> Iterator[None]:
    """Apply ``use_small_input_splits`` and use small shuffle partitions while computing ``frames``.

    By default Spark coalesces shuffle partitions up to 64 MB and never exceeds the configured partition count, so task
    memory would grow with the ledgers. This scales the partition count with the size of the input files instead.
    """
    num_partitions = sum(map(scanned_bytes, frames)) // SHUFFLE_PART_BYTES
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{SHUFFLE_PART_BYTES}"
    }
    if num_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
        settings["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = (
            f"{num_partitions}"
        )
    with use_small_input_splits(spark), default_settings(spark, settings):
        yield


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The session's own folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        if shared_dir is None and not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="walletlens-"))
    return context.getCheckpointDir()


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/run-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint so that downstream steps can reuse the result without recomputing it."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: str
) -> tuple[DataFrame, dict]:
    """``materialize`` the rows and collect the named aggregates as observed metrics, avoiding an extra Spark job."""
    return _persist_with_metrics(materialize, rows, metrics)


def spool(rows: DataFrame, **options: str) -> DataFrame:
    """Like ``materialize``, but write Parquet so that downstream reads of wide rows benefit from column pruning."""
    path = new_scratch_dir(rows.sparkSession)
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def spool_with_metrics(rows: DataFrame, /, **metrics: str) -> tuple[DataFrame, dict]:
    """Like ``materialize_with_metrics``, but persist with ``spool``."""
    return _persist_with_metrics(spool, rows, metrics)


def _persist_with_metrics(
    persist: Callable[[DataFrame], DataFrame], rows: DataFrame, metrics: dict
) -> tuple[DataFrame, dict]:
    observation = Observation()
    persisted = persist(rows.observe(observation, *to_aliased_columns(**metrics)))
    return persisted, observation.get


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently to improve cluster utilization, and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """``materialize`` several independent DataFrames concurrently."""
    return run_concurrently(
        frames[0].sparkSession, *(partial(materialize, df) for df in frames)
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers, whether or not it is installed there."""
    archive_path = (
        Path(SparkFiles.getRootDirectory()) / "outgoing" / f"{__package__}.zip"
    )
    package_dir = Path(__file__).parent
    with _SHIP_PACKAGE_LOCK:
        if archive_path.exists() or not package_dir.is_dir():
            return
        archive_path.parent.mkdir(exist_ok=True)
        with ZipFile(archive_path, "w", strict_timestamps=False) as zip_file:
            for module_path in package_dir.rglob("*.py"):
                zip_file.write(module_path, module_path.relative_to(package_dir.parent))
        spark.sparkContext.addPyFile(archive_path.as_uri())
