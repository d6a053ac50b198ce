"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from walletlens.plans.benchmark import wallet_anomalies
from walletlens.plans.models import prepare_scoring
from walletlens.session import build_session, run_concurrently

pytest.register_assert_rewrite("tests.comparison")

SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    # Tests are too short-lived to benefit from the JVM's optimising (C2) JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(os.cpu_count(), SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session config; the original values are restored on teardown."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    set_conf(dict(original_conf))


@pytest.fixture(scope="session")
def tables() -> str:
    """Return the input table directory for a portfolio of about 160 clients."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_tables() -> str:
    """Return the input table directory for a portfolio of about 16 clients."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def prepared(
    spark: SparkSession, tables: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Build the gold tables, default models, wallet model and anomalies from ``tables``; return the output path."""
    output_dir = str(tmp_path_factory.mktemp("prepared"))
    run_concurrently(
        spark,
        *(
            partial(job, spark, tables, output_dir)
            for job in (prepare_scoring, wallet_anomalies)
        )
    )
    return output_dir
