from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from paysieve.operators.lookups import BROADCAST_LIMIT_SETTING
from paysieve.session import get_session
from tests import made_up

JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages "
    "-XX:ReservedCodeCacheSize=1g"
)

# Each Hypothesis example runs Spark jobs, so limit the example count and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A session in a time zone with daylight saving, to expose unintended time zone conversions."""
    session = get_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """A session with broadcast joins and partition coalescing disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="module")
def in_background(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Submit calls to a thread pool. Small jobs are latency-bound, so they run well in parallel."""
    with ThreadPoolExecutor(spark.sparkContext.defaultParallelism) as pool:
        yield pool.submit
        pool.shutdown(cancel_futures=True)


def _data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """A dataset with enough fraud cases for meaningful holdout accuracy."""
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"),
        card_transactions=made_up.edge_case_history(),
        transaction_feed=made_up.odd_feed(),
        deployed_scores=made_up.odd_score_log(),
        export_lines=made_up.edge_case_export_lines(),
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    tables = dict.fromkeys(made_up.SCHEMAS, [])
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), **tables)
