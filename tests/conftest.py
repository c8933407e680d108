import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from taxonrisk.operators import joins
from taxonrisk.queries import learning
from taxonrisk.runtime import session_builder
from tests import awkward_tables

# Tests plan many queries and run each on few rows, so full JIT optimization is not worth the cost.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory) -> SparkSession:
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark) -> Iterator:
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_options(options: dict[str, object]) -> None:
        for name, value in options.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_options
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def always_salted(monkeypatch) -> None:
    """Force hot key detection, even for tables too small to need salting."""
    monkeypatch.setattr(joins, "SALT_ABOVE_BYTES", 0)
    monkeypatch.setattr(joins, "BROADCAST_FILE_BYTES", 0)


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory, sample_folder) -> str:
    return awkward_tables.write_tables(
        tmp_path_factory.mktemp("awkward"), sample_folder
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory, sample_folder) -> str:
    return awkward_tables.write_tables(
        tmp_path_factory.mktemp("empty"), sample_folder, empty=True
    )


@pytest.fixture(scope="session")
def model_folder(spark, sample_folder) -> str:
    """Train a forest model on the sample tables, save it for serving and return its path."""
    return learning.train_and_save_forest(
        learning.materialize_modelling_features(spark, sample_folder)
    )
