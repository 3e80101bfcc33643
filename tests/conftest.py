"""Shared Spark session and archive fixtures."""

import os

import pytest
from pyspark.accumulators import AddingAccumulatorParam

from scenelake.plans.lake import Lake
from scenelake.session import build_session
from scenelake.sources.archive import Archive
from tests.made_up import awkward_tables, write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with DST; results must not depend on the session time zone."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "4g",
        # Thousands of tiny queries run faster without the overhead of the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a small, representative sample archive."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write a synthetic archive in which almost every row is an edge case."""
    return write_archive(tmp_path_factory.mktemp("awkward"), awkward_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write an archive of empty tables."""
    return write_archive(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def archive_dir(request):
    """Parametrize a test over the sample and edge-case archives."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def awkward(spark, awkward_dir):
    """Open the edge-case archive."""
    return Archive(spark, awkward_dir)


@pytest.fixture
def lake(spark):
    """Create an empty scratch lake."""
    return Lake.scratch(spark)


@pytest.fixture
def batch_sizes(spark, monkeypatch):
    """Return an accumulator that records the size in bytes of each `mapInArrow` input batch during the test."""
    sizes = spark.sparkContext.accumulator((), AddingAccumulatorParam(()))
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def record_size(batch):
        sizes.add((batch.nbytes,))
        return batch

    def patched_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(record_size, batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", patched_map_in_arrow)
    return sizes


@pytest.fixture
def untuned(spark):
    """Create a session with a single shuffle partition and none of the library's tuning."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    return session
