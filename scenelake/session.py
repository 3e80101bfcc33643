"""Spark session configuration tuned for raster workloads. Job results do not depend on these settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that are fixed when the application starts.
STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Stages and micro-batches repeat the same plans, so caching generated code avoids recompiling it.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Blocks are sent to and from the Python workers concurrently, which can stall a loopback TCP connection.
    "spark.python.unix.domain.socket.enabled": "true",
}

# A Python worker holds several copies of each Arrow batch, and a single row may contain a whole block.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

# Tuning defaults; cluster and ``spark-submit`` settings take precedence.
TUNING_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Rows are whole scan lines, blocks or files, so a few hundred of them already fill a reader batch.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Packed cells take far more processing per byte than ordinary rows.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **SMALL_ARROW_BATCH_CONF,
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session; `settings` override the startup and tuning defaults."""
    builder = SparkSession.builder.appName("scenelake").config(
        map={**STARTUP_CONF, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _set_missing_conf(spark, TUNING_CONF)
    return spark


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the `settings` that are not already set on the session."""
    applied_keys = _set_missing_conf(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _set_missing_conf(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys
