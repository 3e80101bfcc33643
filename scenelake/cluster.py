"""Cluster utilities: file system access, the shared directory, checkpointing and parallelism."""

import re
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.session import unless_set

_SPARK_DEFAULT_PARTITIONS = 200
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session, which has no other machines, falls back to a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="scenelake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def unique_name(prefix: str) -> str:
    """Append a random suffix to `prefix`, for use as a directory name or SQL identifier."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{get_shared_dir(spark)}/{unique_name(prefix)}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify `path` as Spark would. Executors that open an unqualified path directly would treat it as local."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().removeprefix("file:")


def resolve_folder_uri(spark: SparkSession, path: str) -> str | None:
    """Return a directory's qualified URI as Spark's readers report it, or None if `path` is not a directory."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return (
        fs.makeQualified(hadoop_path).toString()
        if fs.isDirectory(hadoop_path)
        else None
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern, including hidden paths that Spark's readers skip."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage with a reliable checkpoint that survives executor loss.

    The upstream shuffle files are never needed again, so Spark is configured to clean them up immediately.
    """
    get_shared_dir(df.sparkSession)
    with unless_set(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        cleanup_enabled_df = df.select("*")
    return cleanup_enabled_df.checkpoint()


def parallelism(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, defaulting to at least one per core."""
    for conf_key in (
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
        "spark.sql.shuffle.partitions",
    ):
        if conf_value := spark.conf.get(conf_key, None):
            return int(conf_value)
    num_cores = spark.sparkContext.defaultParallelism
    # On a cluster, some executors may not have registered yet.
    return num_cores if _is_local(spark) else max(num_cores, _SPARK_DEFAULT_PARTITIONS)


def spread(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Hash-partition `df` by `keys` ahead of an operation that expands its rows.

    The explicit partition count prevents adaptive query execution from coalescing partitions that look small
    only because their cells are still packed. A join or aggregation on `keys` reuses this shuffle.
    """
    return df.repartition(parallelism(df.sparkSession), *keys)


def repartition_round_robin(df: DataFrame, index_col: str) -> DataFrame:
    """Assign groups to partitions round-robin by zero-based index; hashing a few large groups would cause skew."""
    return df.repartitionById(parallelism(df.sparkSession), index_col)


def with_columns_evaluated_once(df: DataFrame, *columns: Column) -> DataFrame:
    """Add expensive aliased columns, evaluating each only once per row.

    Spark inlines a column's expression into every downstream filter that references it, and even into
    higher-order array functions, where it would run once per element. The optimizer does not inline through
    a generator, so the columns are wrapped in one.
    """
    return df.select("*", F.inline(F.array(F.struct(*columns))))


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently and return their results, propagating any failure."""
    with ThreadPoolExecutor(len(actions)) as pool:
        # Copy the local properties for each action; if shared, the first action to finish would unset its entries.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def _get_hadoop_fs_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop FileSystem and Path, using the session's credentials. PySpark has no wrapper for these."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
