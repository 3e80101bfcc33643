"""Build file lists from explicit file names, paths or a landing folder."""

import re
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.cluster import resolve_folder_uri, spread
from scenelake.files import is_reachable, list_entries, open_file
from scenelake.functions.paths import base_name, folder_of, matches_glob, to_mount_path
from scenelake.operators.kernels import map_rows

# By default a file stream skips files that are a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "36500d"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# File and folder names that Spark's readers ignore as in-progress writes or metadata.
_HIDDEN_NAME_PATTERN = re.compile(r"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)

# Number of levels at which subfolders are repartitioned across tasks. Deeper ones are listed by their parent's task.
_DISTRIBUTED_LISTING_LEVELS = 3


def create_file_list(
    spark: SparkSession, prefix: str, file_names: Iterable[str]
) -> DataFrame:
    """Create a (`prefix`, `file_name`) DataFrame from the given file names, preserving duplicates."""
    return spark.createDataFrame(
        [(prefix, name) for name in file_names], "prefix string, file_name string"
    )


def split_paths(
    paths: DataFrame, prefix: str | None = None, mount: bool = True
) -> DataFrame:
    """Replace the `path` column with `prefix` and `file_name`.

    `prefix` defaults to each path's parent folder. If `mount` is true, the prefix is converted to a mount path.
    """
    path = F.col("path")
    folder = folder_of(path) if prefix is None else F.lit(prefix)
    folder = to_mount_path(folder) if mount else folder
    return paths.select(
        folder.alias("prefix"), base_name(path).alias("file_name"), "*"
    ).drop("path")


def with_split_path(paths: DataFrame) -> DataFrame:
    """Like `split_paths`, but keep the original `path` column."""
    return split_paths(paths.withColumn("whole_path", F.col("path"))).withColumnRenamed(
        "whole_path", "path"
    )


def list_folder(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Recursively list the `prefix`, `file_name` and `size_bytes` of files in `folder` without reading them.

    Listing runs on the executors and skips hidden and empty files, as Spark's readers do. If `folder` is a glob
    pattern or requires a Hadoop connector, it falls back to those readers, which list on a single machine.
    """
    if root := _resolve_reachable_folder(spark, folder):
        return split_paths(_walk(spark.range(1, numPartitions=1), root, glob))
    return _read_file_listing(spark.read, folder, glob)


def watch_folder(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Stream the output of `list_folder`, emitting each path once even if the file is overwritten.

    Each trigger lists the folder once. Previously seen paths are tracked in streaming state on the executors.
    """
    if root := _resolve_reachable_folder(spark, folder):
        triggers = spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )
        return split_paths(_walk(triggers, root, glob).dropDuplicates(["path"]))
    return watch_by_file_source(spark, folder, glob)


def watch_by_file_source(
    spark: SparkSession, folder: str, glob: str = "*"
) -> DataFrame:
    """Like `watch_folder`, but use Spark's file source, which collects and tracks all paths on the driver."""
    return _read_file_listing(
        spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE), folder, glob
    )


def load_folder(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Recursively load the `path` and `content` of the files in `folder`."""
    return _scan(spark.read, folder, glob).select("path", "content")


def load_paths(paths: DataFrame) -> DataFrame:
    """Add the `content` of the file at each row's `path`. Executors open the files directly, with no listing."""

    def read_content(file):
        with open_file(file.path) as content:
            yield {"content": content[:]}

    return map_rows(
        spread(paths, "path"), read_content, paths.columns, "content binary"
    )


def _resolve_reachable_folder(spark: SparkSession, folder: str) -> str | None:
    uri = resolve_folder_uri(spark, folder)
    return uri if uri and is_reachable(uri) else None


def _walk(triggers: DataFrame, root: str, glob: str) -> DataFrame:
    """Recursively list the `path` and `size_bytes` of the files in `root`, once per row of `triggers`."""

    def expand_folders(entries: DataFrame, recursive: bool = False) -> DataFrame:
        def expand_entry(entry):
            return (
                _iter_entries(entry.path, recursive)
                if entry.size_bytes is None
                else [entry._asdict()]
            )

        return map_rows(entries, expand_entry, (), "path string, size_bytes bigint")

    entries = expand_folders(
        triggers.select(
            F.lit(root).alias("path"), F.lit(None).cast("bigint").alias("size_bytes")
        )
    )
    for level in range(1, _DISTRIBUTED_LISTING_LEVELS + 1):
        entries = expand_folders(
            spread(entries, "path"), recursive=level == _DISTRIBUTED_LISTING_LEVELS
        )
    return entries.filter(
        (F.col("size_bytes") > 0) & matches_glob(base_name(F.col("path")), glob)
    )


def _iter_entries(folder: str, recursive: bool) -> Iterator[dict]:
    for name, size in list_entries(folder):
        if _HIDDEN_NAME_PATTERN.fullmatch(name):
            continue
        path = f"{folder.rstrip('/')}/{name}"
        yield from (
            _iter_entries(path, recursive)
            if recursive and size is None
            else [{"path": path, "size_bytes": size}]
        )


def _scan(reader, folder: str, glob: str) -> DataFrame:
    return reader.load(
        folder,
        format="binaryFile",
        schema=_BINARY_FILE_SCHEMA,
        recursiveFileLookup=True,
        pathGlobFilter=glob,
    )


def _read_file_listing(reader, folder: str, glob: str) -> DataFrame:
    return split_paths(
        _scan(reader, folder, glob).select("path", F.col("length").alias("size_bytes"))
    )
