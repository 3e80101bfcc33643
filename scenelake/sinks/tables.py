"""Write DataFrames to Parquet folders and publish them in the catalog.

Folders are immutable. Replacing a table writes its rows to a new folder, called a *version*. The table is
registered in the catalog as a view over that folder and swapped in a single statement. As a result, the table
stays available, a failed job leaves it unchanged, and concurrent readers are unaffected. Cleanup of old versions
is left to the storage retention policy.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from scenelake.cluster import glob_paths
from scenelake.session import unless_set

# Writer options for block tables. "gzip" is Parquet's name for DEFLATE, whose higher levels barely improve
# compression of imagery. Row groups are small because a reader may decompress a whole one in memory, and
# so that windowed reads can skip most of them.
BLOCK_WRITE_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "parquet.block.size": str(8 << 20),
    "parquet.block.row.count.limit": "1024",
}

# Per-task memory budget for row group buffers, shared across all open files.
_BUFFERED_BYTES = 128 << 20

_SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


@dataclass(frozen=True)
class TableVersion:
    """A fully written table version whose `rows` become visible to readers only once published."""

    table: str
    path: str
    rows: DataFrame

    def publish(self) -> None:
        """Replace the catalog table's data and schema with this version."""
        publish_folders(self.rows.sparkSession, self.table, [self.path])


def publish_folders(spark: SparkSession, table: str, folders: Sequence[str]) -> None:
    """Create or replace `table` as a view over the Parquet folders, first dropping any non-view table of that name."""
    if _get_table_type(spark, table) == "TABLE":
        drop_table(spark, table)
    union_sql = " UNION ALL ".join(
        f"SELECT * FROM {quote_identifier('parquet', folder)}" for folder in folders
    )
    spark.sql(f"CREATE OR REPLACE VIEW {table} AS {union_sql}")


def write(
    frame: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: Mapping | None = None,
) -> None:
    """Write `frame` as Parquet with a success marker. The target folder must not exist yet."""
    frame.write.options(**_SUCCESS_MARKER_OPTIONS, **(options or {})).parquet(
        path, partitionBy=list(partition_by)
    )


def store(
    frame: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: Mapping | None = None,
) -> DataFrame:
    """Save `frame` with `write` and return a DataFrame that reads the written files."""
    write(frame, path, partition_by, options)
    return (
        frame.sparkSession.read.schema(frame.schema).parquet(path).select(frame.columns)
    )


def store_with_concurrent_writers(
    frame: DataFrame, path: str, partition_by: str, num_partitions: int
) -> DataFrame:
    """Like `store`, for a small number of partitions: each task keeps one file open per partition to avoid a sort."""
    # Spark falls back to sorting as soon as it reaches the concurrent writer limit.
    with unless_set(
        frame.sparkSession,
        {"spark.sql.maxConcurrentOutputFileWriters": str(num_partitions + 1)},
    ):
        return store(
            frame,
            path,
            [partition_by],
            {"parquet.block.size": str(_BUFFERED_BYTES // num_partitions)},
        )


def list_committed_folders(
    spark: SparkSession, parent: str, pattern: str = "*", mark: str = _SUCCESS_MARKER
) -> list[str]:
    """Return the names of folders in `parent` that match the glob `pattern` and contain the commit marker `mark`."""
    return sorted(
        path.split("/")[-2] for path in glob_paths(spark, f"{parent}/{pattern}/{mark}")
    )


def quote_identifier(*parts: str) -> str:
    """Build a qualified SQL identifier, backtick-quoting each part so it may contain any character."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def ensure_schema(
    spark: SparkSession, catalog: str, schema: str, location: str
) -> None:
    """Set the current catalog to `catalog` and create `schema` in it if it does not exist."""
    spark.catalog.setCurrentCatalog(catalog)
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(catalog, schema)} LOCATION :location",
        {"location": location},
    )


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop a table or view from the catalog if it exists; published files are not deleted."""
    if table_type := _get_table_type(spark, table):
        spark.sql(f"DROP {table_type} {table}")


def read_table(
    spark: SparkSession, table: str, required_cols: Sequence[str] = ()
) -> DataFrame:
    """Read a catalog table, raising ValueError if any required column is missing."""
    frame = spark.table(table)
    if missing_cols := [name for name in required_cols if name not in frame.columns]:
        raise ValueError(f"table {table} lacks the columns {missing_cols}")
    return frame


def _get_table_type(spark: SparkSession, table: str) -> str | None:
    if not spark.catalog.tableExists(table):
        return None
    return "VIEW" if spark.catalog.getTable(table).tableType == "VIEW" else "TABLE"
