"""Lake configuration: where tables are registered and where rasters are stored."""

import hashlib
import posixpath
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.cluster import new_scratch_path, qualify_path, unique_name
from scenelake.operators.blocks import sort_by_band
from scenelake.sinks import tables
from scenelake.sinks.tables import BLOCK_WRITE_OPTIONS, TableVersion

STAGES = ("raw", "bronze", "silver", "gold")
BRONZE_LOCATION = "/lake/bronze"
SILVER_LOCATION = "/lake/silver"
GOLD_LOCATION = "/lake/gold"

# Every stage after raw also publishes its rasters as a block table.
BLOCK_TABLES = {
    "bronze": "bronze_blocks",
    "silver": "silver_blocks",
    "gold": "gold_blocks",
}


@dataclass(frozen=True)
class Lake:
    """A schema of stage tables, with raster storage locations for bronze, silver and gold.

    Locations are relative to `root`, and paths recorded in the tables omit that prefix.
    If `run_id` is set, each table is written only once, even when the run is retried.
    """

    spark: SparkSession
    root: str
    schema: str
    catalog: str = "spark_catalog"
    bronze_location: str = BRONZE_LOCATION
    silver_location: str = SILVER_LOCATION
    gold_location: str = GOLD_LOCATION
    run_id: str | None = None

    def __post_init__(self):
        if len(set(self._block_folders().values())) < len(BLOCK_TABLES):
            raise ValueError(
                "the bronze, silver and gold locations must all be different"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the cluster's shared scratch directory."""
        return cls(
            spark,
            new_scratch_path(spark, "lake"),
            unique_name("lake"),
            spark.catalog.currentCatalog(),
        )

    def folder(self, *path: str) -> str:
        """Return a fully qualified path under the lake root."""
        return self._store + posixpath.normpath("/" + "/".join(path).lstrip("/"))

    def table_name(self, table: str) -> str:
        """Return the fully qualified, quoted table name."""
        return tables.quote_identifier(self.catalog, self.schema, table)

    def prepare(self) -> None:
        """Select the catalog and create the schema if it is missing."""
        tables.ensure_schema(
            self.spark, self.catalog, self.schema, self.folder("tables")
        )

    def write(self, table: str, df: DataFrame) -> TableVersion:
        """Write a table version without publishing it. Block tables are stored compressed at their stage's location."""
        if tables.list_committed_folders(
            self.spark, self.folder("streams"), table, mark="_spark_metadata"
        ):
            raise ValueError(
                f"table {table} belongs to a stream, whose checkpoint would no longer fit it"
            )
        if existing_version := self._written_in_this_run(table):
            return existing_version
        path = f"{self._versions(table)}/{unique_name(self._run_label())}"
        options = BLOCK_WRITE_OPTIONS if table in BLOCK_TABLES.values() else None
        write_fn = _store_by_month if table == BLOCK_TABLES["silver"] else tables.store
        return TableVersion(
            self.table_name(table), path, write_fn(df, path, options=options)
        )

    def publish_versions(self, *versions: TableVersion) -> None:
        """Publish already written versions as the current tables, in the order given."""
        self.prepare()
        for version in versions:
            version.publish()

    def publish(self, table: str, df: DataFrame) -> None:
        """Replace a table with `df`, which may itself read from that table."""
        self.publish_versions(self.write(table, df))

    def restore(self, stage: str) -> bool:
        """Republish a stage's output if this run already completed it, and return whether it was restored."""
        table_names = (
            (BLOCK_TABLES[stage], stage) if stage in BLOCK_TABLES else (stage,)
        )
        versions = [self._written_in_this_run(table) for table in table_names]
        if all(versions):
            self.publish_versions(*versions)
        return all(versions)

    def has_versions(self, table: str) -> bool:
        """Return whether a batch job has committed any version of the table."""
        return bool(tables.list_committed_folders(self.spark, self._versions(table)))

    def table(self, table: str, *required_columns: str) -> DataFrame:
        """Read a published table and validate that it has `required_columns`."""
        return tables.read_table(self.spark, self.table_name(table), required_columns)

    def rasters(self, stage: str) -> DataFrame:
        """Read a stage's raster blocks."""
        return self.table(BLOCK_TABLES[stage]).drop("month")

    def silver_around(self, scenes: DataFrame) -> DataFrame:
        """Read the silver blocks for the months in `scenes`, pruning all other partitions."""
        months = [
            month for (month,) in scenes.select(_year_month()).distinct().collect()
        ]
        return (
            self.table(BLOCK_TABLES["silver"])
            .filter(F.col("month").isin(months))
            .drop("month")
        )

    def preview(self, table: str, num_rows: int = 20) -> DataFrame:
        """Read up to `num_rows` rows of a published table from storage, without rerunning the job that wrote it."""
        return self.table(table).limit(num_rows)

    def drop_stages(self) -> None:
        """Drop all stage tables from the catalog."""
        for table in (*STAGES, *BLOCK_TABLES.values()):
            tables.drop_table(self.spark, self.table_name(table))

    @cached_property
    def _store(self) -> str:
        return qualify_path(self.spark, self.root).rstrip("/")

    def _block_folders(self) -> dict[str, str]:
        locations = (self.bronze_location, self.silver_location, self.gold_location)
        return dict(zip(BLOCK_TABLES.values(), map(self.folder, locations)))

    def _versions(self, table: str) -> str:
        return self._block_folders().get(table) or self.folder("versions", table)

    def _run_label(self) -> str:
        return (
            "version"
            if self.run_id is None
            else f"run_{hashlib.sha256(self.run_id.encode()).hexdigest()[:16]}"
        )

    def _written_in_this_run(self, table: str) -> TableVersion | None:
        if self.run_id is None:
            return None
        committed_dirs = tables.list_committed_folders(
            self.spark, self._versions(table), f"{self._run_label()}_*"
        )
        if not committed_dirs:
            return None
        path = f"{self._versions(table)}/{committed_dirs[0]}"
        return TableVersion(self.table_name(table), path, self.spark.read.parquet(path))


def _year_month() -> Column:
    return F.expr("year(acquired_at) * 100 + month(acquired_at)")


def _store_by_month(blocks: DataFrame, path: str, options: Mapping) -> DataFrame:
    stored_blocks = tables.store(
        sort_by_band(blocks.withColumn("month", _year_month()), "month"),
        path,
        ["month"],
        options,
    )
    if not stored_blocks.inputFiles():
        # Write an empty partition so that readers have a file to infer the schema from.
        tables.write(stored_blocks.drop("month"), f"{path}/month=0")
    return stored_blocks
