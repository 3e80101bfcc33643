"""Incrementally sync all four stages with a store as files are created, overwritten and deleted.

Blocks are appended with their batch ID. Narrow keyed tables track which batch, if any, holds the current
blocks of each raster or composite, so a soft delete writes only one row. Compaction drops the
soft-deleted blocks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.cluster import materialize
from scenelake.functions.arrays import cell_sum
from scenelake.functions.georeference import is_georeferenced
from scenelake.functions.spectral import COLOURS
from scenelake.keys import RASTER
from scenelake.operators import catalog
from scenelake.operators.blocks import is_first_block, pack_lines
from scenelake.operators.catalog import IMAGE
from scenelake.operators.lines import filter_by_scenes
from scenelake.operators.warp import warp_blocks
from scenelake.plans.inventory import EVENT_ORDER, get_latest_events
from scenelake.plans.lake import Lake
from scenelake.plans.stages import (
    StageSettings,
    compose_pictures,
    latest_complete_scenes,
)
from scenelake.sinks.batches import BatchTable, KeyedTable
from scenelake.sinks.tables import BLOCK_WRITE_OPTIONS
from scenelake.sources.folders import with_split_path
from scenelake.streaming.runner import for_each_batch, with_batch_id

_FILES_SCHEMA = """path string, modified_at timestamp_ntz, event_id bigint, event_type string, prefix string,
    file_name string, tile string"""
_RASTERS_SCHEMA = (
    "tile string, acquired_at timestamp_ntz, band string, live boolean, batch bigint"
)
_GOLD_SCHEMA = "tile string, gold_storage_path string, silver_storage_paths array<string>, batch bigint"


class SyncedLake:
    """Lake stages for the store's live files, with raster data from the static `lines` and `profiles` DataFrames.

    After each micro-batch, the tables and rasters match the output of the batch stages run on the live files.
    """

    def __init__(
        self,
        lake: Lake,
        lines: DataFrame,
        profiles: DataFrame,
        settings: StageSettings = StageSettings(),
    ):
        self.lake = lake
        self.lines = lines
        self.profiles = profiles
        self.settings = settings
        spark = lake.spark
        folder = lake.folder("streams", "synced")
        self._files = KeyedTable(
            spark,
            f"{folder}/files",
            _FILES_SCHEMA,
            ["tile", "path"],
            EVENT_ORDER,
            bucket_by="tile",
        )
        self._rasters = KeyedTable(
            spark,
            f"{folder}/rasters",
            _RASTERS_SCHEMA,
            RASTER,
            ["batch"],
            bucket_by="tile",
        )
        self._gold = KeyedTable(
            spark, f"{folder}/gold", _GOLD_SCHEMA, ["tile"], ["batch"]
        )

        def build_block_table(
            location: str, blocks: DataFrame, bucket_by: str | None = None
        ) -> BatchTable:
            schema = with_batch_id(blocks, 0).schema
            return BatchTable(
                spark,
                lake.folder(location, "synced"),
                schema,
                BLOCK_WRITE_OPTIONS,
                bucket_by,
            )

        bronze = pack_lines(lines, profiles)
        self._blocks = {
            "bronze": build_block_table(lake.bronze_location, bronze),
            "silver": build_block_table(
                lake.silver_location, self._warp(bronze), bucket_by="tile"
            ),
            "gold": build_block_table(
                lake.gold_location,
                compose_pictures(self._warp(bronze), profiles, settings),
            ),
        }

    def follow(self, events: DataFrame) -> None:
        """Apply all currently available file events from the stream."""
        for_each_batch(events, self.lake, "synced", self._apply)

    def table(self, stage: str) -> DataFrame:
        """Return the current catalog rows for a stage."""
        if stage == "gold":
            return self._gold.read().dropna().drop("tile", "batch")
        return self._catalogs(self._files.read())[stage]

    def rasters(self, stage: str) -> DataFrame:
        """Return the current raster blocks for a stage."""
        return self._current(stage, self._blocks[stage].read()).drop("batch")

    def describe_tiles(self) -> DataFrame:
        """Return per-tile file counts, stored raster totals, and the composite's acquisition time and channel sums."""
        summary = (
            self.table("bronze")
            .dropna(subset="tile")
            .groupBy("tile")
            .agg(F.count("*").alias("file_count"))
        )
        raster_count = F.count_if(is_first_block())
        aggregations = {
            "bronze": [raster_count.alias("bronze_count")],
            "silver": [
                raster_count.alias("silver_count"),
                F.sum(cell_sum("cells")).alias("silver_sum"),
            ],
            "gold": [
                F.max("acquired_at").alias("picture_time"),
                *(F.sum(cell_sum(colour)).alias(f"{colour}_sum") for colour in COLOURS),
            ],
        }
        for stage, columns in aggregations.items():
            summary = summary.join(
                self.rasters(stage).groupBy("tile").agg(*columns), "tile", "left"
            )
        return summary.fillna(0, ["bronze_count", "silver_count", "silver_sum"])

    def _apply(self, events: DataFrame, batch_id: int) -> None:
        changed_files = materialize(
            catalog.with_name_fields(with_split_path(get_latest_events(events)))
        )
        tiles = materialize(changed_files.select("tile").dropna().distinct())
        self._files.write(changed_files, batch_id)
        catalogs = self._catalogs(materialize(self._files.read(near=tiles)))
        cataloged = materialize(
            catalog.filter_cataloged_profiles(catalogs["bronze"], self.profiles)
        )
        self._store_rasters(
            cataloged, self._rasters.read(batch_id, near=tiles).filter("live"), batch_id
        )

        scenes = materialize(
            latest_complete_scenes(cataloged.filter(is_georeferenced()))
        )
        silver = self._current(
            "silver",
            filter_by_scenes(self._blocks["silver"].read(near=scenes), scenes),
            near=scenes,
        )
        composites = compose_pictures(silver.drop("batch"), scenes, self.settings)
        self._blocks["gold"].write(with_batch_id(composites, batch_id), batch_id)
        # A tile with no visible bands left gets a tombstone row of nulls, which supersedes its previous row.
        gold = tiles.join(
            catalog.build_gold_catalog(catalogs["silver"], self.lake.gold_location),
            "tile",
            "left",
        )
        self._gold.write(with_batch_id(gold, batch_id), batch_id)

        for table in (self._files, self._rasters, self._gold):
            table.compact(batch_id)
        for stage, table in self._blocks.items():
            table.compact(
                batch_id,
                lambda blocks, stage=stage: self._current(stage, blocks, near=blocks),
            )

    def _store_rasters(
        self, cataloged: DataFrame, stored: DataFrame, batch_id: int
    ) -> None:
        """Write new `cataloged` rasters and soft-delete `stored` rasters that are no longer in the catalog."""
        added = materialize(cataloged.join(stored, list(RASTER), "left_anti"))
        bronze = materialize(
            pack_lines(
                filter_by_scenes(self.lines, added, RASTER),
                added,
                edge=self.settings.edge,
            )
        )
        self._blocks["bronze"].write(with_batch_id(bronze, batch_id), batch_id)
        self._blocks["silver"].write(
            with_batch_id(self._warp(bronze), batch_id), batch_id
        )
        deleted = stored.join(cataloged, list(RASTER), "left_anti").selectExpr(
            *RASTER, "false AS live"
        )
        self._rasters.write(
            with_batch_id(
                deleted.union(added.selectExpr(*RASTER, "true AS live")), batch_id
            ),
            batch_id,
        )

    def _catalogs(self, files: DataFrame) -> dict[str, DataFrame]:
        raw = files.filter("event_type = 'put'").select("prefix", "file_name")
        bronze = catalog.build_bronze_catalog(raw, self.lake.bronze_location)
        return {
            "raw": raw,
            "bronze": bronze,
            "silver": catalog.build_silver_catalog(bronze, self.lake.silver_location),
        }

    def _current(
        self, stage: str, blocks: DataFrame, near: DataFrame | None = None
    ) -> DataFrame:
        if stage == "gold":
            return blocks.join(
                self._gold.read(near=near), ["tile", "batch"], "left_semi"
            )
        return blocks.join(
            self._rasters.read(near=near).filter("live"),
            [*RASTER, "batch"],
            "left_semi",
        )

    def _warp(self, bronze: DataFrame) -> DataFrame:
        return warp_blocks(bronze, (*IMAGE, "dtype"), self.settings.edge)
