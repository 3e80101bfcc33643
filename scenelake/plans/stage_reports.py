"""Reports that combine published stage tables with aggregates of their stored rasters."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenelake.functions.arrays import cell_sum
from scenelake.functions.spectral import COLOURS
from scenelake.operators import catalog
from scenelake.operators.blocks import block_totals, is_first_block
from scenelake.operators.catalog import IMAGE
from scenelake.plans.lake import BLOCK_TABLES, STAGES, Lake

_METRIC_COLUMNS = ("row_count", "raster_count", "cell_sum")


def describe_bronze(bronze: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return bronze rows with their raster's `block_count` and `cell_sum` (null if no raster is stored)."""
    return _with_totals(catalog.bronze_images(bronze), blocks).select(
        *bronze.columns, "block_count", "cell_sum"
    )


def describe_silver(lake: Lake) -> DataFrame:
    """Return silver rows with their raster's dimensions, `cell_count` and `cell_sum` (null if no raster is stored)."""
    silver = lake.table("silver")
    silver_with_totals = _with_totals(
        catalog.silver_images(silver), lake.rasters("silver")
    )
    return silver_with_totals.select(
        *silver.columns, "width", "height", "cell_count", "cell_sum"
    )


def describe_gold(lake: Lake) -> DataFrame:
    """Return gold rows with their image's `picture_time` and per-channel sums (null if no image is stored)."""
    path = catalog.gold_path(lake.gold_location, F.col("tile"))
    blocks_by_image = lake.rasters("gold").groupBy(
        path.alias("gold_storage_path"), F.col("acquired_at").alias("picture_time")
    )
    totals = blocks_by_image.agg(
        *(F.sum(cell_sum(colour)).alias(f"{colour}_sum") for colour in COLOURS)
    )
    return lake.table("gold").join(totals, "gold_storage_path", "left")


def summarize(lake: Lake, stages: Sequence[str] = STAGES) -> DataFrame:
    """Return the row count, stored raster count and sum of cell values for each stage."""
    metric_dfs = [
        _aggregate_stage_metrics(lake.table(stage), stage, row_count=F.lit(1))
        for stage in stages
    ]
    for stage in stages:
        if stage in BLOCK_TABLES:
            block_sum = sum(map(cell_sum, COLOURS if stage == "gold" else ["cells"]))
            first_block_flag = is_first_block().cast("int")
            metric_dfs.append(
                _aggregate_stage_metrics(
                    lake.rasters(stage),
                    stage,
                    raster_count=first_block_flag,
                    cell_sum=block_sum,
                )
            )
    return (
        reduce(DataFrame.union, metric_dfs)
        .groupBy("stage")
        .agg(*(F.sum(name).alias(name) for name in _METRIC_COLUMNS))
    )


def _aggregate_stage_metrics(
    df: DataFrame, stage: str, **metric_exprs: Column
) -> DataFrame:
    """Sum `metric_exprs` into a single row, even for empty input. Omitted metrics default to 0."""
    sum_exprs = (
        F.coalesce(F.sum(metric_exprs.get(name, F.lit(0))), F.lit(0)).alias(name)
        for name in _METRIC_COLUMNS
    )
    return df.agg(F.lit(stage).alias("stage"), *sum_exprs)


def _with_totals(images: DataFrame, blocks: DataFrame) -> DataFrame:
    # Repeated or malformed file names can skew the join keys. Grouping the totals by a superset of those
    # keys forces a shuffle on both sides of the join, which lets AQE split the skewed partitions.
    return images.join(
        block_totals(blocks, (*IMAGE, "width", "height")), list(IMAGE), "left"
    )
