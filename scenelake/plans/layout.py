"""Partition and bucket the archive's raster lines once for reuse by downstream jobs."""

from pyspark.sql import DataFrame

from scenelake.cluster import parallelism, unique_name
from scenelake.keys import SCENE_LINE
from scenelake.operators.lines import deduplicate_lines
from scenelake.plans.lake import Lake


def bucket_lines(
    lake: Lake, lines: DataFrame, table: str, num_buckets: int | None = None
) -> DataFrame:
    """Write deduplicated lines to a new table, partitioned by band and bucketed by scene and row, and return it.

    This layout lets downstream operators prune unused band partitions, and join bands and deduplicate
    without shuffling cell data.
    """
    num_buckets = num_buckets or parallelism(lake.spark)
    lake.prepare()
    writer = (
        deduplicate_lines(lines)
        .repartition(num_buckets, *SCENE_LINE)
        .write.partitionBy("band")
    )
    path = lake.folder("versions", table, unique_name("version"))
    writer.bucketBy(num_buckets, *SCENE_LINE).sortBy(*SCENE_LINE).saveAsTable(
        lake.table_name(table), "parquet", path=path
    )
    return lake.table(table).select(lines.columns)
