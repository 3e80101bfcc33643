"""File name parsing and the bronze, silver and gold catalog tables.

All transformations up to silver are row-wise and also support streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenelake.cluster import with_columns_evaluated_once
from scenelake.functions.georeference import GEOGRAPHIC_CRS
from scenelake.functions.names import (
    DELIVERY_CRS,
    parse_acquisition_time,
    matches_naming_scheme,
    parse_name_fields,
    tile_crs,
)
from scenelake.functions.paths import join_path, output_name
from scenelake.functions.spectral import RGB_BANDS
from scenelake.functions.times import format_file_timestamp, to_instant, to_utc_clock
from scenelake.keys import RASTER
from scenelake.operators.lines import filter_by_bands

# Key columns of an image, parsed from its file name.
IMAGE = (*RASTER, "resolution")


def with_name_fields(
    files: DataFrame, file_name: Column | None = None, suffix: str = "jp2"
) -> DataFrame:
    """Add the `IMAGE` columns parsed from the file name.

    All are null if the name does not match the naming scheme. An invalid timestamp nulls only `acquired_at`.
    """
    file_name = F.col("file_name") if file_name is None else file_name
    return _expand_name_fields(
        files,
        F.when(matches_naming_scheme(file_name, suffix), parse_name_fields(file_name)),
    )


def well_formed(
    files: DataFrame, file_name: Column | None = None, suffix: str = "jp2"
) -> DataFrame:
    """Return files that match the naming scheme and have a valid timestamp, with the `IMAGE` columns added."""
    return with_name_fields(files, file_name, suffix).filter("acquired_at IS NOT NULL")


def parse_names(
    files: DataFrame,
    crs: str = DELIVERY_CRS,
    crs_from_tile: bool = False,
    strict: bool = False,
    suffix: str = "jp2",
) -> DataFrame:
    """Add `tile`, `timestamp`, `band`, `resolution` and `crs` from `file_name`.

    The CRS is taken from the `crs` argument, or derived from the tile name if `crs_from_tile` is set.
    With `strict`, a name that matches the naming scheme but has an invalid timestamp fails the job.
    """
    is_parsed = F.col("tile").isNotNull()
    timestamp = to_instant(F.col("acquired_at"))
    if strict:
        invalid_time_error = F.raise_error(
            F.concat(F.lit("impossible time in "), "file_name")
        )
        timestamp = F.coalesce(timestamp, F.when(is_parsed, invalid_time_error))
    return with_name_fields(files, suffix=suffix).select(
        *files.columns,
        "tile",
        timestamp.alias("timestamp"),
        "band",
        "resolution",
        (tile_crs(F.col("tile")) if crs_from_tile else F.when(is_parsed, crs)).alias(
            "crs"
        ),
    )


def build_bronze_catalog(raw: DataFrame, location: str) -> DataFrame:
    """Build one bronze row per raw row, with the source location, target location and parsed name fields."""
    return parse_names(raw.select("prefix", "file_name")).select(
        F.col("prefix").alias("raw_storage_prefix"),
        F.col("file_name").alias("raw_storage_filename"),
        F.lit(location).alias("bronze_storage_prefix"),
        output_name(F.col("file_name")).alias("bronze_storage_filename"),
        "tile",
        "timestamp",
        "band",
        "resolution",
        "crs",
    )


def build_silver_catalog(
    bronze: DataFrame, location: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Build one silver row per bronze row, passing through the extra bronze columns listed in `keep`."""
    file_name = F.col("bronze_storage_filename")
    return bronze.select(
        "bronze_storage_prefix",
        file_name,
        F.lit(location).alias("silver_storage_prefix"),
        file_name.alias("silver_storage_filename"),
        join_path(location, file_name).alias("silver_storage_path"),
        "tile",
        "band",
        F.lit(GEOGRAPHIC_CRS).alias("crs"),
        *keep,
    )


def build_gold_catalog(
    silver: DataFrame,
    location: str,
    bands: Sequence[str] = RGB_BANDS,
    per_scene: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Build one row per composite, with its key, `gold_storage_path` and the `silver_storage_paths` array.

    Composites are keyed by tile. With `per_scene`, the key also includes `timestamp`, which `silver` must contain.
    Paths are sorted in `bands` order, then by name. With `strict`, multiple files for one band fail the job.
    """
    keys = ["tile", "timestamp"] if per_scene else ["tile"]
    return aggregate_gold_rows(
        gold_members(silver, bands, keys), location, keys, strict
    )


def gold_members(
    silver: DataFrame, bands: Sequence[str] = RGB_BANDS, keys: Sequence[str] = ("tile",)
) -> DataFrame:
    """Return each composite's distinct files, with their band position (`layer`) and row count (`copies`)."""
    layer = F.array_position(F.lit(list(bands)), F.col("band")).alias("layer")
    members = filter_by_bands(silver, *bands).groupBy(
        *keys, layer, F.col("silver_storage_path").alias("path")
    )
    return members.agg(F.count("*").alias("copies"))


def aggregate_gold_rows(
    members: DataFrame,
    location: str,
    keys: Sequence[str] = ("tile",),
    strict: bool = False,
) -> DataFrame:
    """Aggregate `gold_members` into gold rows. Duplicates are shuffled as counts and expanded only in the output."""
    composites = members.groupBy(*keys).agg(
        F.expr("sort_array(collect_list(struct(layer, path, copies))) AS members")
    )
    name = F.col("tile")
    if "timestamp" in keys:
        name = F.concat_ws(
            "_", name, format_file_timestamp(to_utc_clock(F.col("timestamp")))
        )
    paths = F.expr(
        "flatten(transform(members, member -> array_repeat(member.path, int(member.copies))))"
    )
    if strict:
        has_duplicates = F.expr(
            "size(array_distinct(members.layer)) < size(members) OR array_max(members.copies) > 1"
        )
        paths = F.when(
            has_duplicates,
            F.raise_error(F.concat(F.lit("several files for one band of "), name)),
        ).otherwise(paths)
    return composites.select(
        *keys,
        gold_path(location, name).alias("gold_storage_path"),
        paths.alias("silver_storage_paths"),
    )


def gold_path(location: str, composite_name: Column) -> Column:
    """Return the storage path of the named composite."""
    return join_path(location, F.concat(composite_name, F.lit("_rgb.tif")))


def bronze_images(bronze: DataFrame) -> DataFrame:
    """Return bronze rows with the `IMAGE` columns, the storage key of their rasters."""
    return bronze.withColumn("acquired_at", to_utc_clock(F.col("timestamp")))


def filter_cataloged_profiles(bronze: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the profiles referenced by at least one bronze row."""
    return profiles.join(
        bronze_images(bronze).select(*IMAGE).distinct(), list(IMAGE), "left_semi"
    )


def silver_images(silver: DataFrame) -> DataFrame:
    """Return silver rows with the `IMAGE` columns. Silver retains time and resolution only in the file name."""
    fields = F.when(
        F.col("tile").isNotNull(), parse_name_fields(F.col("silver_storage_filename"))
    )
    parsed = silver.withColumn("fields", fields)
    return parsed.withColumns(
        {
            "acquired_at": parse_acquisition_time(F.get("fields", 1)),
            "resolution": F.get("fields", 3),
        }
    )


def _expand_name_fields(files: DataFrame, fields: Column) -> DataFrame:
    tile, time_str, band, resolution = (F.get("fields", index) for index in range(4))
    columns = (
        field.alias(name)
        for field, name in zip(
            (tile, parse_acquisition_time(time_str), band, resolution), IMAGE
        )
    )
    return with_columns_evaluated_once(
        files.withColumn("fields", fields), *columns
    ).drop("fields")
