"""Read the tables of a scene archive: a folder with one ``NAME.parquet`` file or subfolder per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from scenelake.functions.georeference import GEOTRANSFORM
from scenelake.sources.folders import UNLIMITED_FILE_AGE

SCHEMAS = {
    "raw_files": "prefix string, file_name string",
    "file_events": """event_id bigint, path string, event_type string, size_bytes bigint,
        modified_at timestamp_ntz, received_at timestamp_ntz""",
    "raster_profiles": f"""tile string, acquired_at timestamp_ntz, band string, resolution string, crs string,
        geotransform {GEOTRANSFORM}, width int, height int, dtype string""",
    "raster_lines": "tile string, acquired_at timestamp_ntz, band string, row_no int, cells array<int>",
    "tiff_files": "path string, modified_at timestamp_ntz, size_bytes bigint, content binary",
    "ground_points": """point_id bigint, lon double, lat double, observed_at timestamp_ntz,
        land_cover string, remark string""",
    "parcels": "parcel_id bigint, parcel_name string, ring array<struct<lon: double, lat: double>>",
    "band_specs": "band string, kind string, resolutions array<string>",
}


@dataclass(frozen=True)
class Archive:
    """Reads the archive in `folder`, always with the declared schemas."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, files_per_batch: int = 1000) -> DataFrame:
        """Read a table as a streaming DataFrame that picks up new Parquet files."""
        # A file stream does not accept the path of a single file, but it does accept a glob that matches it.
        pattern = f"{self.folder}/{name}[.]parquet"
        reader = self.spark.readStream.schema(SCHEMAS[name])
        return reader.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
        ).parquet(pattern)

    @property
    def files(self) -> DataFrame:
        """The list of delivered image files."""
        return self.table("raw_files")

    @property
    def events(self) -> DataFrame:
        """Storage notifications for puts and deletes, with at-least-once delivery."""
        return self.table("file_events")

    @property
    def profiles(self) -> DataFrame:
        """The header of each decoded raster."""
        return self.table("raster_profiles")

    @property
    def lines(self) -> DataFrame:
        """Decoded cell values, one row per scan line; may contain duplicate lines."""
        return self.table("raster_lines")

    @property
    def tiffs(self) -> DataFrame:
        """Images delivered as GeoTIFF bytes."""
        return self.table("tiff_files")

    @property
    def points(self) -> DataFrame:
        """Field observations."""
        return self.table("ground_points")

    @property
    def parcels(self) -> DataFrame:
        """Land parcels with their boundary polygons."""
        return self.table("parcels")

    @property
    def band_specs(self) -> DataFrame:
        """Lookup table with one row per sensor band; it does not grow with the archive."""
        return self.table("band_specs")
