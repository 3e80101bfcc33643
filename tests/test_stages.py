"""Test publishing, ordering and resuming the four pipeline stages."""

import dataclasses

import numpy as np
import pyarrow.parquet as pq
import pytest
from scenelake.plans.lake import STAGES
from scenelake.plans.stage_reports import summarize
from scenelake.sources.folders import create_file_list
from scenelake.streaming.ingest import ingest_folder
from tests.made_up import frame, make_raster_lines, make_raster_profile

BANDS = "AOT B01 B02 B03 B04 B05 B06 B07 B09 B11 B12 B8A SCL TCI WVP".split()
FILE_NAMES = [f"T32UAA_20250601T120000_{band}_60m.jp2" for band in BANDS]


@pytest.fixture
def scene(spark):
    """Return the file list, lines and profiles for a complete synthetic 1x1 scene."""
    values = dict.fromkeys(BANDS, 7) | {"B04": 2000, "B03": 1500, "B02": 0}
    lines = frame(
        spark,
        "raster_lines",
        [
            line
            for band, value in values.items()
            for line in make_raster_lines([[value]], band)
        ],
    )
    profiles = frame(
        spark, "raster_profiles", [make_raster_profile(1, 1, band) for band in BANDS]
    )
    return create_file_list(spark, "/landing", FILE_NAMES), lines, profiles


def test_batch_and_streaming_jobs_cannot_write_to_same_table(spark, lake, tmp_path):
    ingest_folder(str(tmp_path), lake, table="landed")
    with pytest.raises(ValueError, match="belongs to a stream"):
        lake.publish("landed", spark.range(1))
    lake.publish("listed", spark.range(1))
    for table in ("raw", "listed"):
        with pytest.raises(ValueError, match="belongs to a batch job"):
            ingest_folder(str(tmp_path), lake, table=table)


@pytest.mark.parametrize(
    "location", ["/lake/silver", "/lake/silver/", "lake//gold/../silver"]
)
def test_rejects_duplicate_stage_locations(lake, location):
    with pytest.raises(ValueError, match="must all be different"):
        dataclasses.replace(lake, gold_location=location)


def test_publish_overwrites_table_without_dropping_it(spark, lake, monkeypatch):
    lake.publish("numbers", spark.range(1))
    monkeypatch.delattr("scenelake.sinks.tables.drop_table")
    lake.publish("numbers", spark.sql("SELECT 'other' AS columns"))
    assert lake.table("numbers").collect() == [("other",)]
