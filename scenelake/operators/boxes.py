"""Spatial join on bounding boxes, given as structs of `west`, `south`, `east` and `north` in degrees.

The plane is divided into a multi-level grid of bins. A box's base level is the finest one whose bins are
at least as large as the box, so it intersects at most four of them. Two boxes are joined at the base
level of the larger one, to which the smaller one is replicated. Boxes of any size can be mixed, and two
small boxes are never compared in a coarse bin.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.cluster import materialize
from scenelake.operators.joins import join_lookup

_MIN_BIN_SIZE = 1 / 256
_BIN_GROWTH_FACTOR = 4
_MAX_LEVEL = 9

# A slot encodes a grid level and the join side whose base level it is: 2 * level for left, 2 * level + 1 for right.
_BIN_KEYS = ("slot", "bin_x", "bin_y")


def join_overlapping(
    left: DataFrame, left_box: str, right: DataFrame, right_box: str
) -> DataFrame:
    """Join rows whose boxes overlap or touch, returning each pair once. The sides must not share column names.

    `left` may have any amount of spatial skew. `right` must have narrow rows; it is broadcast if it is small.
    """
    left, right = _with_base_slot(left, left_box, 0), materialize(
        _with_base_slot(right, right_box, 1)
    )
    base_slots = [
        slot
        for (slot,) in left.select("home")
        .union(right.select("home"))
        .distinct()
        .collect()
    ]
    left_bins = _explode_to_bins(left, left_box, base_slots)
    right_bins = _explode_to_bins(right, right_box, base_slots)
    pairs = join_lookup(
        left_bins, right_bins, _BIN_KEYS, spread_by=left.drop("home").columns
    )
    west, south = (
        f"greatest({left_box}.{side}, {right_box}.{side})" for side in ("west", "south")
    )
    east, north = (
        f"least({left_box}.{side}, {right_box}.{side})" for side in ("east", "north")
    )
    # Deduplicate pairs by keeping only the bin that contains the south-west corner of their intersection.
    is_reference_bin = (
        f"bin_x = {_bin_index_sql(west)} AND bin_y = {_bin_index_sql(south)}"
    )
    return pairs.filter(
        f"{west} <= {east} AND {south} <= {north} AND {is_reference_bin}"
    ).drop(*_BIN_KEYS)


def wrap_antimeridian(boxes: DataFrame, box: str) -> DataFrame:
    """Add a copy, shifted by 360 degrees, of each box that touches or crosses the antimeridian."""
    lon_offsets = f"""CASE WHEN {box}.west <= -180 THEN array(0, 360)
                     WHEN {box}.east >= 180 THEN array(0, -360) ELSE array(0) END"""
    shifted_box = f"""struct({box}.west + turn AS west, {box}.south AS south,
                       {box}.east + turn AS east, {box}.north AS north)"""
    return (
        boxes.selectExpr("*", f"explode({lon_offsets}) AS turn")
        .withColumn(box, F.expr(shifted_box))
        .drop("turn")
    )


def _with_base_slot(boxes: DataFrame, box: str, side: int) -> DataFrame:
    extent = f"greatest({box}.east - {box}.west, {box}.north - {box}.south, {_MIN_BIN_SIZE}D)"
    level = f"least({_MAX_LEVEL}, int(ceil(log({_BIN_GROWTH_FACTOR}, {extent} / {_MIN_BIN_SIZE}D))))"
    return boxes.selectExpr("*", f"2 * {level} + {side} AS home")


def _explode_to_bins(boxes: DataFrame, box: str, base_slots: list[int]) -> DataFrame:
    """Explode each box to one row per intersecting bin, in its base slot and each higher slot the other side uses."""
    slots = boxes.withColumn("slot", F.explode(F.lit(base_slots).cast("array<int>")))
    join_slots = slots.filter(
        "slot = home OR (slot > home AND (slot - home) % 2 = 1)"
    ).drop("home")
    x_bins = join_slots.selectExpr(
        "*",
        f"explode(sequence({_bin_index_sql(f'{box}.west')}, {_bin_index_sql(f'{box}.east')})) AS bin_x",
    )
    return x_bins.selectExpr(
        "*",
        f"explode(sequence({_bin_index_sql(f'{box}.south')}, {_bin_index_sql(f'{box}.north')})) AS bin_y",
    )


def _bin_index_sql(degrees: str) -> str:
    return (
        f"floor({degrees} / ({_MIN_BIN_SIZE}D * pow({_BIN_GROWTH_FACTOR}, slot div 2)))"
    )
