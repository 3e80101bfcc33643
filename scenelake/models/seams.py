"""Per-tile brightness corrections that minimise seam differences in a mosaic."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.cluster import new_scratch_path, materialize
from scenelake.limits import EDGES_PER_TASK
from scenelake.operators.components import connected_components
from scenelake.operators.joins import join_lookup
from scenelake.sinks.tables import store


def balance_seams(
    tiles: DataFrame, seams: DataFrame, damping: float = 0.1, tolerance: float = 1e-4
) -> DataFrame:
    """Compute each tile's `neighbour_count` and `correction` from the output of `compute_seam_differences`.

    The corrections k minimise sum((difference + k[tile] - k[other])^2) + `damping` * sum(k^2), to within
    `tolerance`. This sparse linear system is solved by preconditioned conjugate gradients, implemented with joins.
    The block Jacobi preconditioner solves bounded-size groups of tiles (*patches*) independently, so a
    connected component that fits in one patch converges in one iteration.
    """
    seams = materialize(seams)
    edges = seams.selectExpr(
        "stack(2, tile, other, -difference, other, tile, difference) AS (tile, other, pull)"
    )
    state = materialize(_assign_patches(edges, damping)).withColumns(
        {"direction": F.lit(0.0), "correction": F.lit(0.0)}
    )

    def aggregate_state(agg_sql: str) -> float:
        return state.agg(F.expr(agg_sql)).first()[0] or 0.0

    rho = 1.0
    # The matrix is diagonally dominant by a margin of `damping`, so the residual bounds the error.
    while aggregate_state("max(abs(residual))") > damping * tolerance:
        patch_schema = state.withColumn("guide", F.lit(0.0)).schema
        state = materialize(
            state.groupBy("component", "patch").applyInArrow(_solve_patch, patch_schema)
        )
        previous_rho = rho
        rho = aggregate_state("sum(residual * guide)")
        state = state.withColumn(
            "direction", F.col("guide") + rho / previous_rho * F.col("direction")
        )
        neighbour_directions = edges.join(
            state.select(F.col("tile").alias("other"), "direction").hint("merge"),
            "other",
        )
        state = state.join(
            neighbour_directions.groupBy("tile")
            .agg(F.sum("direction").alias("around"))
            .hint("merge"),
            "tile",
        )
        state = state.withColumn("effect", F.expr("weight * direction - around")).drop(
            "around", "guide"
        )
        # Write a table because a checkpoint propagates size estimates, which each iteration's joins would square.
        state = store(state, new_scratch_path(seams.sparkSession, "seam_balance"))
        step_size = rho / aggregate_state("sum(direction * effect)")
        state = state.withColumn(
            "correction", F.col("correction") + step_size * F.col("direction")
        )
        state = state.withColumn(
            "residual", F.col("residual") - step_size * F.col("effect")
        ).drop("effect")

    neighbour_counts = seams.groupBy("tile").agg(F.count("*").alias("neighbour_count"))
    corrections = state.select("tile", "correction")
    return (
        tiles.select("tile")
        .join(neighbour_counts, "tile", "left")
        .join(corrections, "tile", "left")
        .fillna(0)
    )


def _assign_patches(edges: DataFrame, damping: float) -> DataFrame:
    """Return each tile's `patch`, matrix diagonal (`weight`), initial `residual` and adjacency list (`others`)."""
    nodes = edges.groupBy("tile").agg(
        (F.count("*") + damping).alias("weight"),
        F.sum("pull").alias("residual"),
        F.sort_array(F.collect_list("other")).alias("others"),
    )
    components = connected_components(
        edges.selectExpr("tile AS node", "other")
    ).withColumnRenamed("node", "tile")
    nodes = materialize(nodes.join(components.hint("merge"), "tile"))
    patch_counts = nodes.groupBy("component").agg(
        F.ceil(F.sum("weight") / EDGES_PER_TASK.of(edges)).alias("patches")
    )
    joined = join_lookup(nodes, patch_counts, ["component"], spread_by=["tile"])
    return joined.withColumn(
        "patch", F.pmod(F.xxhash64("tile"), F.col("patches"))
    ).drop("patches")


def _solve_patch(patch: pa.Table) -> pa.Table:
    """Add the preconditioned residual as `guide` by solving the patch with all outside tiles held fixed."""
    patch = patch.sort_by("tile")
    adjacency = patch["others"].combine_chunks()
    dst = pc.index_in(adjacency.flatten(), patch["tile"]).fill_null(-1).to_numpy()
    src = adjacency.value_parent_indices().to_numpy()[dst >= 0]
    dst = dst[dst >= 0]
    diagonal = patch["weight"].to_numpy()
    solution = np.zeros(len(patch))
    direction = residual = patch["residual"].to_numpy()
    threshold = 1e-24 * (residual @ residual)
    while (squared_norm := residual @ residual) > threshold:
        matvec = diagonal * direction - np.bincount(src, direction[dst], len(patch))
        step_size = squared_norm / (direction @ matvec)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec
        direction = residual + residual @ residual / squared_norm * direction
    return patch.append_column("guide", pa.array(solution))
