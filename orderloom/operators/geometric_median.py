"""Per-group geometric median of 2D points, with a guaranteed error bound.

A group may be far too large for one task, so its points are aggregated on a polar grid around an
initial estimate. Cells grow with distance from the centre, giving at most about 56,000 cells at the
initial cell size regardless of the point count. The weighted median of the cells is found in NumPy.

The mean distance from any position to a cell's points is at least the distance to their centroid
and at most their root mean square distance. This gives a lower bound on the optimal sum of
distances and an upper bound on the result's sum. Groups whose bounds are too far apart are solved
again on a finer grid centred on the previous result, with no limit on the number of passes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import lookup
from orderloom.operators.tally import union_by_name
from orderloom.shipping import ship_package
from orderloom.sources.folders import materialized

# A result's sum of distances exceeds the optimum by at most this fraction plus the per-point
# absolute tolerance.
RELATIVE_TOLERANCE = 1e-3
ABSOLUTE_TOLERANCE_PER_POINT = 1e-6

# Cell side length as a fraction of its distance from the grid centre, and its multiplier per pass.
INITIAL_CELL_SIZE = 0.05
_REFINEMENT_FACTOR = 0.8

_RESOLUTION = ABSOLUTE_TOLERANCE_PER_POINT / 10
_SOLVER_TOLERANCE = RELATIVE_TOLERANCE / 50
# Solver iteration limit. Unconverged groups continue in the next pass on a recentred grid.
_STEPS_PER_PASS = 500


def geometric_medians(points: DataFrame) -> DataFrame:
    """Return the point count (`points`) and geometric median (`center_x`, `center_y`) per `key`.

    Input rows must have a `key` column and finite `x` and `y` coordinates.
    """
    initial_estimates = [
        F.percentile_approx(axis, 0.5, 100).alias(f"center_{axis}") for axis in "xy"
    ]
    centers = materialized(points.groupBy("key").agg(*initial_estimates))
    schema = (
        f"key {points.schema['key'].dataType.simpleString()}, points bigint, "
        "center_x double, center_y double, proven boolean"
    )
    ship_package(points.sparkSession)
    converged_dfs, cell_size = [], INITIAL_CELL_SIZE
    while True:
        medians_df = materialized(
            _aggregate_grid_cells(points, centers, cell_size).mapInArrow(
                _solve_batches, schema
            )
        )
        converged_dfs.append(medians_df.filter("proven").drop("proven"))
        centers = medians_df.filter("not proven").select("key", "center_x", "center_y")
        if centers.isEmpty():
            return union_by_name(converged_dfs)
        cell_size *= _REFINEMENT_FACTOR


def _aggregate_grid_cells(
    points: DataFrame, centers: DataFrame, cell_size: float
) -> DataFrame:
    """Return the non-empty grid cells per key in `centers`, in centre-relative coordinates."""
    dx = F.col("x") - F.col("center_x")
    dy = F.col("y") - F.col("center_y")
    ring = F.floor(F.log(F.hypot(dx, dy) + _RESOLUTION) / cell_size)
    sector = F.floor(F.atan2(dy, dx) / cell_size)
    return (
        lookup(points, centers, ["key"], "inner")
        .groupBy(*centers.columns, ring.alias("ring"), sector.alias("sector"))
        .agg(
            F.count("*").alias("weight"),
            F.sum(dx).alias("x_sum"),
            F.sum(dy).alias("y_sum"),
            F.sum(dx * dx + dy * dy).alias("square_sum"),
        )
        .groupBy(centers.columns)
        .agg(
            F.collect_list(F.struct("weight", "x_sum", "y_sum", "square_sum")).alias(
                "cells"
            )
        )
    )


def _solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Solve all groups in a batch at once, representing positions as complex numbers x + iy."""
    for batch in batches:
        cells = batch["cells"].flatten()
        weight, x_sum, y_sum, square_sum = (cells.field(i).to_numpy() for i in range(4))
        group = np.repeat(
            np.arange(batch.num_rows), batch["cells"].value_lengths().to_numpy()
        )
        centroid = (x_sum + 1j * y_sum) / weight
        variance = np.maximum(square_sum / weight - np.abs(centroid) ** 2, 0)
        median, lower_bound = _weighted_medians(group, weight, centroid)
        rms_distance = np.sqrt(np.abs(centroid - median[group]) ** 2 + variance)
        point_counts = np.bincount(group, weight)
        max_cost = (
            lower_bound * (1 + RELATIVE_TOLERANCE)
            + point_counts * ABSOLUTE_TOLERANCE_PER_POINT
        )
        yield pa.record_batch(
            {
                "key": batch["key"],
                "points": point_counts.astype(np.int64),
                "center_x": batch["center_x"].to_numpy() + median.real,
                "center_y": batch["center_y"].to_numpy() + median.imag,
                "proven": np.bincount(group, weight * rms_distance) <= max_cost,
            }
        )


def _weighted_medians(
    group: np.ndarray, weight: np.ndarray, position: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's geometric median and a lower bound on its optimal sum of distances.

    Starting from the origin, each iteration blends a Weiszfeld step, which always descends but can
    converge slowly, with a Newton step, which is fast but can overshoot. `damping` shifts towards
    Newton after an accepted step and towards Weiszfeld after a rejected one.
    """
    num_groups = group[-1] + 1
    median = np.zeros(num_groups, complex)
    lower_bound = np.zeros(num_groups)
    damping = np.ones(num_groups)

    def weighted_sum(values: np.ndarray) -> np.ndarray:
        if np.iscomplexobj(values):
            return weighted_sum(values.real) + 1j * weighted_sum(values.imag)
        return np.bincount(group, weight * values, num_groups)

    total_weight = np.bincount(group, weight)
    mean = weighted_sum(position) / total_weight
    for _ in range(_STEPS_PER_PASS):
        offset = position - median[group]
        distance = np.hypot(np.abs(offset), _RESOLUTION)
        direction = offset / distance
        cost = weighted_sum(distance)
        neg_gradient = weighted_sum(direction)

        # Dual bound: shift the directions to a zero weighted sum, then rescale to length <= 1.
        dual = (
            weighted_sum(np.abs(offset) ** 2 / distance)
            - (neg_gradient * np.conj(mean - median)).real
        )
        lower_bound = np.maximum(
            lower_bound, dual / (1 + np.abs(neg_gradient) / total_weight)
        )
        is_active = (
            cost
            > lower_bound * (1 + _SOLVER_TOLERANCE) + 2 * total_weight * _RESOLUTION
        )
        if not is_active.any():
            break

        # The damped Hessian maps a step s to `isotropic * s - anisotropic * conj(s)`.
        newton_weight = (1 - damping) / 2
        isotropic = weighted_sum(1 / distance) - newton_weight * weighted_sum(
            abs(direction) ** 2 / distance
        )
        anisotropic = newton_weight * weighted_sum(direction**2 / distance)
        determinant = np.where(is_active, isotropic**2 - np.abs(anisotropic) ** 2, 1)
        trial = (
            median
            + (isotropic * neg_gradient + anisotropic * np.conj(neg_gradient))
            / determinant
        )

        group, weight, position = (
            column[is_active[group]] for column in (group, weight, position)
        )
        trial_cost = weighted_sum(
            np.hypot(np.abs(position - trial[group]), _RESOLUTION)
        )
        is_accepted = is_active & (trial_cost <= cost)
        median = np.where(is_accepted, trial, median)
        damping = np.clip(np.where(is_accepted, damping / 4, damping * 8), 1e-9, 1)
    return median, lower_bound
