"""Exact k-nearest-neighbour search for low-dimensional points.

The space is recursively partitioned at quantiles until every cell is within capacity. A search in
its own cell gives each query point a radius guaranteed to contain its neighbours; the query is then
routed only to the cells within that radius. The splits are stored as DataFrames, so nothing is
collected to the driver or has to fit in a broadcast.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    get,
    lit,
    nullif,
    percentile_approx,
    posexplode,
    size,
    sort_array,
    struct,
    var_pop,
    when,
    xxhash64,
)

from chalklake.execution import materialize, register_pickle_by_value, task_count
from chalklake.operators.ranking import top_k_per_group

register_pickle_by_value(__name__)

CELL_CAPACITY = 4096
_SPLIT_QUANTILES = [0.25, 0.5, 0.75]
_QUERIES_PER_BLOCK = 128
# Tolerance for comparing squared distances, chosen to exceed their floating-point error.
_DISTANCE_TOLERANCE = 1e-9

# Keys start with the point's hash (`spot`), since Spark sorts numbers far faster than arrays.
_POINT_KEY = ["spot", "point"]
_BALL_SCHEMA = "point array<double>, reach double"
_HIT_SCHEMA = "point array<double>, distance double, neighbour string"


def nearest_neighbours(
    points: DataFrame, k: int, dimensions: int, capacity: int = CELL_CAPACITY
) -> DataFrame:
    """Find the `k` nearest other rows for each (`id` string, `point` array) row, breaking ties by ID.

    The result has `id`, a 1-based `position`, `neighbour` and the Euclidean `distance`.
    """
    # Among IDs with identical coordinates, only the first k + 1 can be neighbours, and all share one query.
    limit = k + 1
    points = points.withColumn("spot", xxhash64("point"))
    capped_points = top_k_per_group(points, _POINT_KEY, ["id"], limit, "twin").drop(
        "spot"
    )
    candidates, levels = _partition_points(
        capped_points, dimensions, max(capacity, limit)
    )

    def group_by_cell(df: DataFrame) -> GroupedData:
        return df.repartition(task_count(points.sparkSession), "cell").groupBy("cell")

    radii = group_by_cell(candidates.drop("id")).applyInArrow(
        lambda cell: _compute_search_radii(cell, limit), _BALL_SCHEMA
    )
    gap_columns = [f"gap_{axis}" for axis in range(dimensions)]
    queries = radii.withColumns(
        {"cell": lit(""), **dict.fromkeys(gap_columns, lit(0.0))}
    )
    for splits in levels:
        queries = _route_to_child_cells(queries, splits, gap_columns)

    matches = (
        group_by_cell(queries.select("cell", "point", "reach"))
        .cogroup(group_by_cell(candidates.select("cell", "id", "point")))
        .applyInArrow(
            lambda cell_queries, cell: _search_cell(cell_queries, cell, limit),
            _HIT_SCHEMA,
        )
        .withColumn("spot", xxhash64("point"))
    )
    nearest = (
        top_k_per_group(
            matches, _POINT_KEY, ["distance", "neighbour"], limit, "position"
        )
        .groupBy(*_POINT_KEY)
        .agg(sort_array(collect_list(struct("distance", "neighbour"))).alias("nearest"))
    )
    neighbours = F.slice(
        F.filter("nearest", lambda candidate: candidate["neighbour"] != col("id")), 1, k
    )
    return (
        points.join(materialize(nearest), _POINT_KEY)
        .select("id", posexplode(neighbours).alias("index", "near"))
        .select(
            "id",
            (col("index") + 1).alias("position"),
            "near.neighbour",
            "near.distance",
        )
    )


def _partition_points(
    points: DataFrame, dimensions: int, capacity: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Assign each point a `cell` and a `span`, the squared diagonal of the parent cell.

    Also returns one DataFrame per tree level, with the `axis` and `cuts` of each cell that was split.
    """
    points = materialize(
        points.withColumns({"cell": lit(""), "span": lit(float("inf"))})
    )
    levels = []
    while not (
        oversized_cells := points.groupBy("cell")
        .count()
        .filter(col("count") > capacity)
    ).isEmpty():
        splits = materialize(
            _choose_splits(points, dimensions).join(
                oversized_cells, "cell", "left_semi"
            )
        )
        levels.append(splits.select("cell", "axis", "cuts"))
        child_index = array_size(
            F.filter("cuts", lambda boundary: boundary <= get("point", "axis"))
        )
        points = materialize(
            points.join(splits, "cell", "left")
            .withColumns(
                {
                    "cell": concat_ws("", "cell", child_index),
                    "span": coalesce("diagonal", "span"),
                }
            )
            .select(*points.columns)
        )
    return points, levels


def _choose_splits(points: DataFrame, dimensions: int) -> DataFrame:
    """Choose each cell's split boundaries: the quartiles along its highest-variance axis."""

    def summarize_axis(axis: int) -> Column:
        value = col("point")[axis]
        return struct(
            (F.max(value) > F.min(value)).alias("varies"),
            var_pop(value).alias("variance"),
            lit(axis).alias("axis"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            percentile_approx(value, _SPLIT_QUANTILES, 100).alias("quantiles"),
        )

    split_axis = array_max("axes")
    boundaries = array_distinct(
        F.filter(split_axis["quantiles"], lambda boundary: boundary > split_axis["low"])
    )
    # If most points tie at the minimum, no quartile separates them from the rest, so fall back to the midpoint.
    fallback = coalesce(
        nullif((split_axis["low"] + split_axis["high"]) / 2, split_axis["low"]),
        split_axis["high"],
    )
    diagonal = aggregate(
        "axes", lit(0.0), lambda acc, axis: acc + (axis["high"] - axis["low"]) ** 2
    )
    cell_stats = points.groupBy("cell").agg(
        array(*map(summarize_axis, range(dimensions))).alias("axes")
    )
    return cell_stats.select(
        "cell",
        split_axis["axis"].alias("axis"),
        when(size(boundaries) > 0, boundaries).otherwise(array(fallback)).alias("cuts"),
        diagonal.alias("diagonal"),
    )


def _route_to_child_cells(
    queries: DataFrame, splits: DataFrame, gap_columns: list[str]
) -> DataFrame:
    """Route each query in a split cell to the child cells within its squared search radius, `reach`.

    `gap_columns` hold the per-axis distance from the query point to the current cell, or 0 within its bounds.
    """
    gap_sql = "greatest(get(cuts, child - 1) - get(point, axis), get(point, axis) - get(cuts, child), 0)"
    new_gaps = [
        f"if(axis = {axis}, greatest({name}, gap), {name}) AS {name}"
        for axis, name in enumerate(gap_columns)
    ]
    return (
        queries.join(splits, "cell", "left")
        .selectExpr("*", "explode_outer(sequence(0, array_size(cuts))) AS child")
        .withColumn("gap", expr(gap_sql))
        .selectExpr("point", "reach", "concat_ws('', cell, child) AS cell", *new_gaps)
        .filter(" + ".join(f"pow({name}, 2)" for name in gap_columns) + " <= reach")
    )


def _coordinates(table: pa.Table) -> np.ndarray:
    return table["point"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _squared_distances(
    queries: np.ndarray, points: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield (slice, squared distances to all `points`, error bound) for each block of queries."""
    centroid = points.mean(axis=0)
    queries = queries - centroid
    points = points - centroid
    query_norms = (queries**2).sum(axis=1)
    point_norms = (points**2).sum(axis=1)
    left = np.column_stack([-2 * queries, query_norms, np.ones(len(queries))])
    right = np.vstack([points.T, np.ones(len(points)), point_norms])
    for start in range(0, len(queries), _QUERIES_PER_BLOCK):
        block = slice(start, start + _QUERIES_PER_BLOCK)
        yield block, left[block] @ right, _DISTANCE_TOLERANCE * (
            query_norms[block] + point_norms.max()
        )


def _compute_search_radii(cell: pa.Table, min_points: int) -> pa.Table:
    """For each distinct point in a cell, compute a squared radius that contains at least `min_points` points."""
    queries = cell.filter(cell["twin"].to_numpy() == 1)
    sq_radii = queries["span"].to_numpy() * (1 + _DISTANCE_TOLERANCE)
    if len(cell) >= min_points:
        for block, sq_distances, error in _squared_distances(
            _coordinates(queries), _coordinates(cell)
        ):
            sq_radii[block] = (
                np.partition(sq_distances, min_points - 1, axis=1)[:, min_points - 1]
                + error
            )
    return pa.table({"point": queries["point"], "reach": sq_radii})


def _search_cell(queries: pa.Table, cell: pa.Table, limit: int) -> pa.Table:
    """For each query, return the cell's `limit` nearest points within the query's search radius."""
    if len(queries) == 0 or len(cell) == 0:
        return pa.table({})
    cell = cell.sort_by("id")
    query_points = _coordinates(queries)
    points = _coordinates(cell)
    sq_radii = queries["reach"].to_numpy()
    matches = []
    for block, sq_distances, error in _squared_distances(query_points, points):
        query_idx, point_idx = np.divmod(
            np.flatnonzero(sq_distances <= (sq_radii[block] + error)[:, None]),
            len(points),
        )
        query_idx += block.start
        distance = np.linalg.norm(query_points[query_idx] - points[point_idx], axis=1)
        order = np.lexsort((point_idx, distance, query_idx))
        nearest = order[
            np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < limit
        ]
        matches.append((query_idx[nearest], distance[nearest], point_idx[nearest]))
    query_idx, distance, point_idx = map(np.concatenate, zip(*matches))
    point = queries["point"].take(query_idx)
    neighbour = cell["id"].take(point_idx)
    return pa.table({"point": point, "distance": distance, "neighbour": neighbour})
