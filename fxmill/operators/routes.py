"""Shortest-path search and cycle detection on conversion graphs.

A graph is a DataFrame of edges ``source, target, rate``: one unit of the source buys ``rate`` units of
the target. ``group_cols``, such as a day, identify independent graphs that are processed together.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxmill.functions.literals import int_array
from fxmill.operators.latest import keep_first, keep_last
from fxmill.operators.lookup import (
    broadcast_if_small,
    join_materialized_summary,
    join_summary,
)
from fxmill.workspace import checkpoint, checkpoint_with_count, checkpoint_with_metric

MAX_EDGES_PER_TASK = 1_000_000
_LEVELS_PER_UNION = 32
# Log gains below this threshold are rounding noise.
_MIN_GAIN = 1e-9


def find_shortest_routes(
    edges: DataFrame, root: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``node, hops, next_node, value`` for every node that can reach ``root``, using breadth-first search.

    Every edge must have a reverse edge. Ties between equally short routes go to the first ``next_node``
    by name. ``value`` is the product of the rates along the route.
    """
    node_keys = [*group_cols, "node"]
    roots = (
        edges.filter(F.col("target") == root)
        .select(*group_cols, F.col("target").alias("node"))
        .distinct()
    )
    frontier, count = checkpoint_with_count(
        roots.selectExpr("*", "0 AS hops", "string(NULL) AS next_node", "1D AS value")
    )
    levels = [frontier]
    previous = frontier.limit(0)
    previous_count = 0
    while count:
        candidates = join_materialized_summary(
            edges.withColumnRenamed("target", "node"),
            frontier,
            count,
            node_keys,
            spread_by="source",
        )
        candidates = candidates.selectExpr(
            *group_cols,
            "source AS node",
            "hops + 1 AS hops",
            "node AS next_node",
            "rate * value AS value",
        )
        # Edges are bidirectional, so a neighbour is either unvisited or in one of the last two levels.
        visited = broadcast_if_small(
            frontier.unionByName(previous).select(node_keys), count + previous_count
        )
        previous, previous_count = frontier, count
        frontier, count = checkpoint_with_count(
            keep_first(candidates, node_keys, ["next_node"]).join(
                visited, node_keys, "left_anti"
            )
        )
        levels.append(frontier)
        if len(levels) > _LEVELS_PER_UNION:
            levels = [checkpoint(reduce(DataFrame.unionByName, levels))]
    return reduce(DataFrame.unionByName, levels)


def find_profitable_cycles(
    edges: DataFrame,
    group_cols: Sequence[str] = (),
    max_steps_per_task: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Return ``loop, factor`` for simple cycles whose rates multiply to more than 1.

    Uses Bellman-Ford: each node keeps the highest-gain simple path ending at it, and edges are relaxed
    until no path improves. An edge that would improve a node already on its path closes a cycle.
    There can be exponentially many profitable cycles, so not all are returned, but each one contains
    the closing edge of a returned cycle. A ``loop`` starts at its first node by name.

    A graph that fits in one task is searched in memory, so its edges are shuffled once regardless of the iteration
    count. Larger graphs use distributed joins, with the same result. ``edges`` is scanned several times.
    """
    log_edges = edges.selectExpr(
        *group_cols, "source AS node", "target", "ln(rate) AS step_gain"
    )
    edge_counts = log_edges.groupBy(_graph_id(group_cols).alias("network")).count()
    large_graph_ids = [
        row.network
        for row in edge_counts.filter(F.col("count") > max_steps_per_task).collect()
    ]
    is_large = (
        F.array_contains(int_array(large_graph_ids), _graph_id(group_cols))
        if large_graph_ids
        else F.lit(False)
    )
    schema = log_edges.selectExpr(
        *group_cols, "array(node, string(NULL)) AS loop", "step_gain AS gain"
    ).schema
    cycles = (
        log_edges.filter(~is_large)
        .groupBy(*group_cols)
        .applyInArrow(lambda table: _find_cycles_in_memory(table, group_cols), schema)
    )
    if large_graph_ids:
        cycles = cycles.unionByName(
            _find_cycles_by_joins(log_edges.filter(is_large), group_cols)
        )
    profitable = cycles.filter(F.col("gain") > _MIN_GAIN).groupBy(
        *group_cols, _canonicalize_cycle(F.col("loop")).alias("loop")
    )
    return profitable.agg(F.exp(F.max("gain")).alias("factor"))


def _find_cycles_in_memory(edges: pa.Table, group_cols: Sequence[str]) -> pa.Table:
    # Assign node IDs in name order so that paths sort the same way by ID as by name.
    node_names = pc.unique(
        pa.chunked_array(edges["node"].chunks + edges["target"].chunks)
    ).sort()
    source, target = (
        pc.index_in(edges[column], node_names).to_numpy()
        for column in ("node", "target")
    )
    edge_gain = edges["step_gain"].to_numpy()
    paths, gains, last_index = _find_best_paths(
        len(node_names), source, target, edge_gain
    )

    start_index = _index_on_path(paths, source, target)
    cycle_gain = (
        gains[source, last_index[source]] + edge_gain - gains[source, start_index]
    )
    back_edges = np.flatnonzero((start_index >= 0) & (cycle_gain > _MIN_GAIN))
    source = source[back_edges]
    start_index = start_index[back_edges]
    lengths = last_index[source] - start_index + 1
    offsets = np.r_[0, np.cumsum(lengths)]
    nodes = paths[
        np.repeat(source, lengths),
        np.arange(offsets[-1]) + np.repeat(start_index - offsets[:-1], lengths),
    ]
    cycles = pa.ListArray.from_arrays(offsets.astype(np.int32), node_names.take(nodes))
    return pa.table(
        [
            *(edges[name].take(back_edges) for name in group_cols),
            cycles,
            cycle_gain[back_edges],
        ],
        [*group_cols, "loop", "gain"],
    )


def _find_best_paths(
    node_count: int, source: np.ndarray, target: np.ndarray, edge_gain: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best path as a row padded with -1, its cumulative gains, and its last index."""
    node_ids = np.arange(node_count, dtype=np.int32)
    paths, gains, last_index = (
        node_ids[:, None].copy(),
        np.zeros((node_count, 1)),
        np.zeros(node_count, int),
    )
    is_updated = np.ones(node_count, bool)
    while is_updated.any():
        if last_index.max() + 1 == paths.shape[1]:
            paths, gains = (
                np.pad(matrix, ((0, 0), (0, 4)), constant_values=-1)
                for matrix in (paths, gains)
            )
        current_gain = gains[node_ids, last_index]
        edges = np.flatnonzero(is_updated[source])
        edges = edges[
            current_gain[source[edges]] + edge_gain[edges] - _MIN_GAIN
            >= current_gain[target[edges]]
        ]
        edges = edges[_index_on_path(paths, source[edges], target[edges]) < 0]
        score = current_gain[source[edges]] + edge_gain[edges] - _MIN_GAIN
        best_score = current_gain.copy()
        np.maximum.at(best_score, target[edges], score)
        edges = edges[score == best_score[target[edges]]]

        # Break ties by the lexicographically greatest path, which may be the node's current path.
        src, dst = source[edges], target[edges]
        candidate_paths = paths[src]
        tied_nodes = np.unique(dst[best_score[dst] == current_gain[dst]])
        candidate_paths[np.arange(len(edges)), last_index[src] + 1] = dst
        end_nodes = np.r_[dst, tied_nodes]
        order = np.lexsort(
            [*np.r_[candidate_paths, paths[tied_nodes]].T[::-1], end_nodes]
        )
        selected = order[
            (np.diff(end_nodes[order], append=node_count) > 0) & (order < len(edges))
        ]

        src, dst = src[selected], dst[selected]
        paths[dst], gains[dst], last_index[dst] = (
            candidate_paths[selected],
            gains[src],
            last_index[src] + 1,
        )
        gains[dst, last_index[dst]] = current_gain[src] + edge_gain[edges[selected]]
        is_updated = np.bincount(dst, minlength=node_count) > 0
    return paths, gains, last_index


def _index_on_path(
    paths: np.ndarray, source: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Return the index of each edge's target on its source's path, or -1 if absent."""
    indices = np.full(len(source), -1)
    for index, nodes in enumerate(paths.T):
        indices[nodes[source] == target] = index
    return indices


def _find_cycles_by_joins(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    node_keys = [*group_cols, "node"]
    start_nodes = edges.select(node_keys).distinct()
    paths, updated_count = checkpoint_with_count(
        start_nodes.selectExpr(
            "*", "array(node) AS path", "array(0D) AS gains", "true AS is_new"
        )
    )
    # A graph in which no path improved has converged and is excluded from later iterations.
    graph_id, converged = _graph_id(group_cols), []
    while updated_count:
        joined = join_materialized_summary(
            edges, paths.filter("is_new"), updated_count, node_keys, spread_by="target"
        )
        extended_paths = joined.filter("NOT array_contains(path, target)").selectExpr(
            *group_cols,
            "target AS node",
            "array_append(path, target) AS path",
            "array_append(gains, element_at(gains, -1) + step_gain) AS gains",
            "true AS is_new",
        )
        candidates = paths.withColumn("is_new", F.lit(False)).unionByName(
            extended_paths
        )
        score = F.element_at("gains", -1) - F.when(
            F.col("is_new"), _MIN_GAIN
        ).otherwise(0)
        best = keep_last(
            candidates.withColumn("merit", score),
            node_keys,
            ["merit", "path"],
            ["path", "gains", "is_new"],
        )
        progress = F.struct(
            F.count_if("is_new"), F.collect_set(F.when(F.col("is_new"), graph_id))
        )
        paths, (updated_count, active_graph_ids) = checkpoint_with_metric(
            best, progress
        )
        is_active = F.array_contains(int_array(active_graph_ids), graph_id)
        converged.append(paths.filter(~is_active))
        paths = paths.filter(is_active)
        if len(converged) > _LEVELS_PER_UNION:
            converged = [checkpoint(reduce(DataFrame.unionByName, converged))]

    edge_paths = join_summary(
        edges,
        reduce(DataFrame.unionByName, converged, paths),
        node_keys,
        spread_by="target",
    )
    edge_paths = edge_paths.withColumn(
        "start", F.expr("int(array_position(path, target))")
    )
    return edge_paths.filter("start > 0").selectExpr(
        *group_cols,
        "slice(path, start, size(path)) AS loop",
        "element_at(gains, -1) + step_gain - element_at(gains, start) AS gain",
    )


def _graph_id(group_cols: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(0), *group_cols)


def _canonicalize_cycle(cycle: Column) -> Column:
    """Rotate the cycle to start at its smallest node, so that equivalent cycles compare equal."""
    start_position = F.array_position(cycle, F.array_min(cycle)).cast("int")
    return F.slice(F.concat(cycle, cycle), start_position, F.size(cycle))
