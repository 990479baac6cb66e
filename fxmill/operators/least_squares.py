"""Least-squares estimation of node values from the rates on a graph's edges.

Minimising the squared errors of ``ln(rate) = ln(value of source) - ln(value of target)``, with one
root fixed at 1, is a sparse linear system in the graph Laplacian. It is solved by the conjugate
gradient method, initialised from a spanning tree, which is already exact for acyclic graphs.
A graph that fits in one task is solved in memory; larger graphs use distributed joins.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxmill.operators.lookup import join_summary
from fxmill.operators.routes import find_shortest_routes
from fxmill.workspace import (
    checkpoint_with_count,
    checkpoint_with_metric,
    discard,
    materialize,
    materialize_with_metric,
)

MAX_LINKS_PER_TASK = 2_000_000
_TOLERANCE = 1e-13
# Exact arithmetic converges in at most one iteration per node. Far beyond that, only rounding error remains.
_PASSES_PER_NODE = 10
_ROUNDING_ERROR = 1e-9


def fit_node_values(
    links: DataFrame,
    group_col: str,
    root: str,
    max_links_per_task: int = MAX_LINKS_PER_TASK,
) -> DataFrame:
    """Return ``node, links, value`` for each group's nodes connected to ``root``, excluding ``root`` itself.

    ``links`` has the columns ``source, target, rate`` plus ``group_col``, and is scanned several times. The job
    fails if the solver does not converge.
    """
    link_counts = links.groupBy(group_col).count()
    large_groups, large_count = checkpoint_with_count(
        link_counts.filter(F.col("count") > max_links_per_task).select(group_col)
    )
    schema = links.selectExpr(
        group_col, "source AS node", "0L AS links", "rate AS value"
    ).schema

    def solve_small_groups(df: DataFrame) -> DataFrame:
        return df.groupBy(group_col).applyInArrow(
            lambda table: _solve_in_memory(table, group_col, root), schema
        )

    if not large_count:
        return solve_small_groups(links)
    large_results = _solve_by_joins(
        links.join(large_groups, group_col, "left_semi"), group_col, root
    )
    return solve_small_groups(
        links.join(large_groups, group_col, "left_anti")
    ).unionByName(large_results)


def _solve_in_memory(links: pa.Table, group_col: str, root: str) -> pa.Table:
    # Dictionary-encode the nodes and expand each link into a directed edge in each direction.
    endpoints = (
        pa.chunked_array(links["source"].chunks + links["target"].chunks)
        .combine_chunks()
        .dictionary_encode()
    )
    node_names = endpoints.dictionary
    source = endpoints.indices.to_numpy()
    target = np.roll(source, len(links))
    log_rate = np.log(links["rate"].to_numpy())
    log_rate = np.r_[log_rate, -log_rate]

    is_root = pc.equal(node_names, root).to_numpy(zero_copy_only=False)
    solution = np.where(is_root, 0.0, np.nan)
    while (
        is_frontier := np.isnan(solution[source]) & ~np.isnan(solution[target])
    ).any():
        solution[source[is_frontier]] = (
            solution[target[is_frontier]] + log_rate[is_frontier]
        )
    is_free = ~np.isnan(solution) & ~is_root
    solution = np.nan_to_num(solution)

    def sum_by_free_node(edge_values: np.ndarray) -> np.ndarray:
        return np.bincount(source, edge_values, len(node_names)) * is_free

    degree = np.bincount(source)
    residual = sum_by_free_node(log_rate - solution[source] + solution[target])
    direction = residual / degree
    error = residual @ direction
    for _ in range(_PASSES_PER_NODE * len(node_names)):
        if error <= _TOLERANCE**2:
            break
        product = sum_by_free_node(direction[source] - direction[target])
        step_size = error / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        previous_error = error
        error = residual @ (residual / degree)
        direction = residual / degree + error / previous_error * direction
    _require_converged(error)

    free_nodes = np.flatnonzero(is_free)
    return pa.table(
        {
            group_col: pa.repeat(links[group_col][0], len(free_nodes)),
            "node": node_names.take(free_nodes),
            "links": degree[free_nodes],
            "value": np.exp(solution[free_nodes]),
        }
    )


def _solve_by_joins(links: DataFrame, group_col: str, root: str) -> DataFrame:
    """Run the conjugate gradient method on DataFrames, treating all groups as one block-diagonal system."""
    reverse_edges = links.selectExpr(
        group_col, "target AS source", "source AS target", "1 / rate AS rate"
    )
    edges = materialize(links.select(reverse_edges.columns).unionByName(reverse_edges))
    node_keys = [group_col, "node"]

    def sum_over_neighbours(nodes: DataFrame, term: str) -> DataFrame:
        neighbours = join_summary(
            edges.withColumnRenamed("target", "node"),
            nodes,
            node_keys,
            spread_by="source",
        )
        return neighbours.groupBy(group_col, F.col("source").alias("node")).agg(
            F.sum(F.expr(term)).alias("neighbour_sum"), F.count("*").alias("neighbours")
        )

    initial = find_shortest_routes(edges, root, [group_col]).selectExpr(
        *node_keys, "ln(value) AS solution"
    )
    state = initial.filter(F.col("node") != root).join(
        sum_over_neighbours(initial, "solution + ln(rate)"), node_keys
    )
    state = state.selectExpr(
        *node_keys,
        "neighbours AS links",
        "solution",
        "neighbour_sum - neighbours * solution AS residual",
        "0D AS direction",
    )
    error_metric = F.expr("coalesce(sum(residual * residual / links), 0)")
    state, error = checkpoint_with_metric(state, error_metric)
    beta, previous_state = 0.0, None
    for _ in range(_PASSES_PER_NODE * state.count()):
        if error <= _TOLERANCE**2:
            break
        state = state.withColumn(
            "direction", F.expr("residual / links") + F.col("direction") * beta
        )
        state = state.join(
            sum_over_neighbours(state, "direction").drop("neighbours"),
            node_keys,
            "left",
        )
        state = state.withColumn(
            "product", F.expr("links * direction - coalesce(neighbour_sum, 0)")
        )
        state, curvature = checkpoint_with_metric(
            state.drop("neighbour_sum"), F.expr("sum(direction * product)")
        )

        step_size = error / curvature
        previous_error = error
        state = state.withColumn(
            "solution", F.col("solution") + F.col("direction") * step_size
        )
        state = state.withColumn(
            "residual", F.col("residual") - F.col("product") * step_size
        )
        # A checkpoint would keep Spark's size estimate, which the self-join squares on every iteration.
        state, error = materialize_with_metric(state.drop("product"), error_metric)
        if previous_state is not None:
            discard(previous_state)
        beta = error / previous_error
        previous_state = state
    _require_converged(error)
    return state.selectExpr(*node_keys, "links", "exp(solution) AS value")


def _require_converged(error: float) -> None:
    if not error <= _ROUNDING_ERROR**2:
        raise ArithmeticError(
            f"The values did not converge: a residual of {error**0.5:.1e} is left."
        )
