"""Cross-rate analysis on a graph with currencies as nodes and quoted pairs as edges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmill.functions.pairs import (
    HOME_CURRENCY,
    extract_base_currency,
    is_well_formed,
    extract_quote_currency,
)
from fxmill.functions.prices import has_valid_ask
from fxmill.operators.latest import keep_last
from fxmill.operators.least_squares import MAX_LINKS_PER_TASK, fit_node_values
from fxmill.operators.routes import find_profitable_cycles, find_shortest_routes
from fxmill.sources.tables import read_table
from fxmill.sources.ticks import (
    TICK_ORDER,
    get_closing_ticks,
    daily_closes,
    filter_valid_ticks,
)
from fxmill.workspace import materialize

LOOP_GUARANTEE = "every gaining loop of the day shares a conversion with a listed one"


def to_currency_edges(quotes: DataFrame) -> DataFrame:
    """Split ``pair`` into ``source`` and ``target`` currencies, dropping malformed pairs and self-loops."""
    edges = quotes.filter(is_well_formed("pair")).withColumns(
        {
            "source": extract_base_currency("pair"),
            "target": extract_quote_currency("pair"),
        }
    )
    return edges.filter("source != target").drop("pair")


def compute_triangular_gaps(
    ticks: DataFrame, lower: float = 0.99, upper: float = 1.01
) -> DataFrame:
    """Compare each cross pair's close with the rate implied by the same day's closes in the home currency."""
    closes = materialize(daily_closes(ticks.filter(is_well_formed("pair"))))
    closes = closes.withColumns(
        {"base": extract_base_currency("pair"), "quote": extract_quote_currency("pair")}
    )
    home_closes = closes.filter(F.col("quote") == HOME_CURRENCY)
    crosses = closes.filter(
        (F.col("base") != HOME_CURRENCY) & (F.col("quote") != HOME_CURRENCY)
    )
    for side in ("base", "quote"):
        crosses = crosses.join(
            home_closes.selectExpr(f"base AS {side}", "day", f"close AS {side}_close"),
            [side, "day"],
        )
    rates = crosses.selectExpr(
        "pair",
        "day",
        "close AS direct_rate",
        "base_close / quote_close AS implied_rate",
    )
    compared = rates.withColumn("ratio", F.try_divide("direct_rate", "implied_rate"))
    return compared.withColumn("flagged", ~F.col("ratio").between(lower, upper))


def find_home_currency_routes(ticks: DataFrame) -> DataFrame:
    """Find each currency's shortest path to the home currency and its value at the latest bids along that path."""
    quoted_edges = to_currency_edges(
        keep_last(filter_valid_ticks(ticks), ["pair"], TICK_ORDER, ["bid"])
    )
    bidirectional_edges = quoted_edges.selectExpr(
        "stack(2, source, target, bid, true, target, source, 1 / bid, false) AS (source, target, rate, is_quoted)"
    )
    edges = materialize(
        keep_last(bidirectional_edges, ["source", "target"], ["is_quoted"], ["rate"])
    )
    currencies = edges.selectExpr("source AS node").distinct()
    routes = currencies.join(find_shortest_routes(edges, HOME_CURRENCY), "node", "left")
    return routes.selectExpr(
        "node AS currency", "hops", "next_node AS next_currency", "value AS brl_value"
    )


def fit_currency_values(
    ticks: DataFrame, max_links_per_task: int = MAX_LINKS_PER_TASK
) -> DataFrame:
    """Fit each connected currency's daily value in the home currency by least squares on log closing rates."""
    edges = materialize(
        to_currency_edges(daily_closes(ticks)).withColumnRenamed("close", "rate")
    )
    values = fit_node_values(edges, "day", HOME_CURRENCY, max_links_per_task)
    return values.selectExpr("day", "node AS currency", "links", "value AS brl_value")


def find_arbitrage_cycles(ticks: DataFrame) -> DataFrame:
    """Find profitable conversion cycles at each day's closing quotes, selling at the bid and buying at the ask.

    ``route`` lists the currencies, ending where it starts. Every profitable cycle on a given day, of any length,
    shares an edge with a reported cycle, so a day without rows has no arbitrage. Ticks whose ask is
    missing or below their bid are not tradable and are ignored.
    """
    quoted_edges = to_currency_edges(
        get_closing_ticks(ticks.filter(has_valid_ask()), "bid", "ask")
    )
    edges = materialize(
        quoted_edges.selectExpr(
            "day",
            "stack(2, source, target, bid, target, source, 1 / ask) AS (source, target, rate)",
        )
    )
    # Most currencies are quoted in a single pair. Prune these leaf nodes, since a round trip cannot be profitable.
    non_leaf_nodes = (
        edges.groupBy("day", "source").count().filter("count > 1").drop("count")
    )
    edges = edges.join(non_leaf_nodes, ["day", "source"], "left_semi")
    edges = edges.join(
        non_leaf_nodes.withColumnRenamed("source", "target"),
        ["day", "target"],
        "left_semi",
    )
    best_edges = materialize(
        edges.groupBy("day", "source", "target").agg(F.max("rate").alias("rate"))
    )
    return find_profitable_cycles(best_edges, ["day"]).selectExpr(
        "day",
        "array_join(array_append(loop, loop[0]), ' > ') AS route",
        "size(loop) AS conversions",
        "(factor - 1) * 100 AS gain_pct",
        f"'{LOOP_GUARANTEE}' AS guarantee",
    )


def triangular_rate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag mispriced or stale cross pairs."""
    return compute_triangular_gaps(read_table(spark, data_dir, "quote_ticks"))


def conversion_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value every currency in the home currency, including those with no direct quote."""
    return find_home_currency_routes(read_table(spark, data_dir, "quote_ticks"))


def consistent_currency_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive one value per currency and day from all direct and cross rates."""
    return fit_currency_values(read_table(spark, data_dir, "quote_ticks"))


def arbitrage_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conversion cycles that return to their starting currency at a profit."""
    return find_arbitrage_cycles(read_table(spark, data_dir, "quote_ticks"))
