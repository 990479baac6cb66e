import math
from collections import defaultdict
from datetime import datetime
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from fxmill.operators import least_squares
from fxmill.operators.routes import find_profitable_cycles
from fxmill.plans.network.currencies import (
    find_arbitrage_cycles,
    arbitrage_loops,
    consistent_currency_values,
    fit_currency_values,
    conversion_routes,
    find_home_currency_routes,
)
from tests.support import assert_same_rows, query_definition_rows, make_input_df


def ticks_of(spark, quotes: list[tuple[str, float, float]], days: int = 1):
    times = [datetime(2024, 1, 1 + day) for day in range(days)]
    rows = [(pair, time, time, bid, ask) for time in times for pair, bid, ask in quotes]
    return make_input_df(
        spark, "quote_ticks", [(tick_id, *row) for tick_id, row in enumerate(rows)]
    )


def split_pair(pair: str) -> tuple[str, str] | None:
    codes = tuple(pair.split("-"))
    return codes if len(codes) == 2 and codes[0] != codes[1] else None


def hops_to_brl(edges) -> dict[str, int]:
    hops = {"BRL": 0}
    while frontier := {
        src: hops[dst] + 1
        for edge in edges
        for src, dst in (edge, edge[::-1])
        if dst in hops and src not in hops
    }:
        hops |= frontier
    return hops


def least_squares_values(closes: dict[tuple[str, str], float]) -> list[tuple]:
    currencies = sorted(hops_to_brl(closes).keys() - {"BRL"})
    edges = [edge for edge in closes if set(edge) & set(currencies)]
    if not edges:
        return []
    design_matrix = np.array(
        [
            [(code == base) - (code == quote) for code in currencies]
            for base, quote in edges
        ]
    )
    solution = np.linalg.lstsq(design_matrix, np.log([closes[edge] for edge in edges]))[
        0
    ]
    return [
        (code, sum(code in edge for edge in edges), math.exp(value))
        for code, value in zip(currencies, solution)
    ]


def test_conversion_routes_follow_shortest_path(spark, data_dir):
    closes = sorted(query_definition_rows(data_dir, "daily_closes", "day, pair, close"))
    bids = {edge: close for _, pair, close in closes if (edge := split_pair(pair))}
    rates = {(quote, base): 1 / bid for (base, quote), bid in bids.items()} | bids
    hops = hops_to_brl(bids)
    routes = {"BRL": (0, None, 1.0)}
    for currency in sorted(hops.keys() - {"BRL"}, key=hops.get):
        next_hop = min(
            target
            for source, target in rates
            if source == currency and hops[target] < hops[currency]
        )
        routes[currency] = (
            hops[currency],
            next_hop,
            rates[currency, next_hop] * routes[next_hop][2],
        )
    expected = [
        (currency, *routes.get(currency, [None] * 3))
        for currency in {source for source, _ in rates}
    ]
    assert_same_rows(conversion_routes(spark, data_dir), expected)


def test_routes_have_no_hop_limit(spark):
    path = ["BRL", *(f"C{i:02d}" for i in range(40))]
    routes_df = find_home_currency_routes(
        ticks_of(spark, [(f"{src}-{dst}", 2.0, 2.0) for dst, src in pairwise(path)])
    )
    assert_same_rows(
        routes_df.drop("next_currency"),
        [(code, hops, 2.0**hops) for hops, code in enumerate(path)],
    )


def test_currency_values_match_least_squares_fit(spark, data_dir):
    closes_by_day = defaultdict(dict)
    for day, pair, close in query_definition_rows(
        data_dir, "daily_closes", "day, pair, close"
    ):
        if edge := split_pair(pair):
            closes_by_day[day][edge] = close
    expected = [
        (day, *value)
        for day, closes in closes_by_day.items()
        for value in least_squares_values(closes)
    ]
    assert_same_rows(consistent_currency_values(spark, data_dir), expected)


def test_days_exceeding_task_limit_match_least_squares_fit(spark):
    rng = Random(4)
    currencies = ["BRL", *(f"C{i}" for i in range(30))]
    edges = [tuple(rng.sample(currencies, 2)) for _ in range(60)] + [
        ("C0", "BRL"),
        ("XAU", "XAG"),
    ]
    closes = {edge: rng.uniform(0.5, 2) for edge in edges}
    ticks_df = ticks_of(
        spark,
        [("-".join(edge), close, close) for edge, close in closes.items()],
        days=2,
    )
    ticks_df = ticks_df.filter("day(quoted_at) = 1 OR pair = 'C0-BRL'")
    expected = [*least_squares_values(closes), ("C0", 1, closes["C0", "BRL"])]
    assert_same_rows(
        fit_currency_values(ticks_df, max_links_per_task=3).drop("day", "guarantee"),
        expected,
    )


def test_reported_cycles_are_profitable_and_removing_them_eliminates_arbitrage(
    spark, data_dir
):
    closing_quotes = {}
    ticks = query_definition_rows(
        data_dir, "distinct_ticks", "quoted_at, tick_id, pair, bid, ask"
    )
    for quoted_at, _, pair, bid, ask in sorted(ticks):
        if split_pair(pair) and ask is not None and bid <= ask < math.inf:
            closing_quotes[quoted_at.date(), split_pair(pair)] = bid, ask
    rates = defaultdict(dict)
    for (day, codes), (bid, ask) in closing_quotes.items():
        for edge, rate in ((codes, bid), (codes[::-1], 1 / ask)):
            rates[day][edge] = max(rate, rates[day].get(edge, 0))

    reported_edges = defaultdict(set)
    for cycle in arbitrage_loops(spark, data_dir).collect():
        edges = list(pairwise(cycle.route.split(" > ")))
        assert edges[0][0] == edges[-1][1] == min(edges)[0]
        assert len({source for source, _ in edges}) == len(edges) == cycle.conversions
        assert cycle.gain_pct > 0
        assert 1 + cycle.gain_pct / 100 == pytest.approx(
            math.prod(rates[cycle.day][edge] for edge in edges)
        )
        reported_edges[cycle.day].update(edges)

    for day, edges in rates.items():
        node_index = {code: i for i, code in enumerate({source for source, _ in edges})}
        log_gains = np.full((len(node_index), len(node_index)), -np.inf)
        for source, target in edges.keys() - reported_edges[day]:
            log_gains[node_index[source], node_index[target]] = math.log(
                edges[source, target]
            )
        for via in range(len(node_index)):
            log_gains = np.maximum(log_gains, log_gains[:, [via]] + log_gains[[via], :])
        assert log_gains.diagonal().max() < 1e-7, day


@pytest.mark.parametrize(("closing_bid", "gains"), [(1.02, [2.0]), (1.0, [])])
def test_long_cycle_is_reported_only_if_profitable_after_spreads(
    spark, closing_bid, gains
):
    cycle = [f"C{i:02d}" for i in range(12)]
    quotes = [(f"{base}-{quote}", 1.0, 1.01) for base, quote in pairwise(cycle)] + [
        ("C11-C00", closing_bid, 1.03)
    ]
    expected = [(" > ".join([*cycle, "C00"]), 12, gain) for gain in gains]
    assert_same_rows(
        find_arbitrage_cycles(ticks_of(spark, quotes)).drop("day", "guarantee"),
        expected,
    )


@pytest.mark.parametrize("max_links_per_task", [1, 10])
def test_fit_node_values_raises_on_non_convergence(
    spark, monkeypatch, max_links_per_task
):
    monkeypatch.setattr(least_squares, "_PASSES_PER_NODE", 0)
    cycle_edges = [
        (1, "USD", "BRL", 5.0),
        (1, "EUR", "BRL", 6.0),
        (1, "EUR", "USD", 1.0),
    ]
    edges_df = spark.createDataFrame(
        cycle_edges, "day INT, source STRING, target STRING, rate DOUBLE"
    )
    with pytest.raises(Exception, match="did not converge"):
        least_squares.fit_node_values(
            edges_df, "day", "BRL", max_links_per_task
        ).collect()


def test_spark_job_count_does_not_grow_with_cycle_length(spark):
    cycle = [f"C{i:02d}" for i in range(25)]
    rows = [(*edge, 1.01) for edge in pairwise([*cycle, cycle[0]])]
    edges_df = spark.createDataFrame(rows, "source STRING, target STRING, rate DOUBLE")
    spark.sparkContext.setJobGroup("ring", "")
    try:
        assert_same_rows(find_profitable_cycles(edges_df), [(cycle, 1.01**25)])
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("ring")) < 10


def test_graphs_exceeding_task_limit_yield_same_cycles(spark):
    rng = Random(7)
    edges = {
        (day, *rng.sample("ABCDEFÉ", 2))
        for day in range(30)
        for _ in range(8 + day % 2 * 20)
    }
    # Use few distinct rates so that many paths tie on gain.
    rows = [(*edge, rng.choice([0.25, 0.5, 1.0, 2.0])) for edge in sorted(edges)]
    edges_df = spark.createDataFrame(
        rows, "day INT, source STRING, target STRING, rate DOUBLE"
    )
    expected = find_profitable_cycles(edges_df, ["day"]).collect()
    assert len(expected) > 30
    assert sorted(
        find_profitable_cycles(edges_df, ["day"], max_steps_per_task=7).collect()
    ) == sorted(expected)
