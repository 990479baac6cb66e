"""Validate approximate and model-fitting jobs against exact results and held-out data."""

import math
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from fxmill.operators.linear_model import LinearModel
from fxmill.operators.neighbours import find_nearest_neighbours
from fxmill.operators.vectors import compute_top_eigenvectors
from fxmill.plans.history.profile import approx_distinct_quotes
from fxmill.plans.learning import bad_ticks, forecast
from fxmill.plans.learning.profiles import (
    cluster_pairs,
    cluster_profiles,
    market_factors,
    build_return_profiles,
    similar_pairs,
)
from fxmill.plans.learning.volatility import fit_volatility_models
from fxmill.plans.market.quantiles import (
    approx_change_quantiles,
    approx_spread_quantiles,
)
from fxmill.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    query_definition_rows,
    make_input_df,
    query,
    read_table_rows,
)

CUTOFF = date(2024, 5, 1)


@pytest.fixture(params=["large", "sample", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def returns_by_pair(data_dir: str, min_returns: int) -> dict[str, dict[date, float]]:
    returns = defaultdict(dict)
    for pair, day, log_return in sorted(
        query_definition_rows(data_dir, "daily_returns")
    ):
        returns[pair][day] = log_return
    return {
        pair: series
        for pair, series in returns.items()
        if len(series) >= min_returns and any(series.values())
    }


def profiles_of(data_dir: str) -> tuple[list[str], list[date], np.ndarray]:
    returns = returns_by_pair(data_dir, 30)
    days = sorted({day for series in returns.values() for day in series})
    entries = [series.get(day, 0) for series in returns.values() for day in days]
    matrix = np.reshape(entries, (len(returns), len(days)))
    return list(returns), days, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def assert_quantiles(row, values: list[float], percentiles: tuple[int, ...]) -> None:
    sorted_values = np.sort(values)
    estimates = [row[f"p{percentile:02d}"] for percentile in percentiles]
    assert estimates == sorted(estimates)
    for percentile, estimate in zip(percentiles, estimates):
        ranks = np.flatnonzero(sorted_values == estimate) + 1
        assert (
            np.abs(ranks - percentile / 100 * len(values)).min()
            <= 0.005 * len(values) + 1
        )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    quotes_by_period = defaultdict(list, all=[])
    for inserted_at, quote_id, code in query_definition_rows(
        data_dir, "typed_quotes", "inserted_at, quote_id, code"
    ):
        for period in (f"{inserted_at:%Y-%m}", "all"):
            quotes_by_period[period].append((quote_id, code))
    actual = approx_distinct_quotes(spark, data_dir).collect()
    assert sorted(row.period for row in actual) == sorted(quotes_by_period)
    for row in actual:
        rows = quotes_by_period[row.period]
        assert row.raw_rows == len(rows)
        assert row.distinct_quotes == pytest.approx(
            len({quote_id for quote_id, _ in rows} - {None}), rel=0.03, abs=2
        )
        assert row.distinct_currencies == pytest.approx(
            len({code for _, code in rows} - {None}), rel=0.03, abs=2
        )


def test_approx_change_quantiles_are_within_tolerance(spark, data_dir):
    changes = defaultdict(list)
    fact_rows = query_definition_rows(
        data_dir, "deduplicated_fact", "currency_code, prev_bid, bid_pct_change"
    )
    for code, prev_bid, change in fact_rows:
        if prev_bid is not None and change is not None:
            changes[code].append(change)
    actual = approx_change_quantiles(spark, data_dir).collect()
    assert {row.currency_code: row.changes for row in actual} == {
        code: len(values) for code, values in changes.items()
    }
    for row in actual:
        assert_quantiles(row, changes[row.currency_code], (1, 5, 50, 95, 99))


def test_approx_spread_quantiles_are_within_tolerance(spark, data_dir):
    spreads = defaultdict(list)
    for pair, quoted_at, bid, ask in query_definition_rows(
        data_dir, "distinct_ticks", "pair, quoted_at, bid, ask"
    ):
        if ask is not None and bid <= ask < math.inf:
            spreads[pair, quoted_at.date().replace(day=1)].append(
                (ask - bid) / bid * 10000
            )
    actual_df = approx_spread_quantiles(spark, data_dir)
    expected = [(*key, len(values), max(values)) for key, values in spreads.items()]
    assert_same_rows(actual_df.drop("p50", "p90", "p99"), expected)
    for row in actual_df.collect():
        assert_quantiles(row, spreads[row.pair, row.month], (50, 90, 99))


def assert_near_best(
    actual: list, names: list[str], matrix: np.ndarray, tolerance: float
) -> None:
    similarity_matrix = matrix @ matrix.T
    np.fill_diagonal(similarity_matrix, -np.inf)
    k = min(5, len(names) - 1)
    index_by_name = {name: i for i, name in enumerate(names)}
    neighbours_by_name = defaultdict(list)
    for name, rank, neighbour, similarity in sorted(actual):
        assert similarity == pytest.approx(
            similarity_matrix[index_by_name[name], index_by_name[neighbour]]
        )
        neighbours_by_name[name].append((rank, neighbour, similarity))
    for name in names:
        ranks, neighbours, similarities = zip(*neighbours_by_name[name])
        assert ranks == tuple(range(1, k + 1)) and len(set(neighbours)) == k
        assert list(similarities) == sorted(similarities, reverse=True)
    if names:
        assert (
            np.mean([row.similarity for row in actual])
            >= np.sort(similarity_matrix)[:, -k:].mean() - tolerance
        )


def test_similar_pairs_match_exact_top_five(spark, data_dir):
    pairs, _, matrix = profiles_of(data_dir)
    assert_near_best(similar_pairs(spark, data_dir).collect(), pairs, matrix, 1e-9)


def test_approx_neighbour_search_is_within_tolerance_with_many_duplicates(spark):
    rng = np.random.default_rng(0)
    matrix = rng.standard_normal((12, 20))[
        rng.integers(0, 12, 1500)
    ] + rng.standard_normal((1500, 20))
    matrix[1000:] = matrix[0]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    names = [f"n{i}" for i in range(len(matrix))]
    vectors_df = spark.createDataFrame(
        zip(names, matrix.tolist()), "name STRING, vector ARRAY<DOUBLE>"
    )
    assert_near_best(
        find_nearest_neighbours(vectors_df, "name", 5, 0.01, cell_rows=60).collect(),
        names,
        matrix,
        0.02,
    )


def test_approx_neighbour_search_reaches_90_percent_recall_on_random_vectors(spark):
    matrix = np.random.default_rng(1).standard_normal((1200, 400))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    vectors_df = spark.createDataFrame(
        zip(map(str, range(1200)), matrix.tolist()), "name STRING, vector ARRAY<DOUBLE>"
    )
    exact_neighbours = np.argsort(-matrix @ matrix.T, axis=1)[:, 1:6]
    actual = find_nearest_neighbours(
        vectors_df, "name", 5, 0.01, cell_rows=150
    ).collect()
    assert (
        np.mean(
            [int(row.neighbour) in exact_neighbours[int(row.name)] for row in actual]
        )
        >= 0.9
    )


def test_clusters_explain_at_least_half_the_variance_of_top_components(spark, data_dir):
    pairs, _, matrix = profiles_of(data_dir)
    actual = {row.pair: row for row in cluster_pairs(spark, data_dir).collect()}
    assert {pair: row.return_count for pair, row in actual.items()} == {
        pair: len(series) for pair, series in returns_by_pair(data_dir, 30).items()
    }
    if pairs:
        clusters = np.array([actual[pair].cluster for pair in pairs])
        assert set(clusters) == set(range(min(6, len(pairs))))
        distances = np.linalg.norm(
            matrix - [matrix[clusters == cluster].mean(axis=0) for cluster in clusters],
            axis=1,
        )
        assert [actual[pair].distance for pair in pairs] == pytest.approx(distances)
        eigenvalues = np.linalg.svd(matrix - matrix.mean(axis=0), compute_uv=False) ** 2
        assert eigenvalues.sum() - (distances**2).sum() >= eigenvalues[:5].sum() / 2


def test_identical_profiles_leave_no_empty_clusters(spark):
    timestamps = [datetime(2024, 1, 1) + timedelta(days=day) for day in range(35)]
    rows = [
        (f"C{i}-BRL", ts, ts, 1.0 + ts.day, None) for i in range(9) for ts in timestamps
    ]
    ticks = make_input_df(
        spark, "quote_ticks", [(tick_id, *row) for tick_id, row in enumerate(rows)]
    )
    assert {
        row.cluster for row in cluster_profiles(build_return_profiles(ticks)).collect()
    } == set(range(6))


def test_market_factors_are_top_singular_vectors(spark, data_dir):
    pairs, days, matrix = profiles_of(data_dir)
    actual = sorted(market_factors(spark, data_dir).collect())
    assert [(row.factor, row.day) for row in actual] == [
        (factor, day) for factor in (1, 2, 3) for day in days
    ]
    if pairs:
        factors = np.array([row.weight for row in actual]).reshape(3, -1)
        expected_shares = np.linalg.svd(matrix, compute_uv=False)[:3] ** 2 / len(pairs)
        assert factors @ factors.T == pytest.approx(np.eye(3))
        assert ((matrix @ factors.T) ** 2).mean(axis=0) == pytest.approx(
            expected_shares
        )
        assert [row.explained_share for row in actual[:: len(days)]] == pytest.approx(
            expected_shares
        )


def test_top_eigenvectors_match_svd_above_max_dense_width(spark):
    matrix = np.random.default_rng(0).standard_normal((200, 60)) * 0.8 ** np.arange(60)
    vectors_df = spark.createDataFrame(
        [(vector,) for vector in matrix.tolist()], "vector ARRAY<DOUBLE>"
    )
    eigenvectors, eigenvalues = compute_top_eigenvectors(
        vectors_df, 60, 3, max_dense_width=10
    )
    _, singular_values, expected = np.linalg.svd(matrix)
    assert eigenvalues == pytest.approx(singular_values[:3] ** 2)
    assert np.abs(eigenvectors @ expected[:3].T) == pytest.approx(np.eye(3), abs=1e-6)


def test_volatility_model_likelihood_matches_or_beats_grid_search(spark, data_dir):
    def evaluate_garch(returns: np.ndarray, omega, alpha, beta):
        variance, log_likelihood = np.mean(returns**2), 0
        for value in returns:
            log_likelihood = (
                log_likelihood
                - (np.log(2 * np.pi * variance) + value**2 / variance) / 2
            )
            variance = omega + alpha * value**2 + beta * variance
        return log_likelihood, np.sqrt(variance)

    alphas, betas = np.array([(a, b) for a in range(20) for b in range(20 - a)]).T / 20
    series = returns_by_pair(data_dir, 60)
    actual = fit_volatility_models(spark, data_dir).collect()
    assert {row.pair: row.return_count for row in actual} == {
        pair: len(days) for pair, days in series.items()
    }
    for row in actual:
        returns = np.array(list(series[row.pair].values()))
        assert (
            row.omega > 0
            and row.alpha >= 0
            and row.beta >= 0
            and row.alpha + row.beta < 1
        )
        recomputed = evaluate_garch(returns, row.omega, row.alpha, row.beta)
        assert (row.log_likelihood, row.next_volatility) == pytest.approx(recomputed)
        grid_log_likelihoods, _ = evaluate_garch(
            returns, np.mean(returns**2) * (1 - alphas - betas), alphas, betas
        )
        assert row.log_likelihood >= grid_log_likelihoods.max() - 1e-6


def test_forecasts_beat_previous_close_baseline_on_holdout(spark, data_dir):
    close_columns = "pair, day, lag(close) OVER (PARTITION BY pair ORDER BY day), close"
    expected = [
        row
        for row in query_definition_rows(data_dir, "daily_closes", close_columns)
        if row[1] >= CUTOFF and row[2]
    ]
    forecasts = forecast.forecast_next_close(spark, data_dir)
    assert_same_rows(forecasts.drop("forecast"), expected)
    rows = forecasts.collect()
    assert all(0 < row.forecast < math.inf for row in rows)
    if len(rows) >= 1000:
        error = sum(abs(math.log(row.forecast / row.close_bid)) for row in rows)
        assert error < sum(
            abs(math.log(row.prev_close / row.close_bid)) for row in rows
        )


def test_forecasts_are_deterministic_and_free_of_lookahead(spark, sample_dir, tmp_path):
    day = date(2024, 5, 15)
    expected_df = forecast.forecast_next_close(spark, sample_dir, str(tmp_path)).filter(
        F.col("day") == day
    )
    model = LinearModel.load(spark, str(tmp_path))

    factor = F.when(F.to_date("quoted_at") >= day, 3).otherwise(1)
    ticks = read_table(spark, sample_dir, "quote_ticks").repartition(7)
    perturbed_ticks = ticks.withColumns(
        {"bid": F.col("bid") * factor, "ask": F.col("ask") / factor}
    )
    features = forecast.build_forecast_features(perturbed_ticks).cache()
    assert forecast.train(features.filter(F.col("day") < CUTOFF)) == model
    actual_df = forecast.forecast(features.filter(F.col("day") == day), model)
    assert (
        sorted(actual_df.drop("close_bid").collect())
        == sorted(expected_df.drop("close_bid").collect())
        != []
    )


def test_bad_tick_classifier_meets_auc_threshold_on_holdout(spark, data_dir):
    ticks = query_definition_rows(
        data_dir, "distinct_ticks", "tick_id, pair, quoted_at"
    )
    scored_df = bad_ticks.classify_bad_ticks(spark, data_dir)
    assert_same_rows(
        scored_df.drop("score"), [row[:2] for row in ticks if row[2].date() >= CUTOFF]
    )
    scores = {row.tick_id: row.score for row in scored_df.collect()}
    assert all(0 <= score <= 1 for score in scores.values())

    reviews = sorted(
        read_table_rows(data_dir, "tick_reviews"),
        key=lambda row: (row["reviewed_at"], row["review_id"]),
    )
    labels = {
        row["tick_id"]: row["is_bad"] for row in reviews if row["is_bad"] is not None
    }
    bad_scores = np.array(
        [score for tick_id, score in scores.items() if labels.get(tick_id) is True]
    )
    good_scores = np.array(
        [score for tick_id, score in scores.items() if labels.get(tick_id) is False]
    )
    if min(len(bad_scores), len(good_scores)) >= 15:
        assert (np.sign(bad_scores[:, None] - good_scores).mean() + 1) / 2 >= 0.9


def test_bad_tick_classifier_does_not_train_on_holdout_labels(
    spark, sample_dir, tmp_path
):
    bad_ticks.classify_bad_ticks(spark, sample_dir, str(tmp_path))
    train_ticks_sql = f"SELECT tick_id FROM quote_ticks WHERE quoted_at < '{CUTOFF}'"
    train_reviews = query(
        sample_dir, f"FROM tick_reviews WHERE tick_id IN ({train_ticks_sql})"
    ).fetchall()
    features = bad_ticks.build_tick_features(
        read_table(spark, sample_dir, "quote_ticks")
    )
    assert bad_ticks.train(
        features, make_input_df(spark, "tick_reviews", train_reviews)
    ) == LinearModel.load(spark, str(tmp_path))
