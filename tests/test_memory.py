"""Tests that per-task memory usage stays bounded as the input grows."""

import tracemalloc
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fxmill.operators.neighbours import _top_k_in_tile
from fxmill.operators.vectors import to_list_array
from fxmill.plans.rates import risk
from fxmill.sources import landing
from tests.support import assert_same_rows, make_input_df


def test_landed_files_are_read_in_small_batches(spark, tmp_path):
    files_df = spark.range(100).select(
        F.format_string("%d.json", "id").alias("file_name"), "id"
    )
    contents = F.rpad(F.col("id").cast("string"), 200_000, " ").cast("binary")
    landing.write_files(files_df.withColumn("file_bytes", contents), str(tmp_path))
    assert Path(tmp_path, "7.json").read_bytes() == b"7".ljust(200_000)

    # Each Arrow batch is sent to the JVM whole, so measure batch sizes as the reader yields them.
    with pytest.MonkeyPatch.context() as patch:
        listing_df = landing.list_landed_files(spark, str(tmp_path))
        map_in_arrow = type(files_df).mapInArrow

        def map_to_batch_sizes(df, read_batches, _):
            def measure_batches(batches):
                return (
                    pa.record_batch([[batch.nbytes]], ["bytes"])
                    for batch in read_batches(batches)
                )

            return map_in_arrow(df, measure_batches, "bytes BIGINT")

        patch.setattr(type(files_df), "mapInArrow", map_to_batch_sizes)
        batch_sizes = [
            row.bytes for row in landing.read_documents(listing_df).collect()
        ]
    assert sum(batch_sizes) >= 20_000_000 and max(batch_sizes) < 1_500_000


def test_top_k_in_tile_does_not_materialize_full_similarity_matrix():
    vectors = np.random.default_rng(0).standard_normal((3000, 8))
    tile = pa.table(
        {"name": list(map(str, range(3000))), "vector": to_list_array(vectors)}
    )
    tracemalloc.start()
    try:
        top_k = _top_k_in_tile(tile, tile, 2)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 20_000_000

    dot_products = vectors @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    expected = {
        (str(i), str(j))
        for i, neighbours in enumerate(dot_products.argsort()[:, -2:])
        for j in neighbours
    }
    assert (
        set(zip(top_k["name"].to_pylist(), top_k["neighbour"].to_pylist())) == expected
    )


@pytest.mark.usefixtures("at_scale")
def test_value_at_risk_partition_count_scales_with_input(spark, monkeypatch):
    monkeypatch.setattr(risk, "REPLAYS_PER_TASK", 10, raising=False)
    days = [datetime(2024, 1, day) for day in (1, 2, 3)]
    ticks = [
        (i, "USD-BRL", day, day, bid, bid)
        for i, (day, bid) in enumerate(zip(days, (4.0, 2.0, 4.0)))
    ]
    payments = [
        (account, account, "USD", Decimal(account), days[0], days[0])
        for account in range(40)
    ]
    risk_df = risk.compute_value_at_risk(
        make_input_df(spark, "foreign_payments", payments),
        make_input_df(spark, "quote_ticks", ticks),
    )
    assert risk_df.rdd.getNumPartitions() == 12
    assert_same_rows(
        risk_df, [(account, 4.0 * account, 0, 2.0 * account) for account in range(40)]
    )
