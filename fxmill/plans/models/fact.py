"""The rate fact table: each quote with its previous bid, percent change and seven-row moving average.

Series are keyed by currency code alone. The quote currency is ignored, so USD-BRL and USD-EUR share a series;
``find_key_collisions`` reports where that matters, and ``pair_fact`` computes a separate series per pair.
"""

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fxmill.functions.nulls import all_not_null
from fxmill.functions.quote_fields import quote_id
from fxmill.operators.latest import keep_last
from fxmill.operators.windows import with_series_metrics
from fxmill.plans.models.staging import publish_model, stage
from fxmill.sources.published import PublishedTable
from fxmill.sources.quotes import (
    LOAD_ORDER,
    PAIR_KEY,
    PAIR_QUOTE_KEY,
    get_latest_quotes,
)
from fxmill.sources.tables import read_table
from fxmill.workspace import materialize, new_folder

FRAME_ROWS = 7
FACT_VIEW = "rate_fact"
FACT_KEY = ("currency_code", "quoted_at")
PRICES = ("bid", "ask", "high", "low")
METRICS = ("prev_bid", "bid_pct_change", "bid_ma7")
FACT_COLUMNS = (
    "quote_id",
    "currency_code",
    "bid",
    *METRICS,
    "ask",
    "high",
    "low",
    "quoted_at",
)
METRIC_COLUMNS = ("quote_id", *FACT_KEY, "bid", *METRICS)

_logger = logging.getLogger(__name__)


def rate_fact(staged: DataFrame, *, strict: bool = False) -> DataFrame:
    """Build one fact row per row of ``staged``, which must include the lineage columns.

    Quotes with a null timestamp sort last in their series, and load order breaks ties. A previous bid of zero
    yields a null percent change, or fails the job if ``strict`` is set.
    """
    quotes = staged.select(
        *FACT_KEY,
        *PRICES,
        *LOAD_ORDER,
        F.isnull("quoted_at").alias("undated"),
        F.monotonically_increasing_id().alias("copy"),
    )
    return _with_metrics(quotes, ("undated", "quoted_at", *LOAD_ORDER, "copy"), strict)


def deduplicate_quotes(staged: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the prices from each quote's latest delivery, skipping rows with a null key."""
    return keep_last(
        staged.filter(all_not_null(*FACT_KEY)),
        FACT_KEY,
        LOAD_ORDER,
        [*PRICES, *extra_cols],
    )


def deduplicated_fact(staged: DataFrame, *, strict: bool = False) -> DataFrame:
    """Build one fact row per quote, so that overlapping loads and reruns never create duplicates."""
    return _with_metrics(deduplicate_quotes(staged), ("quoted_at",), strict)


def pair_fact(raw: DataFrame) -> DataFrame:
    """Build the deduplicated fact table with one series per pair, so that quote currencies are never mixed."""
    quotes = get_latest_quotes(raw, PAIR_QUOTE_KEY, *PRICES)
    quotes_with_metrics = with_series_metrics(
        quotes, PAIR_KEY, ["quoted_at"], "bid", FRAME_ROWS
    )
    return quotes_with_metrics.select(*PAIR_QUOTE_KEY, "bid", *METRICS, *PRICES[1:])


def write_deduplicated_fact(raw: DataFrame, table: PublishedTable) -> int:
    """Overwrite ``table`` with deduplicated fact rows and return the number of raw rows skipped for a null key."""
    observation = Observation()
    skipped_count = F.count_if(~all_not_null(*FACT_KEY)).alias("skipped")
    table.replace(
        deduplicated_fact(stage(raw, lineage=True).observe(observation, skipped_count))
    )
    return observation.get["skipped"]


def fact_sort_order() -> list[Column]:
    """Return the sort order: currency ascending, then newest quote first. Nulls sort as the highest values."""
    return [F.asc_nulls_last("currency_code"), F.desc_nulls_first("quoted_at")]


def sort_newest_first(fact: DataFrame) -> DataFrame:
    return fact.orderBy(*fact_sort_order())


def _with_metrics(
    quotes: DataFrame, order_cols: tuple[str, ...], strict: bool
) -> DataFrame:
    quotes_with_metrics = with_series_metrics(
        quotes, ["currency_code"], order_cols, "bid", FRAME_ROWS, strict=strict
    )
    return quotes_with_metrics.select(quote_id("currency_code"), *FACT_COLUMNS[1:])


def build_rate_fact(
    spark: SparkSession,
    data_dir: str,
    view: str = FACT_VIEW,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the fact table with one row per staging row and publish it as ``view``."""
    return publish_model(
        rate_fact(stage(read_table(spark, data_dir, "raw_quotes"), lineage=True)),
        view,
        output_dir,
    )


def build_deduplicated_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fact table with one row per quote."""
    table = PublishedTable(spark, output_dir or new_folder(spark, "fact"))
    skipped_count = write_deduplicated_fact(
        read_table(spark, data_dir, "raw_quotes"), table
    )
    if skipped_count:
        _logger.warning(
            "Skipped %d raw rows that lack a code or a timestamp.", skipped_count
        )
    return table.read()


def rate_fact_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated fact table sorted by currency, newest quote first."""
    staged = stage(read_table(spark, data_dir, "raw_quotes"), lineage=True)
    # Materialize first: a global sort samples its input, which would otherwise compute the windows twice.
    return sort_newest_first(materialize(deduplicated_fact(staged)))


def build_pair_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a fact table whose key and series include the quote currency."""
    table = PublishedTable(spark, output_dir or new_folder(spark, "pair-fact"))
    return table.replace(pair_fact(read_table(spark, data_dir, "raw_quotes")))
