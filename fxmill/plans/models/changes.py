"""Detect which rows of the deduplicated fact table change when deliveries are added or withdrawn.

The unit of work is one month of one currency. Quotes are keyed by a timestamp with one-second precision, so each
unit has fewer than 2.7 million rows regardless of the currency's volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxmill.functions.prices import step_change
from fxmill.functions.quote_fields import quote_id
from fxmill.plans.models.fact import (
    FACT_COLUMNS,
    FACT_KEY,
    FRAME_ROWS,
    PRICES,
    deduplicate_quotes,
)
from fxmill.plans.models.partitions import PARTITION, with_partition_columns
from fxmill.sources.quotes import LOAD_ORDER

CURRENCY_MONTH = ["currency_code", "month"]
# Each row also stores the bids in its window frame, newest first, so that a merge can detect whether it changed.
STORED_COLUMNS = (*FACT_COLUMNS, "frame_bids", *PARTITION)

_LOOKBACK_ROWS = FRAME_ROWS - 1


def first_rows(deliveries: DataFrame) -> DataFrame:
    """Build the stored fact rows for an initial load of ``deliveries``."""
    return _with_window_metrics(
        deduplicate_quotes(deliveries), ["currency_code"]
    ).select(*STORED_COLUMNS)


def find_affected_months(stored: DataFrame, touched_rows: DataFrame) -> DataFrame:
    """Return the currency months of ``touched_rows``, plus those containing the six rows before or after them.

    ``stored`` holds each currency month's row count in ``quotes``. Months needed only for lookback, whose rows
    cannot change, are flagged ``is_context``.
    """
    touched_months = touched_rows.select(
        *CURRENCY_MONTH, F.lit(True).alias("is_touched")
    )
    months = stored.unionByName(touched_months, allowMissingColumns=True).groupBy(
        *CURRENCY_MONTH
    )
    months = months.agg(
        F.sum("quotes").alias("quotes"), (F.count("is_touched") > 0).alias("is_touched")
    )
    currency_window = Window.partitionBy("currency_code").orderBy("month")
    is_touched = F.col("is_touched")
    months = months.withColumn(
        "passed",
        F.sum(F.when(is_touched, 0).otherwise(F.col("quotes"))).over(currency_window),
    )
    row_offset = F.col("passed")
    touched_offset = F.when(is_touched, F.col("passed"))
    rows_since_touched = (
        row_offset - F.col("quotes") - F.max(touched_offset).over(currency_window)
    )
    rows_until_touched = (
        F.min(touched_offset).over(
            currency_window.rowsBetween(0, Window.unboundedFollowing)
        )
        - row_offset
    )
    is_context = ~F.coalesce(
        is_touched | (rows_since_touched < _LOOKBACK_ROWS), F.lit(False)
    )
    months = months.withColumns(
        {"is_context": is_context, "precedes": rows_until_touched < _LOOKBACK_ROWS}
    )
    return months.filter("NOT is_context OR precedes").select(
        *CURRENCY_MONTH, "is_touched", "is_context"
    )


def changed_rows(
    stored: DataFrame, deliveries: DataFrame, only_latest: bool = False
) -> DataFrame:
    """Diff the ``stored`` rows against the rows recomputed from all ``deliveries`` of the touched months.

    ``stored`` covers the months from ``find_affected_months``. Both inputs must include their month's flags and
    ``fact_part``. Each changed row is returned with its ``fact_part``, ``old_bid`` and an ``action``: ``insert``,
    ``delete``, ``update`` if the bids in its window frame differ, or ``reprice`` if only its other prices do.
    A redelivery with identical prices is a no-op.

    With ``only_latest``, ``deliveries`` holds only rows loaded at or after some cutoff, and a quote with no
    delivery keeps its stored prices.
    """
    prices = F.struct(*PRICES)
    metadata_cols = ("is_touched", "is_context", "fact_part")
    combined = stored.select(
        *FACT_KEY,
        *metadata_cols,
        F.struct(prices.alias("prices"), "frame_bids").alias("old"),
    ).unionByName(
        deliveries.select(
            *FACT_KEY,
            *metadata_cols,
            F.struct(*LOAD_ORDER, prices.alias("prices")).alias("delivery"),
        ),
        allowMissingColumns=True,
    )
    quotes = combined.groupBy(*FACT_KEY).agg(
        *[F.max(name).alias(name) for name in (*metadata_cols, "old", "delivery")]
    )
    use_delivery_sql = "delivery IS NOT NULL" if only_latest else "is_touched"
    quotes = quotes.withColumn(
        "new", F.expr(f"if({use_delivery_sql}, delivery.prices, old.prices)")
    )
    action = (
        F.when(F.col("is_context"), None)
        .when(F.col("is_gone"), "delete")
        .when(F.isnull("old"), "insert")
        .when(F.col("frame_bids") != F.col("old.frame_bids"), "update")
        .when(F.col("new") != F.col("old.prices"), "reprice")
    )
    # Put deleted quotes in a separate window partition to exclude them from the remaining quotes' frames.
    recomputed = _with_window_metrics(
        quotes.selectExpr("*", "new.*", "new IS NULL AS is_gone"),
        ["currency_code", "is_gone"],
    )
    changes = recomputed.withColumns(
        {"old_bid": F.col("old.prices.bid"), "action": action}
    ).filter("action IS NOT NULL")
    return changes.select(*STORED_COLUMNS, "fact_part", "old_bid", "action")


def diff_fact_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the quotes that differ between two sets of stored rows.

    ``old_bid`` and ``action`` are as in ``changed_rows``. A deleted quote is returned with its last stored values.
    """
    # The ID and metrics are derived from these columns, so compute them after the shuffle, for changed rows only.
    old_rows, new_rows = (
        df.select(*FACT_KEY, F.struct(*PRICES, "frame_bids").alias(side))
        for df, side in ((before, "old"), (after, "new"))
    )
    action = (
        F.when(F.isnull("new"), "delete")
        .when(F.isnull("old"), "insert")
        .when(F.col("new.frame_bids") != F.col("old.frame_bids"), "update")
        .otherwise("reprice")
    )
    changes = (
        old_rows.join(new_rows, list(FACT_KEY), "full")
        .filter("NOT old <=> new")
        .withColumn("row", F.coalesce("new", "old"))
    )
    changes = changes.select(
        *FACT_KEY, "row.*", F.col("old.bid").alias("old_bid"), action.alias("action")
    )
    return _with_derived_columns(changes).select(*FACT_COLUMNS, "old_bid", "action")


def _with_window_metrics(quotes: DataFrame, series_keys: list[str]) -> DataFrame:
    """Add window metrics per month, recomputing the frames of each month's first rows from all month-boundary rows."""
    month_window, boundary_window = (
        f"OVER (PARTITION BY {', '.join(series_keys)}, {month_col} ORDER BY quoted_at)"
        for month_col in ("month", "inner_month")
    )
    monthly_frames = with_partition_columns(quotes).selectExpr(
        "*",
        f"row_number() {month_window} <= {_LOOKBACK_ROWS} AS opens",
        f"if(row_number() {month_window} > {_LOOKBACK_ROWS}, lead(month, {_LOOKBACK_ROWS}) {month_window}, NULL) AS inner_month",
        f"{_frame_bids_sql(month_window)} AS frame_bids",
    )
    return _with_derived_columns(
        monthly_frames.withColumn(
            "frame_bids",
            F.expr(f"if(opens, {_frame_bids_sql(boundary_window)}, frame_bids)"),
        )
    )


def _with_derived_columns(quotes: DataFrame) -> DataFrame:
    """Add the fact columns derived from a quote's key, bid and ``frame_bids``."""
    bid_exprs = [f"get(frame_bids, {offset})" for offset in reversed(range(FRAME_ROWS))]
    sum_sql, count_sql = (
        " + ".join(map(template.format, bid_exprs))
        for template in ("coalesce({}, 0)", "int({} IS NOT NULL)")
    )
    prev_bid = F.get("frame_bids", 1)
    return quotes.withColumns(
        {
            "quote_id": quote_id("currency_code"),
            "prev_bid": prev_bid,
            "bid_pct_change": step_change(F.col("bid"), prev_bid),
            "bid_ma7": F.expr(f"try_divide({sum_sql}, {count_sql})"),
        }
    )


def _frame_bids_sql(window: str) -> str:
    lags_sql = ", ".join(
        f"lag(bid, {offset}) {window}" for offset in range(1, FRAME_ROWS)
    )
    return (
        f"slice(array(bid, {lags_sql}), 1, least(row_number() {window}, {FRAME_ROWS}))"
    )
