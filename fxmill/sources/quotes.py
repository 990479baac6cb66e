"""Parse the raw table into typed fields, deduplicated quotes and daily rates per pair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxmill.functions.nulls import all_not_null
from fxmill.functions.quote_fields import FIELDS, build_parse_sql
from fxmill.functions.times import truncate_to_day
from fxmill.operators.latest import keep_last

LOAD_ORDER = ("inserted_at", "source_file", "source_pos")
PAIR_KEY = ("code", "codein")
# The fact table's key omits the quote currency; pair-level jobs include it.
CURRENCY_QUOTE_KEY = ("code", "quoted_at")
PAIR_QUOTE_KEY = (*PAIR_KEY, "quoted_at")


def with_fields(raw: DataFrame, *fields: str) -> DataFrame:
    """Add typed columns parsed from ``raw_data``; invalid values become null."""
    return _parse_fields(raw, fields).select(*raw.columns, *fields)


def with_validated_fields(raw: DataFrame, *fields: str) -> DataFrame:
    """Like ``with_fields``, but also add ``junk_fields``: a comma-separated list of keys with invalid values."""
    invalid_key_exprs = [
        f"CASE WHEN {name} IS NULL AND {FIELDS[name].is_given_sql} THEN '{FIELDS[name].key}' END"
        for name in fields
    ]
    return _parse_fields(raw, fields).selectExpr(
        *raw.columns,
        *fields,
        f"concat_ws(',', {', '.join(invalid_key_exprs)}) AS junk_fields",
    )


def _parse_fields(raw: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    generator, aliases = build_parse_sql(fields)
    value_exprs = ", ".join(f"{FIELDS[name].value_sql} AS {name}" for name in fields)
    # The second generator prevents downstream filters from re-evaluating the casts.
    return raw.selectExpr("*", f"{generator} AS ({aliases})").selectExpr(
        "*", f"inline(array(struct({value_exprs})))"
    )


def select_keyed_rows(raw: DataFrame, key: tuple[str, ...], *fields: str) -> DataFrame:
    """Select the key, fields and load order columns, dropping rows with a null in any ``key`` column."""
    return (
        with_fields(raw, *key, *fields)
        .filter(all_not_null(*key))
        .select(*key, *fields, *LOAD_ORDER)
    )


def get_latest_quotes(raw: DataFrame, key: tuple[str, ...], *fields: str) -> DataFrame:
    """Deduplicate quotes by ``key``, taking all values, including nulls, from the most recently loaded record."""
    return keep_last(select_keyed_rows(raw, key, *fields), key, LOAD_ORDER, fields)


def get_priced_quotes(raw: DataFrame, *extra_fields: str) -> DataFrame:
    """Return each pair's quotes whose most recently loaded record has a positive bid."""
    return get_latest_quotes(raw, PAIR_QUOTE_KEY, "bid", *extra_fields).filter(
        "bid > 0"
    )


def get_daily_rates(quotes: DataFrame) -> DataFrame:
    """Return ``code, codein, day, rate``, where ``rate`` is the bid of the pair's last quote of the day."""
    by_pair_and_day = quotes.groupBy(
        *PAIR_KEY, truncate_to_day("quoted_at").alias("day")
    )
    return by_pair_and_day.agg(F.max_by("bid", "quoted_at").alias("rate"))
