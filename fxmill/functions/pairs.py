"""Currency pairs in ``BASE-QUOTE`` format, priced in units of QUOTE per unit of BASE."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOME_CURRENCY = "BRL"
MAJOR_CURRENCIES = ("USD", "EUR", "BTC")
MAJOR_PAIRS = tuple(f"{code}-{HOME_CURRENCY}" for code in MAJOR_CURRENCIES)
FILE_SUFFIX = ".json"


def is_well_formed(pair_col: str) -> Column:
    """Return true if the pair contains exactly one hyphen; either side may be empty."""
    return F.size(F.split(pair_col, "-")) == 2


def extract_base_currency(pair_col: str) -> Column:
    return F.substring_index(pair_col, "-", 1)


def extract_quote_currency(pair_col: str) -> Column:
    return F.substring_index(pair_col, "-", -1)


def build_pair(base_col: str, quote_col: str) -> Column:
    """Return ``BASE-QUOTE``, or null if either currency is null."""
    return F.concat(base_col, F.lit("-"), quote_col)


def build_file_name(pair_col: str) -> Column:
    return F.concat(pair_col, F.lit(FILE_SUFFIX))


def build_request_path(pair_col: str, lookback: Column) -> Column:
    """Build the API request path for a pair's latest ``lookback`` daily quotes."""
    return F.concat(
        F.lit("/json/daily/"), pair_col, F.lit("/"), lookback.cast("string")
    )
