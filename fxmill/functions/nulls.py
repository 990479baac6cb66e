"""Null-check predicates."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))
