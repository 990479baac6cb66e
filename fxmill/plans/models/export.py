"""Export the quote history as globally sorted files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmill.operators.numbering import with_global_row_number
from fxmill.plans.models.fact import FACT_KEY, fact_sort_order
from fxmill.sources.quotes import LOAD_ORDER, with_fields
from fxmill.sources.tables import read_table
from fxmill.workspace import new_folder


def with_history_line_numbers(raw: DataFrame) -> DataFrame:
    """Assign each raw row a ``line`` number in the fact table's sort order, with a quote's latest delivery first."""
    quotes = with_fields(raw, "code", "quoted_at", "bid", "ask").withColumnRenamed(
        "code", "currency_code"
    )
    sort_order = [*fact_sort_order(), *[F.desc(column) for column in LOAD_ORDER]]
    return with_global_row_number(quotes.drop("raw_data"), sort_order, "line").select(
        "line", *FACT_KEY, "bid", "ask"
    )


def export_sorted_quotes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the numbered history to a new folder. Reading the files in name order yields rows in ``line`` order."""
    output_dir = output_dir or new_folder(spark, "export")
    history = with_history_line_numbers(read_table(spark, data_dir, "raw_quotes"))
    history.write.parquet(output_dir)
    return spark.read.schema(history.schema).parquet(output_dir)
