"""The staging model: raw JSON quotes parsed into typed columns, one row per raw row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmill.functions.quote_fields import STAGED_FIELDS, quote_id
from fxmill.sources.published import PublishedTable
from fxmill.sources.quotes import LOAD_ORDER, with_validated_fields
from fxmill.sources.tables import read_table

STAGING_VIEW = "staging_quotes"
STAGING_COLUMNS = ("quote_id", "currency_code", *STAGED_FIELDS[1:])


def stage(raw: DataFrame, *, lineage: bool = False, strict: bool = False) -> DataFrame:
    """Parse raw rows into typed columns and add a surrogate key. No rows are dropped, merged or shuffled.

    ``lineage`` keeps the load order columns, which the fact tables need. Malformed values become null, or fail
    the job if ``strict`` is set.
    """
    typed = with_validated_fields(raw, *STAGED_FIELDS)
    if strict:
        # Assert in a filter, because an assertion in an unused column would be optimised away.
        error_message = F.format_string(
            "Cannot type %s in %s", "junk_fields", "raw_data"
        )
        typed = typed.filter(
            F.assert_true(F.col("junk_fields") == "", error_message).isNull()
        )
    return as_staging(typed, lineage=lineage)


def as_staging(typed: DataFrame, *, lineage: bool = False) -> DataFrame:
    """Select the staging columns from raw rows that have already been parsed."""
    renamed = typed.withColumnRenamed("code", "currency_code")
    return renamed.select(
        quote_id("currency_code"),
        *STAGING_COLUMNS[1:],
        *(LOAD_ORDER if lineage else ())
    )


def publish_model(df: DataFrame, view: str, output_dir: str | None) -> DataFrame:
    """Register a model as a temporary view, or persist it and register it in the catalog if ``output_dir`` is set."""
    spark = df.sparkSession
    if output_dir:
        spark.catalog.dropTempView(view)
        PublishedTable(spark, output_dir, name=view).replace(df)
    else:
        df.createOrReplaceTempView(view)
    return spark.table(view)


def stage_quotes(
    spark: SparkSession,
    data_dir: str,
    view: str = STAGING_VIEW,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the staging model as ``view`` for downstream jobs."""
    return publish_model(
        stage(read_table(spark, data_dir, "raw_quotes")), view, output_dir
    )
