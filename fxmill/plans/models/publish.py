"""Write-audit-publish: quarantine invalid rows and run data tests before publishing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmill.functions.pairs import MAJOR_CURRENCIES
from fxmill.functions.quote_fields import STAGED_FIELDS
from fxmill.operators.rules import Rule, require_passed, run_rules
from fxmill.plans.models.fact import PRICES, deduplicated_fact
from fxmill.plans.models.staging import as_staging
from fxmill.plans.quality.suite import FACT_RULES
from fxmill.sources.published import PublishedTable
from fxmill.sources.quotes import LOAD_ORDER, with_validated_fields, with_fields
from fxmill.sources.tables import read_table
from fxmill.workspace import new_folder


def with_rejection_reason(raw: DataFrame) -> DataFrame:
    """Add the fact table's input columns and a rejection ``reason``, which is null for valid rows."""
    reason = (
        F.when(F.isnull("currency_code"), "no_code")
        .when(F.isnull("quoted_at"), "no_timestamp")
        .when(F.isnull("bid"), "no_bid")
        .when(~F.col("currency_code").isin(*MAJOR_CURRENCIES), "unaccepted_currency")
    )
    typed = with_fields(raw, "code", "quoted_at", *PRICES).withColumnRenamed(
        "code", "currency_code"
    )
    return typed.withColumn("reason", reason)


def publish_if_passing(
    fact: DataFrame, table: PublishedTable, rules: tuple[Rule, ...] = FACT_RULES
) -> None:
    """Write the fact table as a draft and publish it only if the written rows pass the data tests.

    If a test fails, ``DataTestError`` is raised and readers continue to see the previous version.
    """
    draft = table.draft(fact)
    require_passed(run_rules({"fact": (draft.rows, rules)}))
    table.publish(draft)


def publish_clean(
    raw: DataFrame, fact: PublishedTable, quarantine: PublishedTable
) -> None:
    """Quarantine invalid rows, then deduplicate and publish the rest as the fact table.

    Validation runs before deduplication so that an invalid redelivery never replaces a valid quote.
    """
    validated = with_rejection_reason(raw)
    quarantine.replace(
        validated.filter("reason IS NOT NULL").select(*LOAD_ORDER, "raw_data", "reason")
    )
    publish_if_passing(deduplicated_fact(validated.filter("reason IS NULL")), fact)


def stage_strictly(
    raw: DataFrame, staging: PublishedTable, quarantine: PublishedTable
) -> None:
    """Quarantine rows with malformed values, deduplicated with a count, and stage the rows that parse cleanly."""
    validated = with_validated_fields(raw, *STAGED_FIELDS)
    rejected = validated.filter("junk_fields != ''").groupBy(
        *LOAD_ORDER, "raw_data", "junk_fields"
    )
    quarantine.replace(rejected.agg(F.count("*").alias("copies")))
    staging.replace(as_staging(validated.filter("junk_fields = ''"), lineage=True))


def publish_clean_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a fact table that passes all its data tests, and write rejected rows to a quarantine table."""
    output_dir = output_dir or new_folder(spark, "clean-fact")
    fact = PublishedTable(spark, f"{output_dir}/fact")
    publish_clean(
        read_table(spark, data_dir, "raw_quotes"),
        fact,
        PublishedTable(spark, f"{output_dir}/quarantine"),
    )
    return fact.read()


def quarantine_untypable_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine raw rows that fail type validation, stage the rest, and return the quarantined rows."""
    output_dir = output_dir or new_folder(spark, "strict-staging")
    quarantine = PublishedTable(spark, f"{output_dir}/quarantine")
    staging = PublishedTable(spark, f"{output_dir}/staging")
    stage_strictly(read_table(spark, data_dir, "raw_quotes"), staging, quarantine)
    return quarantine.read()
