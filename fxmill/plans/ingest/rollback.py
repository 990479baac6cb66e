"""Roll back warehouse loads, leaving the models as if those loads had never been ingested."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxmill.functions.nulls import all_not_null
from fxmill.plans.ingest.daily import bootstrap_daily_job
from fxmill.plans.ingest.load import reconcile_row_counts
from fxmill.plans.models.fact import FACT_KEY, METRIC_COLUMNS, PRICES
from fxmill.plans.models.staging import stage
from fxmill.plans.models.warehouse import Warehouse
from fxmill.sources.landing import decode_file_name
from fxmill.sources.published import PublishedTable
from fxmill.sources.raw_table import load_key
from fxmill.sources.tables import SCHEMAS, read_table
from fxmill.workspace import discarding_intermediates, materialize, new_folder

_CHANGES_SCHEMA = "currency_code STRING, quoted_at TIMESTAMP_NTZ, action STRING, old_bid DOUBLE, bid DOUBLE, bid_ma7 DOUBLE"
_MIXED_CURRENCIES_REASON = "mixed_currencies"


class LoadRollback:
    """Reconciles the warehouse under ``output_dir`` with its loader's ledger and rolls back incomplete loads.

    The ledger is written last and its version is the idempotency key for the other steps, so rerunning an interrupted
    rollback completes it and produces the same tables.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, namespace: str | None = None
    ):
        self.warehouse = Warehouse(spark, namespace, output_dir)
        self.ledger, self.changes = (
            PublishedTable(
                spark, f"{output_dir}/{name}", schema, self.warehouse.name_of(name)
            )
            for name, schema in (
                ("load_ledger", SCHEMAS["load_ledger"]),
                ("rollback_changes", _CHANGES_SCHEMA),
            )
        )

    @discarding_intermediates()
    def adopt(self, raw_quotes: DataFrame, ledger: DataFrame) -> None:
        """Initialise the tables with their pre-rollback state. Does nothing if already initialised."""
        if not self.ledger.version():
            self.warehouse.raw.adopt(raw_quotes)
            self.warehouse.store_models()
            self.ledger.replace(ledger)

    @discarding_intermediates()
    def run(self) -> DataFrame:
        """Roll back unrecorded and partial loads, and return the changes to the fact table."""
        commit_label = f"rollback {self.ledger.version()}"
        ledger = self.ledger.read()
        incomplete_loads = materialize(
            find_incomplete_loads(ledger, self.warehouse.raw.rows())
        )
        self.warehouse.raw.withdraw(incomplete_loads, commit_label)
        self.warehouse.set_up()
        pending = self.warehouse.prepare()
        empty_changes = self.changes.read(version=0)
        changes = self.changes.replace(
            (
                pending.merge.changes.select(empty_changes.columns)
                if pending
                else empty_changes
            ),
            commit_label,
        )
        self.warehouse.publish(pending)
        entries = ledger.withColumn("inserted_at", F.col("loaded_at")).select(
            *ledger.columns, load_key()
        )
        self.ledger.replace(
            entries.join(
                incomplete_loads.select(load_key()), "load_key", "left_anti"
            ).drop("load_key")
        )
        return changes


def find_incomplete_loads(ledger: DataFrame, raw_quotes: DataFrame) -> DataFrame:
    """Return loads with ``reason`` ``unrecorded`` (not in the ledger) or ``short`` (missing recorded rows)."""
    reason = F.when(F.isnull("ledger_rows"), "unrecorded").when(
        F.expr("distinct_positions < ledger_rows"), "short"
    )
    reconciled = reconcile_row_counts(ledger, raw_quotes).withColumns(
        {"inserted_at": F.col("loaded_at"), "reason": reason}
    )
    return reconciled.filter("reason IS NOT NULL").select(
        "inserted_at", "source_file", "reason"
    )


def find_mixed_currency_loads(deliveries: DataFrame) -> DataFrame:
    """Return loads with more than one currency code. Each file is expected to contain a single pair."""
    code_counts = deliveries.groupBy("inserted_at", "source_file").agg(
        F.count_distinct("currency_code").alias("codes")
    )
    return code_counts.filter("codes > 1").select(
        "inserted_at", "source_file", F.lit(_MIXED_CURRENCIES_REASON).alias("reason")
    )


def compute_rollback_impact(staged: DataFrame) -> DataFrame:
    """Compute how rolling back each load individually would affect the fact table, from staging rows with lineage.

    Alongside ``row_count``, ``current_quotes`` counts the quotes whose latest version came from the load. Of those,
    ``lost_quotes`` appear in no other load, and ``repriced_quotes`` would revert to different prices.
    """
    load_keys = ["inserted_at", "source_file"]
    latest_prices = F.max(F.struct("source_pos", F.struct(*PRICES).alias("prices")))[
        "prices"
    ].alias("prices")
    deliveries = materialize(
        staged.groupBy(*FACT_KEY, *load_keys).agg(
            F.count("*").alias("row_count"), latest_prices
        )
    )
    # Spark applies the top-2 limit before the shuffle, so a quote that appears in every load does not cause skew.
    latest_first = Window.partitionBy(*FACT_KEY).orderBy(*map(F.desc, load_keys))
    ranked = deliveries.filter(all_not_null(*FACT_KEY)).withColumn(
        "place", F.row_number().over(latest_first)
    )
    current = (
        ranked.filter("place <= 2")
        .withColumn("fallback", F.lead("prices").over(latest_first))
        .filter("place = 1")
    )
    combined = deliveries.select(*load_keys, "row_count").unionByName(
        current.drop("row_count"), allowMissingColumns=True
    )
    return combined.groupBy(*load_keys).agg(
        F.sum("row_count").alias("row_count"),
        F.count("prices").alias("current_quotes"),
        (F.count("prices") - F.count("fallback")).alias("lost_quotes"),
        F.count_if(F.col("fallback") != F.col("prices")).alias("repriced_quotes"),
    )


def preview_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many fact table quotes would be deleted or repriced by rolling back each load."""
    return compute_rollback_impact(
        stage(read_table(spark, data_dir, "raw_quotes"), lineage=True)
    )


def reinstate_unrecorded_loads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Roll back all incomplete loads, restore those that only lack a ledger entry, and return the fact table."""
    warehouse = Warehouse(
        spark, namespace, output_dir or new_folder(spark, "reinstated")
    )
    with discarding_intermediates():
        warehouse.raw.adopt(read_table(spark, data_dir, "raw_quotes"))
        warehouse.raw.withdraw(
            find_incomplete_loads(
                read_table(spark, data_dir, "load_ledger"), warehouse.raw.rows()
            ),
            "broken",
        )
        warehouse.store_models()
        warehouse.raw.reinstate(
            warehouse.raw.quarantine().filter("reason = 'unrecorded'"), "unrecorded"
        )
        warehouse.store_models()
    return warehouse.model("fact").select(*METRIC_COLUMNS)


def roll_back_broken_loads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Roll back partial and unrecorded loads, and return the resulting fact table deletes and updates."""
    rollback = LoadRollback(
        spark, output_dir or new_folder(spark, "rollback"), namespace
    )
    rollback.adopt(
        read_table(spark, data_dir, "raw_quotes"),
        read_table(spark, data_dir, "load_ledger"),
    )
    return rollback.run().filter("action IN ('delete', 'update')")


def repair_daily_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
    loads: DataFrame | None = None,
) -> DataFrame:
    """Run the daily job, roll back ``loads`` (default: mixed-currency loads), and return the repaired fact table.

    If a repair has already started, the daily job is skipped, since rerunning it would reload the rolled-back files.
    """
    history = read_table(spark, data_dir, "raw_quotes")
    job = bootstrap_daily_job(
        history, output_dir or new_folder(spark, "repaired"), namespace
    )
    if job.raw.has_withdrawals():
        job.warehouse.set_up()
    else:
        job.run(read_table(spark, data_dir, "api_responses"))
    job.withdraw(
        find_mixed_currency_loads(job.warehouse.model("deliveries"))
        if loads is None
        else loads
    )

    was_landed = (
        F.col("inserted_at")
        >= job.raw.ledger()
        .filter("file_id IS NOT NULL")
        .agg(F.min("loaded_at"))
        .scalar()
    )
    file_name = F.when(was_landed, decode_file_name(F.col("source_file"))).otherwise(
        F.col("source_file")
    )
    fact = job.warehouse.model("traced_fact")
    return fact.select(
        *FACT_KEY, file_name.alias("source_file"), "source_pos", "bid", "bid_ma7"
    )
