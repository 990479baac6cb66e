"""The daily job: extract, load, transform, test."""

import logging
import time
from collections.abc import Callable
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fxmill.functions.times import truncate_to_day
from fxmill.plans.ingest.extract import land, land_passing
from fxmill.plans.ingest.load import load_folder
from fxmill.plans.ingest.responses import filter_passing_attempts
from fxmill.plans.models.fact import METRIC_COLUMNS
from fxmill.plans.models.merge import MODELS
from fxmill.plans.models.warehouse import Warehouse
from fxmill.plans.quality.suite import check_models
from fxmill.plans.quality.tallies import IncrementalDataTests
from fxmill.sources.landing import require_folder
from fxmill.sources.published import PublishedTable
from fxmill.sources.tables import read_table
from fxmill.sources.versioned import VersionedTable
from fxmill.workspace import discarding_intermediates, materialize, new_folder

_RUN_SUMMARY_SCHEMA = "run_day DATE, currency_code STRING, quotes BIGINT, quoted_at TIMESTAMP_NTZ, bid DOUBLE, bid_ma7 DOUBLE"

_logger = logging.getLogger(__name__)


class RunResult(NamedTuple):
    """Outcome of a run. If publishing was blocked (``held``), ``failed_tests`` counts only tests with new failures."""

    failed_tests: int
    held: bool = False

    @property
    def passed(self) -> bool:
        return self.failed_tests == 0


class DailyRun:
    """Daily job that maintains a warehouse under ``output_dir`` and publishes it in ``namespace``.

    Each run stages only its own load, and rewrites and tests only the affected partitions. Every step is
    idempotent. A step that raises is retried once after ``retry_delay_seconds``; a second error aborts the run.
    Failing data tests mark the run as failed but do not roll it back. With ``deduplicate`` disabled, the fact
    table keeps one row per raw row and is tested in full.

    A ``guarded`` job uses write-audit-publish: it tests each run before publishing and blocks any that would add
    failures to the fact table, listing them in the ``audit`` table. Blocked loads and all later ones stay pending
    in the raw table until the faulty ones are withdrawn or all are released. Data already in the raw table before
    the first run is published without an audit.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        output_dir: str,
        *,
        namespace: str | None = None,
        deduplicate: bool = True,
        guarded: bool = False,
        retry_delay_seconds: float = 0,
    ):
        if guarded and not deduplicate:
            raise ValueError(
                "Only the deduplicated fact can be guarded; every redelivery fails the other's tests."
            )
        self._spark = spark
        self._guarded = guarded
        self._landing_dir = require_folder(landing_dir)
        self._retry_delay_seconds = retry_delay_seconds
        self.warehouse = Warehouse(spark, namespace, output_dir, deduplicate)
        self.raw = self.warehouse.raw
        self.tests = IncrementalDataTests(
            spark, f"{output_dir}/test_tallies", self.warehouse.models
        )
        self.test_report, self.audit, self.runs = (
            PublishedTable(
                spark, f"{output_dir}/{name}", name=self.warehouse.name_of(name)
            )
            for name in ("test_report", "audit", "runs")
        )

    def run(self, responses: DataFrame, *, are_passing: bool = False) -> RunResult:
        """Run the job on a response log. Set ``are_passing`` if failed attempts are already filtered out."""
        if self._guarded and not self.warehouse.stores_models():
            self._step("transform", self.warehouse.store_models)
        self._step(
            "extract",
            lambda: (land_passing if are_passing else land)(
                responses, self._landing_dir
            ),
        )
        self._step(
            "load", lambda: load_folder(self._spark, self._landing_dir, self.raw)
        )
        return self._transform_and_test()

    def withdraw(self, loads: DataFrame, label: str | None = None) -> RunResult:
        """Quarantine ``loads`` (see ``RawTable.withdraw``), roll back their changes to the models, and run the tests.

        The next run reloads any withdrawn file that is still in the landing directory, so fix the file first.
        """
        self._step("withdraw", lambda: self.raw.withdraw(loads, label))
        return self._transform_and_test()

    def reinstate(self, loads: DataFrame, label: str | None = None) -> RunResult:
        """Restore withdrawn ``loads`` (see ``RawTable.reinstate``), merge them into the models, and run the tests."""
        self._step("reinstate", lambda: self.raw.reinstate(loads, label))
        return self._transform_and_test()

    def release(self) -> RunResult:
        """Publish all pending loads in the raw table, even if they add failures, and run the tests."""
        self._step("transform", self.warehouse.store_models)
        return self._conclude()

    def _transform_and_test(self) -> RunResult:
        if not (self._guarded and self.warehouse.stores_models()):
            return self.release()
        if regression_count := self._step("audit", self._publish_unless_worse):
            self._record("audit", "held")
            _logger.warning(
                "The run was held back for new failures in %d tests; see its audit.",
                regression_count,
            )
            return RunResult(regression_count, held=True)
        return self._conclude()

    def _publish_unless_worse(self) -> int:
        """Publish pending loads unless they add fact table test failures. Return the number of regressed tests."""
        prepared_run = self.warehouse.prepare()
        regression_count = 0
        if prepared_run:
            self.warehouse.models.create_namespace()
            audit = self.audit.replace(self.tests.audit(prepared_run.merge))
            regression_count = audit.filter(
                "model = 'fact' AND new_failures > 0"
            ).count()
        self.warehouse.publish(None if regression_count else prepared_run)
        return regression_count

    def _conclude(self) -> RunResult:
        result = self._step("test", self._test)
        self._record("test", "passed" if result.passed else "failed")
        if not result.passed:
            _logger.warning(
                "The daily run failed %d data tests; see its test report.",
                result.failed_tests,
            )
        return result

    def _test(self) -> RunResult:
        is_incremental = self.warehouse.deduplicates
        observation = Observation()
        report = (
            self.tests.report()
            if is_incremental
            else check_models(*map(self.warehouse.model, MODELS))
        )
        self.test_report.replace(
            report.observe(
                observation, F.count_if(~F.col("passed")).alias("failed_tests")
            )
        )
        return RunResult(**observation.get)

    def _step[Result](self, name: str, action: Callable[[], Result]) -> Result:
        run_attempt = discarding_intermediates()(action)
        try:
            return run_attempt()
        except Exception:
            _logger.exception("Step %s broke; trying once more.", name)
        time.sleep(self._retry_delay_seconds)
        try:
            return run_attempt()
        except Exception:
            self._record(name, "broken")
            raise

    def _record(self, last_step: str, status: str) -> None:
        ended_at = datetime.now(UTC).replace(tzinfo=None)
        query = (
            "SELECT cast(? AS TIMESTAMP_NTZ) AS ended_at, ? AS last_step, ? AS status"
        )
        self.warehouse.models.create_namespace()
        self.runs.append(self._spark.sql(query, [str(ended_at), last_step, status]))


def daily_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Run the daily job on the logged responses, on top of the raw history, and return the fact table."""
    job = bootstrap_daily_job(
        read_table(spark, data_dir, "raw_quotes"),
        output_dir or new_folder(spark, "daily"),
        namespace,
    )
    job.run(read_table(spark, data_dir, "api_responses"))
    return job.warehouse.model("fact").select(*METRIC_COLUMNS)


def serve_warehouse_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Run the daily job for each day of the response log and summarize the published fact table after each run.

    Days already processed are skipped, so a rerun resumes where the previous one stopped.
    """
    output_dir = output_dir or new_folder(spark, "served")
    job = bootstrap_daily_job(
        read_table(spark, data_dir, "raw_quotes"), output_dir, namespace
    )
    run_summaries = VersionedTable(
        spark, f"{output_dir}/standings", _RUN_SUMMARY_SCHEMA
    )
    responses = read_table(spark, data_dir, "api_responses")
    run_day = truncate_to_day("requested_at")
    with discarding_intermediates():
        # An attempt can span midnight, so validate attempts before splitting the log by day.
        passing_responses = materialize(filter_passing_attempts(responses))
        for (day,) in sorted(responses.select(run_day).distinct().dropna().collect()):
            if not run_summaries.has(str(day)):
                job.run(passing_responses.filter(run_day == day), are_passing=True)
                summary = summarize_latest_quotes(job.warehouse.model("fact"))
                run_summaries.append(
                    summary.select(F.lit(day).alias("run_day"), "*"), str(day)
                )
    return run_summaries.read()


def summarize_latest_quotes(fact: DataFrame) -> DataFrame:
    """Return each currency's quote count and the timestamp, bid and moving average of its latest quote."""
    # quoted_at is unique per currency. Aggregating scalar columns instead of a struct avoids sorting the fact table.
    latest_values = (
        F.max_by(name, "quoted_at").alias(name)
        for name in ("quoted_at", "bid", "bid_ma7")
    )
    return fact.groupBy("currency_code").agg(
        F.count("*").alias("quotes"), *latest_values
    )


def bootstrap_daily_job(
    history: DataFrame, output_dir: str, namespace: str | None
) -> DailyRun:
    """Create a daily job with its raw table seeded from ``history``."""
    job = DailyRun(
        history.sparkSession, f"{output_dir}/landing", output_dir, namespace=namespace
    )
    job.raw.adopt(history)
    return job
