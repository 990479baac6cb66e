"""Command-line interface to list and run jobs, run the daily pipeline and maintain the warehouse."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import time
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fxmill import plans, streaming
from fxmill.functions.pairs import MAJOR_PAIRS
from fxmill.plans.ingest.daily import DailyRun, RunResult
from fxmill.plans.ingest.fetch import DEFAULT_LOOKBACK, fetch_with_retry
from fxmill.plans.ingest.responses import require_run_passed
from fxmill.plans.ingest.rollback import compute_rollback_impact
from fxmill.plans.models.change_feed import ChangeFeed
from fxmill.plans.models.merge import StoredModels
from fxmill.plans.quality.tallies import IncrementalDataTests
from fxmill.session import start_session
from fxmill.sources.service import http_service
from fxmill.sources.tables import read_table
from fxmill.workspace import discarding_intermediates


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the job packages that take ``(spark, data_dir)``, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                is_job = list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]
                if (
                    is_job
                    and function.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    jobs[name] = function
    return jobs


def main(argv: Sequence[str] | None = None) -> int:
    logging.basicConfig(level=logging.WARNING, format="%(levelname)s %(message)s")
    options = _build_parser().parse_args(argv)
    with discarding_intermediates():
        return options.command(options)


def _list(_: argparse.Namespace) -> int:
    for name, job in find_jobs().items():
        print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")
    return 0


def _run(options: argparse.Namespace) -> int:
    job = find_jobs()[options.job]
    if options.output and "output_dir" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{options.job} keeps no tables; use --save to store its result."
        )
    job_kwargs = {"output_dir": options.output} if options.output else {}
    result_df = job(start_session(options.cores), options.data, **job_kwargs)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=False)
    return 0


def _daily(options: argparse.Namespace) -> int:
    spark = start_session(options.cores)
    job = _build_daily_run(spark, options)
    if options.data:
        responses_df = read_table(spark, options.data, "api_responses")
    else:
        run_id = int(time.time())
        pairs_df = spark.createDataFrame(
            [(pair,) for pair in options.pairs], "pair STRING"
        )
        responses_df = fetch_with_retry(
            pairs_df, http_service(options.service_url), run_id, options.lookback
        )
        require_run_passed(responses_df, run_id)
    return _verdict(job, job.run(responses_df))


def _withdraw(options: argparse.Namespace) -> int:
    spark = start_session(options.cores)
    job = _build_daily_run(spark, options)
    return _verdict(job, job.withdraw(_build_loads_df(spark, options)))


def _reinstate(options: argparse.Namespace) -> int:
    spark = start_session(options.cores)
    job = _build_daily_run(spark, options)
    return _verdict(job, job.reinstate(_build_loads_df(spark, options)))


def _release(options: argparse.Namespace) -> int:
    job = _build_daily_run(start_session(options.cores), options)
    return _verdict(job, job.release())


def _impact(options: argparse.Namespace) -> int:
    spark = start_session(options.cores)
    models = StoredModels(spark, options.output, options.namespace)
    models.show()
    impact_df = compute_rollback_impact(spark.sql(models.staging_query("stored.*")))
    impact_df = impact_df.join(
        _build_loads_df(spark, options), ["inserted_at", "source_file"], "left_semi"
    )
    impact_df.show(len(options.load), truncate=False)
    return 0


def _changes(options: argparse.Namespace) -> int:
    spark = start_session(options.cores)
    models = StoredModels(spark, options.output, options.namespace)
    feed_df = ChangeFeed(spark, f"{options.output}/fact_changes", models).catch_up()
    feed_df.filter(feed_df["version"] == models.partitions.version()).groupBy(
        "version", "action"
    ).count().show()
    return 0


def _failures(options: argparse.Namespace) -> int:
    spark = start_session(options.cores)
    monthly_df = IncrementalDataTests(
        spark, f"{options.output}/test_tallies", StoredModels(spark, options.output)
    ).by_month()
    monthly_df.orderBy(monthly_df.columns).show(monthly_df.count(), truncate=False)
    return 0


def _unused(options: argparse.Namespace) -> int:
    for folder in StoredModels(
        start_session(options.cores), options.output
    ).unused_folders(options.keep):
        print(folder)
    return 0


def _build_daily_run(spark: SparkSession, options: argparse.Namespace) -> DailyRun:
    return DailyRun(
        spark,
        options.landing,
        options.output,
        namespace=options.namespace,
        guarded=options.guard,
        retry_delay_seconds=options.retry_delay,
    )


def _build_loads_df(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    rows = [
        (datetime.fromisoformat(inserted_at), file, options.reason)
        for inserted_at, file in options.load
    ]
    return spark.createDataFrame(
        rows, "inserted_at TIMESTAMP_NTZ, source_file STRING, reason STRING"
    )


def _verdict(job: DailyRun, result: RunResult) -> int:
    (job.audit if result.held else job.test_report).read().show(truncate=False)
    return 0 if result.passed else 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fxmill", description=__doc__)
    parser.add_argument(
        "--cores",
        type=int,
        help="run locally on this many cores; omit under spark-submit",
    )
    parser.set_defaults(guard=False, retry_delay=0, reason=None)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list)

    run = subparsers.add_parser("run", help="run one job")
    run.set_defaults(command=_run)
    run.add_argument("job", choices=find_jobs(), metavar="job")
    run.add_argument("--data", required=True, help="the folder of the input tables")
    run.add_argument(
        "--output",
        help="the folder for the job's tables or model; a new one by default",
    )
    run.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing it",
    )

    daily = subparsers.add_parser(
        "daily", help="extract, load, transform and test; exits with 1 if a test fails"
    )
    daily.set_defaults(command=_daily)
    source_group = daily.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--service-url", help="the base address of the quote service"
    )
    source_group.add_argument(
        "--data", help="a folder whose api_responses table stands in for the service"
    )
    daily.add_argument(
        "--pairs", nargs="+", default=MAJOR_PAIRS, help="the pairs to request"
    )
    daily.add_argument(
        "--lookback",
        type=int,
        default=DEFAULT_LOOKBACK,
        help="daily quotes to request per pair",
    )
    daily.add_argument(
        "--retry-delay",
        type=float,
        default=300,
        help="seconds before a broken step is retried",
    )

    withdraw = subparsers.add_parser(
        "withdraw", help="quarantine loads, repair the models and test them"
    )
    withdraw.set_defaults(command=_withdraw)
    withdraw.add_argument("--reason", help="what the quarantine says about these loads")
    reinstate = subparsers.add_parser(
        "reinstate", help="bring withdrawn loads back into the models and test them"
    )
    reinstate.set_defaults(command=_reinstate)
    release = subparsers.add_parser(
        "release", help="publish the loads that a guarded run held back"
    )
    release.set_defaults(command=_release)
    impact = subparsers.add_parser(
        "impact", help="show what withdrawing each of some loads would do to the fact"
    )
    impact.set_defaults(command=_impact)

    changes = subparsers.add_parser(
        "changes", help="bring the feed of the fact's changes up to date"
    )
    changes.set_defaults(command=_changes)
    failures = subparsers.add_parser(
        "failures", help="show in which months the data tests fail"
    )
    failures.set_defaults(command=_failures)

    unused = subparsers.add_parser(
        "unused", help="list the folders that the stored models no longer show"
    )
    unused.set_defaults(command=_unused)
    unused.add_argument(
        "--keep",
        type=int,
        default=1,
        help="how many of the latest versions must stay readable",
    )
    for command in (withdraw, reinstate, impact):
        command.add_argument(
            "--load",
            required=True,
            action="append",
            nargs=2,
            metavar=("INSERTED_AT", "SOURCE_FILE"),
        )
    for command in (daily, withdraw, reinstate):
        command.add_argument(
            "--guard",
            action="store_true",
            help="publish nothing that adds failures to the fact",
        )
    for command in (daily, withdraw, reinstate, release):
        command.add_argument(
            "--landing", required=True, help="the folder for the landed JSON files"
        )
    for command in (daily, withdraw, reinstate, release, impact, changes):
        command.add_argument(
            "--namespace",
            help="the catalog namespace in which SQL readers find the tables",
        )
    for command in (
        daily,
        withdraw,
        reinstate,
        release,
        impact,
        changes,
        failures,
        unused,
    ):
        command.add_argument(
            "--output",
            required=True,
            help="the folder of the raw table, the models and the reports",
        )
    return parser
