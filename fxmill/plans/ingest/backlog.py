"""Resumable, day-by-day loading of a response backlog."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxmill.functions.times import truncate_to_day
from fxmill.plans.ingest.extract import to_landing_files, get_latest_responses
from fxmill.plans.ingest.load import write_pending_load
from fxmill.plans.ingest.responses import filter_passing_attempts
from fxmill.sources import landing
from fxmill.sources.raw_table import PendingLoad, RawTable
from fxmill.sources.tables import read_table
from fxmill.workspace import materialize, new_folder


class BacklogLoader:
    """Lands and loads each day's latest response per pair, skipping files identical to one already loaded.

    All progress is stored in the raw table, so a new ``BacklogLoader`` on the same directory resumes where the
    previous one stopped. Rows are timestamped with midnight of their run day.
    """

    def __init__(self, responses: DataFrame, output_dir: str):
        self._spark = responses.sparkSession
        self._landing_dir = f"{output_dir}/landing"
        dated_responses = filter_passing_attempts(responses).withColumn(
            "run_day", truncate_to_day("requested_at")
        )
        self._files = materialize(
            to_landing_files(
                get_latest_responses(dated_responses, per=["run_day"]),
                "run_day",
                "pair",
                "response_id",
            )
        )
        self.raw = RawTable(self._spark, f"{output_dir}/raw")

    def open_days(self) -> list[date]:
        """Return the days without a committed load, oldest first."""
        days = sorted(
            row.run_day for row in self._files.select("run_day").distinct().collect()
        )
        return [day for day in days if not self.raw.has(str(day))]

    def write_day(self, day: date) -> PendingLoad:
        """Land the day's files and write their raw rows without committing the load."""
        landing.write_files(
            self._files.filter(F.col("run_day") == day), self._landing_dir
        )
        return write_pending_load(
            self._spark, self._landing_dir, self.raw, datetime.combine(day, time.min)
        )

    def run_day(self, day: date) -> None:
        if not self.raw.has(str(day)):
            self.raw.record(self.write_day(day), str(day))

    def catch_up(self) -> None:
        for day in self.open_days():
            self.run_day(day)

    def report(self) -> DataFrame:
        """Report the file's load status and the cumulative raw row count per day and landed pair."""
        join_keys = ["run_day", "file_name"]
        loaded_files = self.raw.ledger().selectExpr(
            "date(loaded_at) AS run_day", "source_file AS file_name", "true AS loaded"
        )
        raw_rows = self.raw.rows().selectExpr(
            "date(inserted_at) AS run_day", "source_file AS file_name"
        )
        row_counts = raw_rows.groupBy(*join_keys).agg(F.count("*").alias("rows_added"))
        daily_stats = (
            self._files.join(loaded_files, join_keys, "left")
            .join(row_counts, join_keys, "left")
            .fillna({"loaded": False, "rows_added": 0})
        )
        running_total = F.sum("rows_added").over(
            Window.partitionBy("pair").orderBy("run_day")
        )
        return daily_stats.select(
            "run_day",
            "pair",
            "response_id",
            "loaded",
            "rows_added",
            running_total.alias("rows_total"),
        )


def resume_daily_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the response log day by day, simulating a crash and restart.

    The first pending day is interrupted at the worst point: after its raw rows are written but before the load
    is committed. The catch-up must still load every changed file exactly once.
    """
    loader = BacklogLoader(
        read_table(spark, data_dir, "api_responses"),
        output_dir or new_folder(spark, "backlog"),
    )
    for day in loader.open_days()[:1]:
        loader.write_day(day)
    loader.catch_up()
    return loader.report()
