"""Register the raw table and the staging and fact models in the catalog for SQL access."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmill.functions.quote_fields import (
    FIELDS,
    STAGED_FIELDS,
    build_parse_sql,
    build_quote_id_sql,
)
from fxmill.plans.models.fact import FACT_KEY, FRAME_ROWS
from fxmill.plans.models.merge import MODELS, PendingMerge, StoredModels
from fxmill.plans.models.staging import STAGING_COLUMNS
from fxmill.sources.published import create_or_alter_view
from fxmill.sources.quotes import LOAD_ORDER
from fxmill.sources.raw_table import RawTable
from fxmill.sources.tables import read_table
from fxmill.sources.versioned import ConcurrentWriteError
from fxmill.workspace import new_folder

_STORED_AT_SQL = "struct(xxhash64({table}._metadata.file_path), {table}._metadata.row_index) AS stored_at"
_FACT_LINEAGE_SQL = """
SELECT fact.*, latest.* FROM {namespace}.fact
JOIN (SELECT {key}, max(struct({load_order})) AS latest FROM {namespace}.deliveries GROUP BY ALL) USING ({key})
"""

# The view splits each series into chunks at boundary rows sampled by file path and row index. These also distinguish
# exact duplicates, so even heavily skewed data spreads over many chunks. Only a chunk's first rows depend on other
# chunks, and their metrics are recomputed from the rows at the chunk boundaries. Queries that do not use the metrics
# have no overhead: Spark prunes the unused sample, windows and join.
VIEW_CHUNK_ROWS = 20_000
_BOUNDARY_BITS = 17
_FACT_VIEW_SQL = """
WITH quotes AS (
  SELECT *, struct(currency_code, quoted_at IS NULL AS undated, {order}) AS position FROM ({typed})
), beside_cuts AS (
  SELECT *, (
    SELECT sort_array(collect_list(position)) FROM quotes
    WHERE pmod(xxhash64(stored_at), (SELECT greatest({chunk_rows}, count(*) div {max_cuts}) FROM {raw})) = 0
  ) AS cuts
  FROM quotes
), located AS (
  SELECT * EXCEPT (cuts, position), struct(
    currency_code,
    aggregate(
      array({strides}), 0, (passed, stride) -> if(position >= get(cuts, passed + stride - 1), passed + stride, passed)
    ) AS chunk
  ) AS slot
  FROM beside_cuts
), within_chunks AS (
  SELECT *,
    row_number() OVER in_chunk AS place,
    lead(0, {reach}) OVER in_chunk IS NULL AS ends_chunk,
    lag(bid) OVER in_chunk AS prev_bid,
    avg(bid) OVER (PARTITION BY slot ORDER BY quoted_at IS NULL, {order} ROWS {reach} PRECEDING) AS bid_ma7
  FROM located
  WINDOW in_chunk AS (PARTITION BY slot ORDER BY quoted_at IS NULL, {order})
), across_chunks AS (
  SELECT slot, place,
    lag(bid) OVER (PARTITION BY slot.currency_code ORDER BY slot, place) AS prev_bid,
    avg(bid) OVER (PARTITION BY slot.currency_code ORDER BY slot, place ROWS {reach} PRECEDING) AS bid_ma7
  FROM within_chunks
  WHERE place <= {reach} OR ends_chunk
), chunk_starts AS (
  SELECT slot, map_from_entries(collect_list(struct(place, struct(prev_bid, bid_ma7)))) AS first_rows
  FROM across_chunks
  WHERE place <= {reach}
  GROUP BY slot
), measured AS (
  SELECT currency_code, quoted_at, bid, ask, high, low,
    coalesce(try_element_at(first_rows, place), struct(prev_bid, bid_ma7)) AS metrics
  FROM within_chunks LEFT JOIN chunk_starts USING (slot)
)
SELECT {quote_id} AS quote_id, currency_code, bid, metrics.prev_bid,
  CASE
    WHEN metrics.prev_bid IS NULL THEN 0
    ELSE try_divide(bid - metrics.prev_bid, metrics.prev_bid) * 100
  END AS bid_pct_change,
  metrics.bid_ma7, ask, high, low, quoted_at
FROM measured
"""


class PendingRun(NamedTuple):
    """The models as of a raw table version, written but not yet published."""

    merge: PendingMerge
    raw_version: int


class Warehouse:
    """A namespace with the table ``raw_quotes``, its ``quarantine``, and the views ``staging`` and ``fact``.

    Initially the views compute the models from the raw table on every read. Once ``store_models`` has run, they
    read the ``StoredModels`` under ``location`` and are updated together by each run. Two lineage views are then
    added: ``deliveries`` lists each quote's loads, and ``traced_fact`` joins the latest load to each fact row.

    If ``deduplicate`` is False, ``fact`` remains a view with one row per staging row.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str | None,
        location: str,
        deduplicate: bool = True,
    ):
        self._spark = spark
        self.deduplicates = deduplicate
        self.raw = RawTable(spark, f"{location}/raw")
        self.models = StoredModels(spark, location, namespace)

    def name_of(self, table: str) -> str:
        return f"{self.models.namespace}.{table}"

    def model(self, name: str) -> DataFrame:
        return self._spark.table(self.name_of(name))

    def stores_models(self) -> bool:
        return bool(self.models.partitions.last_label())

    def set_up(self, reset: bool = False) -> None:
        """Create any missing catalog objects. Only ``reset`` empties the tables, and it does not delete files."""
        if reset:
            # Clear the models first, so that the next run rebuilds them if the reset is interrupted.
            self.models.clear()
            self.raw.clear()
        self.models.create_namespace()
        self.raw.show_as(self.name_of("raw_quotes"))
        self.raw.show_quarantine_as(self.name_of("quarantine"))
        for name, query in (
            self._stored_views() if self.stores_models() else self._computed_views()
        ).items():
            create_or_alter_view(self._spark, self.name_of(name), query)

    def append(self, raw: DataFrame) -> None:
        """Append raw rows whose load and position are not yet in the table, keeping duplicates within the input."""
        if self.raw.partitions():
            raw = raw.join(
                self.raw.rows().select(*LOAD_ORDER).distinct(),
                list(LOAD_ORDER),
                "left_anti",
            )
        self.raw.adopt(raw, label=None)
        self.set_up()

    def prepare(self) -> PendingRun | None:
        """Write a pending run for the loads and withdrawals since the last run, or return None if there are none.

        A load-only run that was written but never published is reused if nothing has changed since.
        """
        last_version = int(self.models.partitions.last_label() or 0)
        version = self.raw.version()
        withdrawn = (
            self.raw.withdrawals(last_version)
            if self.raw.has_withdrawals(last_version)
            else None
        )
        if (
            self.stores_models()
            and withdrawn is None
            and not self.raw.partitions(last_version)
        ):
            return None
        added = self.raw.rows(last_version)
        if self.raw.version() != version:
            raise ConcurrentWriteError(
                f"Another job wrote to {self.raw.path} while its changes were listed."
            )
        if withdrawn is not None:
            return PendingRun(self.models.prepare(added, withdrawn), version)
        if not (merge := self.models.resume(str(version))):
            self.models.remember(merge := self.models.prepare(added), str(version))
        return PendingRun(merge, version)

    def publish(self, run: PendingRun | None) -> None:
        """Commit a prepared run, if any, and refresh the views, which also completes an interrupted publish."""
        if run:
            self.models.commit(run.merge, str(run.raw_version))
        self.set_up()

    def store_models(self) -> None:
        """Bring the stored models up to date with the raw table."""
        self.publish(self.prepare())

    def describe(self) -> DataFrame:
        """List the columns of the staging and fact views, with each view's row count and latest quote timestamp."""

        def describe_view(name: str) -> DataFrame:
            view = self.model(name)
            columns = [
                F.expr(
                    f"struct('{column}' AS column_name, {position} AS position, '{data_type}' AS data_type)"
                )
                for position, (column, data_type) in enumerate(view.dtypes, start=1)
            ]
            stats = view.agg(
                F.count("*").alias("row_count"),
                F.max("quoted_at").alias("newest_quote"),
            )
            return stats.select(
                F.lit(name).alias("model"), F.inline(F.array(*columns)), *stats.columns
            )

        return reduce(DataFrame.unionByName, map(describe_view, MODELS))

    def _computed_views(self) -> dict[str, str]:
        generator, aliases = build_parse_sql(STAGED_FIELDS)
        fields = [
            f"{FIELDS[field].value_sql} AS {name}"
            for field, name in zip(STAGED_FIELDS, STAGING_COLUMNS[1:])
        ]
        raw_sql = f"SELECT *, {_STORED_AT_SQL.format(table='raw_quotes')} FROM {self.name_of('raw_quotes')}"
        columns = ", ".join([*fields, *LOAD_ORDER, "stored_at"])
        typed_sql = f"SELECT {columns} FROM ({raw_sql}) LATERAL VIEW {generator} keys AS {aliases}"
        return {
            "staging": f"SELECT {build_quote_id_sql(*FACT_KEY)} AS quote_id, {', '.join(STAGING_COLUMNS[1:])} FROM ({typed_sql})",
            "fact": _build_fact_view_sql(self.name_of("raw_quotes"), typed_sql),
        }

    def _stored_views(self) -> dict[str, str]:
        views = self.models.views()
        if not self.deduplicates:
            typed_sql = self.models.staging_query(
                *STAGING_COLUMNS[1:], *LOAD_ORDER, _STORED_AT_SQL.format(table="stored")
            )
            views["fact"] = _build_fact_view_sql(self.name_of("staging"), typed_sql)
        params = {
            "namespace": self.models.namespace,
            "key": ", ".join(FACT_KEY),
            "load_order": ", ".join(LOAD_ORDER),
        }
        deliveries_sql = self.models.staging_query("quote_id", *FACT_KEY, *LOAD_ORDER)
        return views | {
            "deliveries": deliveries_sql,
            "traced_fact": _FACT_LINEAGE_SQL.format(**params),
        }


def _build_fact_view_sql(source_table: str, typed_sql: str) -> str:
    return _FACT_VIEW_SQL.format(
        raw=source_table,
        typed=typed_sql,
        quote_id=build_quote_id_sql(*FACT_KEY),
        order=", ".join(["quoted_at", *LOAD_ORDER, "stored_at"]),
        reach=FRAME_ROWS - 1,
        chunk_rows=VIEW_CHUNK_ROWS,
        max_cuts=2 ** (_BOUNDARY_BITS - 1),
        strides=", ".join(str(2**bit) for bit in reversed(range(_BOUNDARY_BITS))),
    )


def set_up_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Set up a warehouse, load its raw table and describe its views."""
    output_dir = output_dir or new_folder(spark, "warehouse")
    warehouse = Warehouse(spark, namespace, output_dir)
    warehouse.set_up()
    warehouse.append(read_table(spark, data_dir, "raw_quotes"))
    return warehouse.describe()
