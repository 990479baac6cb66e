"""Broadcast a table of bounded size to every Python worker."""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema


class SharedTable(NamedTuple):
    """A table broadcast as compressed Arrow batches, so the driver only briefly holds a fraction of its full size."""

    schema: pa.Schema
    batches: Broadcast

    @classmethod
    def of(cls, df: DataFrame) -> "SharedTable":
        def serialize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
            for batch in batches:
                with pa.ipc.new_stream(
                    sink := pa.BufferOutputStream(), batch.schema, options=options
                ) as writer:
                    writer.write_batch(batch)
                yield pa.record_batch([[sink.getvalue().to_pybytes()]], names=["batch"])

        serialized = [
            row.batch
            for row in df.mapInArrow(serialize_batches, "batch BINARY").collect()
        ]
        return cls(
            to_arrow_schema(df.schema),
            df.sparkSession.sparkContext.broadcast(serialized),
        )

    def read(self) -> pa.Table:
        """Deserialize the full broadcast table inside a task."""
        options = pa.ipc.IpcReadOptions(use_threads=False)
        tables = [
            pa.ipc.open_stream(batch, options=options).read_all()
            for batch in self.batches.value
        ]
        tables = [
            self.schema.empty_table(),
            *(table.cast(self.schema) for table in tables),
        ]
        return pa.concat_tables(tables).combine_chunks()
