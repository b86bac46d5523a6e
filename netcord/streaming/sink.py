"""Apply each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from netcord.sources.store import Snapshot, Store, Transaction
from netcord.workspace import scratch_scope

BATCHES_PER_COMPACTION = 100


def get_last_batch_id(snapshot: Snapshot, name: str) -> int:
    """Return the last batch id committed by the named stream, or -1 if there is none."""
    return snapshot.marks.get(_last_batch_key(name), -1)


@dataclass(frozen=True)
class StoreSink:
    """Idempotent sink that runs `handle` and records the batch id in a single transaction.

    A micro-batch that Spark replays after a restart is therefore detected and skipped. The
    stream's checkpoint is kept inside the store, under `name`, so the two stay in sync.
    `appends_to` lists the tables that every batch appends to; their small files are compacted.
    """

    root: str
    name: str
    handle: Callable[[Transaction, DataFrame], None]
    appends_to: Sequence[str] = ()

    def writer(self, stream: DataFrame, tables: Mapping[str, str]) -> DataStreamWriter:
        """Create the given tables if they do not exist, and return an unstarted writer."""
        with Store(stream.sparkSession, self.root).transaction() as transaction:
            for table, schema_ddl in tables.items():
                transaction.create(table, StructType.fromDDL(schema_ddl))
        checkpoint_path = f"{self.root}/_streams/{self.name}"
        return stream.writeStream.option(
            "checkpointLocation", checkpoint_path
        ).foreachBatch(self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(), Store(
            batch_df.sparkSession, self.root
        ).transaction() as transaction:
            if batch_id <= get_last_batch_id(transaction, self.name):
                # Stateful operators only commit their state once the batch is fully consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            self.handle(transaction, batch_df)
            transaction.marks[_last_batch_key(self.name)] = batch_id
            if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
                for table in self.appends_to:
                    transaction.compact(table, last=BATCHES_PER_COMPACTION)


def _last_batch_key(name: str) -> str:
    return f"last batch of {name}"
