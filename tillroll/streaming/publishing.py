"""Shared streaming sink that publishes each micro-batch to a store exactly once.

No stream uses a watermark, because printer results must be processed however late they arrive.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from itertools import chain, pairwise
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillroll.session import session_defaults
from tillroll.sources.store import Change, Store, Upsert, Version
from tillroll.sources.workspace import create_empty_df, scratch_scope

# State grows with the number of orders, so keep it on disk. Session config overrides these defaults.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_query_start_lock = Lock()


@dataclass(frozen=True)
class Feed:
    """A stream and a function that computes each micro-batch's table changes from the prior state.

    A feed may split a micro-batch into `steps`, each published as a separate version. The query can
    then stop between steps, so `changes` must skip the rows that the state has already processed.
    """

    name: str
    stream: DataFrame
    changes: Callable[[Version, DataFrame], Mapping[str, Change]]
    steps: Callable[[Version, DataFrame], Iterable[DataFrame]] = lambda _, batch_df: [
        batch_df
    ]

    @classmethod
    def upserting(cls, table: str, aggregates: DataFrame, *key_columns: str) -> Feed:
        """Build a feed that upserts only the updated groups of a streaming aggregation into a table."""
        return cls(
            table,
            aggregates,
            lambda _, batch_df: {table: Upsert(batch_df, key_columns)},
        )

    def start(self, store: Store, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, triggering at an interval such as '1 minute' or until caught up."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        # A streaming query copies the session config when it starts.
        with _query_start_lock, session_defaults(
            self.stream.sparkSession, STATE_DEFAULTS
        ):
            return (
                self.stream.writeStream.outputMode("update")
                .foreachBatch(
                    lambda batch_df, batch_id: self._publish(store, batch_df, batch_id)
                )
                .option("checkpointLocation", f"{store.root}/streams/{self.name}")
                .trigger(**trigger)
                .start()
            )

    def run(self, store: Store, every: str | None = None) -> Version:
        """Run until caught up, or indefinitely if `every` is set, and return the resulting state."""
        query = self.start(store, every)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        state = store.latest()
        if state.has_reached(str(query.id), 0):
            return state
        # No data has arrived yet. Publish an empty batch to create the tables so they can be read.
        empty_df = create_empty_df(store.spark, self.stream.schema)
        with scratch_scope(store.spark):
            return store.begin(self.name).write(self.changes(state, empty_df)).publish()

    def _publish(self, store: Store, batch_df: DataFrame, batch_id: int) -> None:
        # Track progress by query ID, since it is scoped to one checkpoint just like the batch IDs.
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if store.latest().has_reached(query_id, batch_id):
            # A replayed batch must still be evaluated, or Spark would not commit the streaming state.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(store.spark):
            for step_df, next_df in pairwise(
                chain(self.steps(store.latest(), batch_df), [None])
            ):
                self._publish_step(
                    store, step_df, query_id, batch_id, is_last=next_df is None
                )

    def _publish_step(
        self,
        store: Store,
        step_df: DataFrame,
        query_id: str,
        batch_id: int,
        is_last: bool,
    ) -> None:
        def try_publish() -> None:
            transaction = store.begin(self.name)
            with scratch_scope(store.spark):
                if not transaction.base.has_reached(query_id, batch_id):
                    progress = {query_id: batch_id} if is_last else {}
                    transaction.write(self.changes(transaction.base, step_df)).publish(
                        progress
                    )

        # If a concurrent writer commits first, recompute the changes against its version and retry.
        store.retrying(try_publish)
