"""Track change feed progress so that an order gets one receipt each time it becomes ready.

An order reaches the store through both a snapshot and the feed, and either batch or streaming
dispatch can send it. Two pieces of state prevent duplicates:

* the snapshot's feed offset, so that changes it already includes are not reapplied;
* one position for each order that the feed or a dispatch has updated since the snapshot.

If only bounds on the offset are known, the changes within them are applied, but a receipt issued
from the snapshot covers the first of those changes that makes its order ready.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, expr, lit, struct, when

from tillroll.operators.orders import FEED_FIELDS, mark_dispatched
from tillroll.operators.selection import OrderFilter, eligible_orders, is_eligible
from tillroll.settings import Settings
from tillroll.sources.schemas import CHANGES, ORDERS
from tillroll.sources.shop import Shop
from tillroll.sources.store import Upsert, Version

# One row per order: the last change applied, whether it left the order eligible, the last change that
# set its status, and the highest change ID that a still unmatched snapshot receipt can cover.
FEED_POSITIONS = "feed_positions"
POSITION_COLUMNS = {
    "orders_id": "bigint",
    "applied_id": "bigint",
    "eligible": "boolean",
    "status_id": "bigint",
    "answered_through": "bigint",
}
# IDs of all processed changes, used to distinguish redeliveries from late-arriving changes.
SEEN_CHANGES = "seen_changes"

BEFORE_ALL, AFTER_ALL = -(2**63) - 1, 2**63 - 1


@dataclass(frozen=True)
class FeedOffsetBounds:
    """Offset bounds of a snapshot: it has all changes through `earliest` and none after `latest`."""

    earliest: int = BEFORE_ALL
    latest: int = AFTER_ALL

    @classmethod
    def of_export(cls, export: Shop, offset: int | None = None) -> FeedOffsetBounds:
        """Return exact bounds at `offset` if given, else cap them at the end of the export's feed."""
        if offset is not None:
            return cls(offset, offset)
        if not export.has(CHANGES):
            return cls()
        (max_change_id,) = export.changes.agg(F.max("change_id")).first()
        return cls(latest=BEFORE_ALL if max_change_id is None else max_change_id)

    @classmethod
    def of_store(cls, state: Version) -> FeedOffsetBounds:
        """Return the bounds recorded in a store version, defaulting to unbounded."""
        defaults = cls().as_progress()
        return cls(
            *(state.progress.get(key, default) for key, default in defaults.items())
        )

    def as_progress(self) -> dict[str, int]:
        """Serialize the bounds as the progress metadata that a batch publishes."""
        return {
            f"snapshot {bound}": change_id for bound, change_id in asdict(self).items()
        }

    def spanning(self, other: FeedOffsetBounds) -> FeedOffsetBounds:
        """Return bounds that cover orders from both snapshots."""
        return FeedOffsetBounds(
            min(self.earliest, other.earliest), max(self.latest, other.latest)
        )

    def may_lack(self) -> Column:
        """Return whether a change may be missing from the snapshot."""
        return (
            lit(True)
            if self.earliest == BEFORE_ALL
            else col("change_id") > self.earliest
        )


def evaluate_changes(changes: DataFrame, settings: Settings) -> DataFrame:
    """Select each change's feed fields and flag whether it leaves the order `eligible` to print."""
    eligible = is_eligible(settings).eqNullSafe(True).alias("eligible")
    return changes.select("change_id", "orders_id", *FEED_FIELDS, eligible)


def feed_positions(state: Version) -> DataFrame:
    """Read the stored feed positions, or an empty DataFrame if there are none."""
    return state.read_or_empty(
        FEED_POSITIONS, ", ".join(map(" ".join, POSITION_COLUMNS.items()))
    )


def order_feed_state(
    state: Version, settings: Settings, batch: OrderFilter | None = None
) -> DataFrame:
    """Return the feed positions with a `was_sent` flag, optionally filtered by `batch`.

    The flag means sent since becoming ready. If a merge made it ready, it is false until dispatch.
    """
    filter_batch = batch.restrict_to_batch if batch else lambda df: df
    positions_df = filter_batch(feed_positions(state)).withColumnRenamed(
        "eligible", "was_sent"
    )
    if ORDERS not in state or FEED_POSITIONS not in state:
        return positions_df
    pending_df = eligible_orders(filter_batch(state.read(ORDERS)), settings)
    return (
        positions_df.join(
            pending_df.selectExpr("orders_id", "true AS waiting"), "orders_id", "left"
        )
        .withColumn("was_sent", expr("was_sent AND waiting IS NULL"))
        .drop("waiting")
    )


def is_unapplied_change() -> Column:
    """Return whether a change is newer than its order's position in `order_feed_state`."""
    return expr("applied_id IS NULL OR change_id > applied_id")


def last_change_aggregates(sets_status: Column) -> list[Column]:
    """Return aggregates over new changes joined to `order_feed_state`, for `advance_positions`.

    `last` is an order's latest change; `set_at` is the ID of the latest to set its status, if any.
    """
    has_no_eligible_change = ~bool_or("eligible")
    return [
        F.max(struct("change_id", "eligible", *FEED_FIELDS)).alias("last"),
        F.max(when(sets_status, col("change_id"))).alias("set_at"),
        F.max("status_id").alias("status_id"),
        when(has_no_eligible_change, F.max("answered_through")).alias(
            "answered_through"
        ),
    ]


def advance_positions(transitions_df: DataFrame) -> Upsert:
    """Build the upsert that advances feed positions from the `last_change_aggregates` output."""
    status_id = coalesce("set_at", "status_id")
    columns = (
        "orders_id",
        "last.change_id",
        "last.eligible",
        status_id,
        "answered_through",
    )
    return Upsert(transitions_df.select(*columns).toDF(*POSITION_COLUMNS))


def sent_positions(state: Version, sent_batch: OrderFilter) -> DataFrame:
    """Build initial positions for orders that a batch dispatch sends directly from the snapshot."""
    bounds = FeedOffsetBounds.of_store(state)
    null_id = lit(None).cast("long")
    max_covered_id = (
        lit(bounds.latest).cast("long") if bounds.latest > bounds.earliest else null_id
    )
    return (
        sent_batch.ids.join(
            sent_batch.restrict_to_batch(feed_positions(state)),
            "orders_id",
            "left_anti",
        )
        .select("orders_id", null_id, lit(True), null_id, max_covered_id)
        .toDF(*POSITION_COLUMNS)
    )


def reconcile_snapshot(
    state: Version, snapshot: DataFrame, settings: Settings
) -> DataFrame:
    """Reconcile a new, possibly stale snapshot with the order updates already in the store.

    An order keeps its stored row if the feed has updated it, or if it was sent but the snapshot
    shows it as ready, since only the feed can distinguish a status reset from stale data.
    """
    positions_df = feed_positions(state)
    if ORDERS not in state:
        preserved_df = mark_dispatched(
            snapshot.join(positions_df, "orders_id", "left_semi"), settings
        )
    else:
        ready_df = eligible_orders(snapshot, settings).selectExpr(
            "orders_id", "true AS ready"
        )
        updated_df = positions_df.join(ready_df, "orders_id", "left").where(
            "ready OR applied_id IS NOT NULL"
        )
        preserved_df = state.read(ORDERS).join(updated_df, "orders_id", "left_semi")
    remaining_df = snapshot.join(preserved_df, "orders_id", "left_anti")
    return remaining_df.unionByName(preserved_df, allowMissingColumns=True).to(
        snapshot.schema.toNullable()
    )
