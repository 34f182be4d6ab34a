"""Merge the shop's change feed into the orders snapshot.

The merge, batch dispatch and streaming dispatch share one `ledger`, so each change is applied
exactly once, regardless of which job processes it first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, when

from tillroll.operators import orders
from tillroll.operators.groups import Groups
from tillroll.plans import ledger
from tillroll.plans.ledger import FEED_POSITIONS, SEEN_CHANGES, FeedOffsetBounds
from tillroll.plans.state import open_state
from tillroll.settings import DETERMINISTIC_SETTINGS, Settings
from tillroll.sources.schemas import ORDERS
from tillroll.sources.shop import Shop, Source
from tillroll.sources.store import Append, Replace, Store, Version
from tillroll.sources.workspace import materialize


def merge(store: Store, changes: DataFrame, settings: Settings) -> DataFrame:
    """Write the next orders snapshot and return each order with its `change_id` and `action`.

    Each change is merged once, and skipped if the snapshot already includes it. A dispatched order
    only becomes ready again after an intervening change has made it ineligible. `change_id` is
    the latest change applied to the order, in this run or an earlier one.
    """
    batch = store.begin("merge_order_changes")
    state = batch.base
    changes = changes.where(FeedOffsetBounds.of_store(state).may_lack())
    transitions_df = materialize(_pending_transitions(state, changes, settings))
    merged_df = orders.merge_order_changes(state.read(ORDERS), transitions_df)
    unseen_ids_df = state.not_yet_in(
        SEEN_CHANGES, changes.select("change_id"), "change_id"
    )
    batch.write(
        {
            ORDERS: Replace(merged_df.select("order.*")),
            FEED_POSITIONS: ledger.advance_positions(transitions_df),
            SEEN_CHANGES: Append(unseen_ids_df.distinct()),
        }
    ).publish()
    order_columns = ("orders_id", *orders.FEED_FIELDS)
    return (
        merged_df.select(
            *(f"order.{name}" for name in order_columns), "change_id", "action"
        )
        .join(ledger.feed_positions(state), "orders_id", "left")
        .select(
            *order_columns,
            coalesce("change_id", "applied_id").alias("change_id"),
            "action",
        )
    )


def merge_order_changes(
    spark: SparkSession,
    source: Source,
    state_dir: str | None = None,
    settings: Settings = DETERMINISTIC_SETTINGS,
) -> DataFrame:
    """Write the next orders snapshot from the change feed and return the action taken per order."""
    store = open_state(spark, source, state_dir, attach=[ORDERS], settings=settings)
    return merge(store, Shop.open(spark, source).changes, settings)


def _pending_transitions(
    state: Version, changes: DataFrame, settings: Settings
) -> DataFrame:
    """Return each order's latest unapplied change and its `new_status`."""
    evaluated_df = ledger.evaluate_changes(changes, settings)
    # Without stored positions the join is optimized away, so skew detection is unnecessary.
    has_positions = FEED_POSITIONS in state
    by_order = (
        Groups.of(evaluated_df, "orders_id")
        if has_positions
        else Groups("orders_id", evaluated_df)
    )
    unapplied = by_order.lookup(ledger.order_feed_state(state, settings), "left").where(
        ledger.is_unapplied_change()
    )
    change_id = col("change_id")
    eligible = col("eligible")
    last_ineligible_id = F.max(when(~eligible, change_id))
    last_covered_id = F.max(
        when(eligible & (change_id <= col("answered_through")), change_id)
    )
    is_covered_by_receipt = last_covered_id == greatest(
        last_covered_id, last_ineligible_id
    )
    transitions_df = unapplied.summarize(
        [],
        *ledger.last_change_aggregates(
            sets_status=~(eligible & col("was_sent").eqNullSafe(True))
        ),
        is_covered_by_receipt.alias("answered"),
    )
    is_sent = col("answered") | col("set_at").isNull()
    status = when(is_sent, settings.sent_status).otherwise(col("last.orders_status"))
    return transitions_df.withColumn("new_status", status)
