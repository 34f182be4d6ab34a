"""Dispatch receipts from the change feed each time an order becomes eligible for printing."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tillroll.operators.groups import Groups, lookup
from tillroll.operators.history import dispatch_history
from tillroll.operators.orders import FEED_FIELDS, merge_order_changes
from tillroll.operators.pricing import receipt_headers
from tillroll.operators.receipts import ORDER_FIELDS, Receipts
from tillroll.operators.selection import OrderFilter
from tillroll.plans import ledger
from tillroll.plans.dispatch import (
    SENT_RECEIPTS,
    union_parts,
    receipt_output_changes,
    non_empty_receipt_parts,
)
from tillroll.plans.ledger import (
    AFTER_ALL,
    FEED_POSITIONS,
    SEEN_CHANGES,
    FeedOffsetBounds,
)
from tillroll.plans.receipts import WITH_REPRINTS
from tillroll.plans.state import split_by_layout, open_state, uncovered_orders
from tillroll.settings import Settings
from tillroll.sources import files
from tillroll.sources.schemas import CHANGES, CONTENT_TABLES, HISTORY, ORDERS
from tillroll.sources.shop import Shop, stream_shop_table, table_path
from tillroll.sources.store import Append, Change, Upsert, Version
from tillroll.sources.workspace import materialize
from tillroll.streaming.pacing import MAX_IDS_PER_STEP, in_steps
from tillroll.streaming.publishing import Feed

logger = logging.getLogger(__name__)

# Tables for manual review: changes that first arrived after a later change to the same order, and
# changes assumed to be covered by a receipt from a snapshot whose feed offset is unknown.
LATE_CHANGES = "late_changes"
ASSUMED_SENT = "assumed_sent"

_WARNINGS = {
    LATE_CHANGES: "%d changes came after their successors; see %s",
    ASSUMED_SENT: "%d changes are taken to be older than their order's batch receipt; see %s",
}


def dispatch_feed(
    changes: DataFrame,
    settings: Settings,
    data_dir: str | None = None,
    step_ids: int = MAX_IDS_PER_STEP,
) -> Feed:
    """Build a feed that dispatches from order changes, publishing at most `step_ids` per step.

    Changes may be out of order within a micro-batch and may be redelivered at any time. Receipts
    cannot be retracted, so a change that arrives in a later micro-batch than its successor is not
    applied: it is written to LATE_CHANGES with a warning. Changes already included in the stored
    snapshot or covered by a batch dispatch produce no receipt (see `ledger`).

    Orders are priced from the lines and totals stored at processing time. Only orders unknown to
    the store fall back to the export in `data_dir`. If the store contains the orders table, it is
    updated as well, so a batch dispatch will not send the same orders.
    """
    return Feed(
        "dispatch",
        ledger.evaluate_changes(changes, settings),
        partial(_compute_dispatch_changes, settings, data_dir),
        partial(in_steps, "change_id", step_ids, unseen_changes),
    )


def stream_dispatch(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = WITH_REPRINTS,
    state_dir: str | None = None,
    every: str | None = None,
    step_ids: int = MAX_IDS_PER_STEP,
) -> DataFrame:
    """Run the dispatch stream and return one receipt per change that triggered a dispatch.

    Each micro-batch reads all pending files and processes them in `change_id` ranges.
    """
    order_tables = [ORDERS] if Shop.open(spark, data_dir).has(ORDERS) else []
    tables = [*order_tables, *CONTENT_TABLES, HISTORY]
    store = open_state(spark, data_dir, state_dir, attach=tables, settings=settings)
    changes = stream_shop_table(spark, data_dir, CHANGES, paced=False)
    return (
        dispatch_feed(changes, settings, data_dir, step_ids)
        .run(store, every)
        .read(SENT_RECEIPTS)
        .where(col("change_id").isNotNull())
        .select("change_id", "orders_id", "step", "total", "card", "cash", "nip")
    )


def unseen_changes(state: Version, changes: DataFrame) -> DataFrame:
    """Return the changes that are neither in the stored snapshot nor already processed."""
    candidates = changes.where(FeedOffsetBounds.of_store(state).may_lack())
    return state.not_yet_in(SEEN_CHANGES, candidates, "change_id")


@dataclass(frozen=True)
class DispatchStep:
    """The unseen `changes` for a `batch` of orders, annotated with state transition flags.

    A change is `fresh` unless a later one has been applied. `enters` marks the first of consecutive
    eligible changes, which also has `dispatches` set unless a batch receipt already covers it.
    `attempt` is the running count of the order's dispatches within this step.
    """

    state: Version
    settings: Settings
    batch: OrderFilter
    changes: DataFrame

    @classmethod
    def of(
        cls, state: Version, evaluated_changes: DataFrame, settings: Settings
    ) -> DispatchStep:
        """Build a step from the output of `ledger.evaluate_changes`, starting from `state`."""
        unseen = materialize(unseen_changes(state, evaluated_changes), state.spark)
        batch = OrderFilter.of(unseen.select("orders_id").distinct())
        change_id = col("change_id")
        is_fresh = col("fresh")
        is_ready = is_fresh & col("eligible")
        # A duplicate sorts directly after its original, so it never counts as a transition.
        becomes_ready = is_ready & ~coalesce("was_ready", "was_sent", lit(False))
        is_covered = (change_id == col("first_ready")) & (
            change_id <= col("answered_through")
        )
        flags = {
            "enters": becomes_ready,
            "dispatches": becomes_ready & ~is_covered.eqNullSafe(True),
        }
        changes = (
            Groups.of(unseen, "orders_id")
            .lookup(ledger.order_feed_state(state, settings, batch), "left")
            .transform(lambda df: df.withColumn("fresh", ledger.is_unapplied_change()))
            .with_aggregate("first_ready", F.min(when(is_ready, change_id)))
            .ordered_by("change_id")
            .with_previous("was_ready", when(is_fresh, col("eligible")))
            .transform(lambda df: df.withColumns(flags))
            .with_running_count("attempt", col("dispatches"))
            .rows()
            .drop("first_ready", "was_ready", "was_sent")
        )
        return cls(state, settings, batch, materialize(changes))

    def causes(self) -> DataFrame:
        """Return dispatch triggers, with the count of the order's `earlier` attempts in this step."""
        prior_attempts = (col("attempt") - 1).alias("earlier")
        return self.changes.where("dispatches").select(
            "change_id", *ORDER_FIELDS, prior_attempts
        )

    def moves(self) -> DataFrame:
        """Return `ledger.last_change_aggregates` and `new_status` for each order.

        An order whose last change is eligible has been dispatched, so it gets the sent status.
        """
        aggregates = ledger.last_change_aggregates(
            sets_status=col("enters") | ~col("eligible")
        )
        status = when(col("last.eligible"), self.settings.sent_status)
        order_updates = (
            self.changes.where("fresh").groupBy("orders_id").agg(*aggregates)
        )
        return order_updates.withColumn(
            "new_status", status.otherwise(col("last.orders_status"))
        )

    def receipts(self, triggers: DataFrame, data_dir: str | None) -> dict[str, Change]:
        """Return the receipt writes: one header per trigger and one set of line items per order."""
        orders = self.changes.where("dispatches AND attempt = 1").select(*ORDER_FIELDS)
        parts = non_empty_receipt_parts(
            _split_by_pricing_source(self, orders, data_dir), self.settings
        )
        sent = lookup(
            triggers,
            union_parts(parts, Receipts.attempts).drop(*FEED_FIELDS),
            "orders_id",
        )
        if self.settings.allow_reprint:
            sent = sent.withColumn("step", col("step") + col("earlier"))
        headers = receipt_headers(sent, self.settings, "change_id", "n_items")
        return receipt_output_changes(
            headers, union_parts(parts, Receipts.lines), self.state.number + 1
        )

    def records(self) -> dict[str, Change]:
        """Return the ledger writes, plus appends to any review table that has new rows."""
        table_changes = {
            FEED_POSITIONS: ledger.advance_positions(self.moves()),
            SEEN_CHANGES: Append(self.changes.select("change_id")),
        }
        if FEED_POSITIONS not in self.state:
            return table_changes
        is_assumed_sent = expr("enters AND NOT dispatches") & (
            col("answered_through") == AFTER_ALL
        )
        table = when(~col("fresh"), LATE_CHANGES).when(is_assumed_sent, ASSUMED_SENT)
        columns = ("change_id", "orders_id", *FEED_FIELDS, "applied_id")
        flagged = (
            self.changes.select(*columns, table.alias("table"))
            .dropna(subset="table")
            .distinct()
        )
        for name, n_changes in flagged.groupBy("table").count().collect():
            logger.warning(_WARNINGS[name], n_changes, name)
            table_changes[name] = Append(
                flagged.where(col("table") == name).select(*columns)
            )
        return table_changes


def _compute_dispatch_changes(
    settings: Settings, data_dir: str | None, state: Version, rows: DataFrame
) -> dict[str, Change]:
    step = DispatchStep.of(state, rows, settings.pinned())
    table_changes = {
        **step.receipts(step.causes(), data_dir),
        **step.records(),
        HISTORY: Append(dispatch_history(step.causes(), step.settings)),
    }
    if ORDERS in state:
        merged = merge_order_changes(
            step.batch.restrict_to_batch(state.read(ORDERS)), step.moves()
        )
        table_changes[ORDERS] = Upsert(
            merged.where("change_id IS NOT NULL").select("order.*")
        )
    return table_changes


def _split_by_pricing_source(
    step: DispatchStep, orders: DataFrame, data_dir: str | None
) -> list[tuple[DataFrame, Shop]]:
    """Split orders with `split_by_layout`, using the export for those unknown to the store.

    An order with no stored rows still counts as known if a load, refresh or edit has covered it.
    """
    state = step.state
    export = Shop.open(state.spark, data_dir) if data_dir else Shop.of()

    def has_separate_export(table: str) -> bool:
        path = table_path(data_dir, table)
        return (
            export.has(table)
            and files.qualify_path(state.spark, path) != state.tables[table].base
        )

    export_tables = {
        name: export.table(name) for name in CONTENT_TABLES if has_separate_export(name)
    }
    if not export_tables:
        return split_by_layout(state, orders)
    unknown = uncovered_orders(state, orders, step.batch)
    for table in CONTENT_TABLES:
        stored_ids = (
            step.batch.restrict_to_batch(state.read(table))
            .select("orders_id")
            .distinct()
        )
        unknown = unknown.join(stored_ids, "orders_id", "left_anti")
    unknown = materialize(unknown)
    known = orders.join(unknown, "orders_id", "left_anti")
    return [
        *split_by_layout(state, known),
        (unknown, state.shop().with_tables(**export_tables)),
    ]
