"""Run the full print cycle as a single ordered stream of order changes and printer posts.

Two separate streams on one store interleave in whatever order they publish. Here both feeds are
merged and ordered by `change_id` and `payload_id`, with changes first on ties. As a result, a
logged error increments the step of exactly the receipts after it, a reset overrides exactly the
confirmations before it, and a register entry gets its order's payment method as of print time.

All available rows are applied in that order. A row that arrives after later rows from the other
feed is still logged, dispatched or registered, but never overwrites a later status. It cannot
change a receipt that has already been issued.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnull,
    lit,
    some,
    struct,
    when,
)

from tillroll.operators.groups import Groups
from tillroll.operators.history import dispatch_history, with_entry_count
from tillroll.operators.orders import merge_order_changes
from tillroll.operators.receipts import ORDER_FIELDS
from tillroll.operators.register import register_entries
from tillroll.operators.results import is_error, is_printed, latest_result
from tillroll.operators.selection import OrderFilter
from tillroll.plans import ledger
from tillroll.plans.dispatch import SENT_RECEIPTS
from tillroll.plans.receipts import WITH_REPRINTS
from tillroll.plans.results import Posts, posted_reports, unseen_posts
from tillroll.plans.state import open_state
from tillroll.settings import Settings
from tillroll.sources.schemas import (
    CHANGES,
    HISTORY,
    ORDERS,
    PAYLOADS,
    REGISTER,
    SHOP_TABLES,
)
from tillroll.sources.shop import stream_shop_table
from tillroll.sources.store import Append, Change, Upsert, Version
from tillroll.sources.workspace import materialize
from tillroll.streaming.dispatch import DispatchStep, unseen_changes
from tillroll.streaming.pacing import MAX_IDS_PER_STEP, in_steps
from tillroll.streaming.publishing import Feed

_POST_COLUMNS = ("payload_id", "body", "received_at")


def live_feed(
    changes: DataFrame,
    posts: DataFrame,
    settings: Settings,
    data_dir: str | None = None,
    step_ids: int = MAX_IDS_PER_STEP,
) -> Feed:
    """Build a feed that dispatches from changes and applies posts, at most `step_ids` IDs per step.

    Only changes trigger dispatches, as in `dispatch_feed`. A post applies to the shop as of its
    position in the sequence, so it neither updates nor registers an order created by a later change.
    """
    return Feed(
        "live",
        _union_changes_and_posts(
            ledger.evaluate_changes(changes, settings), posts.select(*_POST_COLUMNS)
        ),
        partial(_compute_live_changes, settings, data_dir),
        partial(in_steps, "sequence_id", step_ids, _filter_unseen_events),
    )


def run_live_shop(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = WITH_REPRINTS,
    state_dir: str | None = None,
    every: str | None = None,
    step_ids: int = MAX_IDS_PER_STEP,
) -> DataFrame:
    """Process order changes and printer posts in sequence and return each order's final state."""
    store = open_state(
        spark, data_dir, state_dir, attach=SHOP_TABLES, settings=settings
    )
    streams = (
        stream_shop_table(spark, data_dir, name, paced=False)
        for name in (CHANGES, PAYLOADS)
    )
    state = live_feed(*streams, settings, data_dir, step_ids).run(store, every)
    latest_receipt = F.max(struct("version", "change_id", "step", "total"))
    receipt_summary = (
        state.read(SENT_RECEIPTS)
        .groupBy("orders_id")
        .agg(count("*").alias("n_receipts"), latest_receipt.alias("last"))
    )
    statuses = state.read(ORDERS).select("orders_id", "orders_status")
    return (
        with_entry_count(statuses, state.read(HISTORY), "n_history")
        .join(receipt_summary, "orders_id", "left")
        .join(state.read(REGISTER), "orders_id", "left")
        .select(
            "orders_id",
            "orders_status",
            coalesce("n_receipts", lit(0)).alias("n_receipts"),
            "n_history",
            col("last.step").alias("last_step"),
            col("last.total").alias("last_total"),
            "receipts_nr",
            "receipts_payment_type",
        )
    )


def _union_changes_and_posts(changes: DataFrame, posts: DataFrame) -> DataFrame:
    events = changes.unionByName(posts, allowMissingColumns=True)
    return events.withColumn("sequence_id", coalesce("change_id", "payload_id"))


def _split_changes_and_posts(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    changes = rows.where("change_id IS NOT NULL").drop("sequence_id", *_POST_COLUMNS)
    return changes, rows.where("payload_id IS NOT NULL").select(*_POST_COLUMNS)


def _filter_unseen_events(state: Version, rows: DataFrame) -> DataFrame:
    changes, posts = _split_changes_and_posts(rows)
    return _union_changes_and_posts(
        unseen_changes(state, changes), unseen_posts(state, posts)
    )


def _compute_live_changes(
    settings: Settings, data_dir: str | None, state: Version, rows: DataFrame
) -> dict[str, Change]:
    settings, (changes, raw_posts) = settings.pinned(), _split_changes_and_posts(rows)
    step = DispatchStep.of(state, changes, settings)
    posts = Posts.of(state, raw_posts, settings)
    timeline = materialize(_build_order_timeline(step, posts))
    prior_attempts = (col("n_sent") - 1).alias("earlier")
    triggers = timeline.where("dispatches").select(
        "change_id", *ORDER_FIELDS, prior_attempts
    )
    batch = OrderFilter.of(timeline.select("orders_id").distinct())
    shop = batch.narrow(state.shop())
    latest_prints = posts.newest(
        _get_latest_prints(timeline, shop.orders), col("last_print")
    )
    return {
        **step.receipts(triggers, data_dir),
        **step.records(),
        **posts.records(),
        ORDERS: Upsert(_get_updated_orders(step, posts, batch)),
        HISTORY: Append(
            dispatch_history(triggers, settings).unionByName(posts.history())
        ),
        REGISTER: Upsert(register_entries(latest_prints, shop.register, settings)),
    }


def _build_order_timeline(step: DispatchStep, posts: Posts) -> DataFrame:
    """Combine each order's changes and terminal results into one event sequence.

    `n_sent` is the running count of dispatches and errors; `as_of` is the latest change so far.
    """
    changes = step.changes.where("fresh").select(
        "change_id", *ORDER_FIELDS, "dispatches"
    )
    results = posts.classified.drop("errorstr", "comment")
    change = when(col("change_id").isNotNull(), struct("change_id", "payment_method"))
    # Changes have a null `pos` and nulls sort first, so changes precede results on ties.
    return (
        Groups.of(_union_changes_and_posts(changes, results), "orders_id")
        .ordered_by("sequence_id", "pos")
        .with_running_count("n_sent", coalesce("dispatches", is_error()))
        .with_running_max("as_of", change)
        .rows()
    )


def _get_latest_prints(timeline: DataFrame, stored_orders: DataFrame) -> DataFrame:
    """Return each order's latest print, with the payment method as of its first print.

    Prints that precede the order's creation are ignored.
    """
    prints = timeline.where(is_printed())
    first_prints = prints.groupBy("orders_id").agg(
        some(isnull("as_of")).alias("before_changes"), F.min("as_of").alias("as_of")
    )
    stored_methods = stored_orders.select(
        "orders_id", struct("payment_method").alias("stored")
    )
    use_stored_method = col("before_changes") & col("stored").isNotNull()
    payment_method = when(use_stored_method, col("stored.payment_method"))
    return (
        latest_result(prints, "nodoc", "date")
        .join(first_prints, "orders_id")
        .join(stored_methods, "orders_id", "left")
        .where(use_stored_method | col("as_of").isNotNull())
        .withColumn(
            "payment_method", payment_method.otherwise(col("as_of.payment_method"))
        )
    )


def _get_updated_orders(
    step: DispatchStep, posts: Posts, batch: OrderFilter
) -> DataFrame:
    """Return the orders updated in this step. The latest change or result determines the status."""
    state = step.state
    last_report_id = greatest("last_error", "last_print")["payload_id"]
    is_superseded = (col("set_at") <= last_report_id).eqNullSafe(True)
    order_updates = (
        step.moves()
        .join(batch.restrict_to_batch(posted_reports(state)), "orders_id", "left")
        .withColumn("set_at", when(~is_superseded, col("set_at")))
    )
    status_offsets = batch.restrict_to_batch(ledger.feed_positions(state))[
        ["orders_id", "status_id"]
    ]
    outcomes = (
        posts.outcomes()
        .join(order_updates.select("orders_id", "set_at"), "orders_id", "left")
        .join(status_offsets, "orders_id", "left")
        .where(col("payload_id") == greatest("payload_id", "set_at", "status_id"))
        .select("orders_id", "new_status")
    )
    merged = merge_order_changes(
        batch.restrict_to_batch(state.read(ORDERS)), order_updates
    )
    status = coalesce("new_status", "order.orders_status")
    return (
        merged.join(outcomes, col("order.orders_id") == col("orders_id"), "left")
        .where("change_id IS NOT NULL OR new_status IS NOT NULL")
        .select(col("order").withField("orders_status", status).alias("order"))
        .select("order.*")
    )
