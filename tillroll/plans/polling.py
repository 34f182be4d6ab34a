"""Run the print cycle against the live database, reading only the orders that need processing.

A sync copies the whole shop, which suits a nightly run. A poll queries only the orders that are
ready or referenced by a new printer payload, plus the related rows that the cycle uses. Its store
retains every receipt, but only the shop rows read by the latest poll.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.operators.payloads import parse_results
from tillroll.operators.results import classify_results
from tillroll.operators.selection import eligible_orders
from tillroll.plans.dispatch import dispatch
from tillroll.plans.results import apply_posts, unseen_posts
from tillroll.plans.state import LOAD
from tillroll.plans.sync import POLL, PULL, push
from tillroll.settings import Settings
from tillroll.sources.database import NO_ROWS, ShopDatabase
from tillroll.sources.schemas import CONTENT_TABLES, HISTORY, ORDERS, REGISTER
from tillroll.sources.store import Replace, Store
from tillroll.sources.workspace import materialize, scratch_scope


def poll_database(
    store: Store,
    database: ShopDatabase,
    settings: Settings,
    posts: DataFrame | None = None,
) -> DataFrame:
    """Apply the same database updates as `sync_database`, reading only the required rows.

    Returns the dispatched headers. If interrupted at any point, the next poll first pushes pending
    writes. A store with a full snapshot is rejected, since a poll would leave it with a partial one.
    """
    if _has_full_snapshot(store):
        raise ValueError(
            f"{store.root} holds a whole shop; polls need a store of their own"
        )
    push(store, database, settings)
    with scratch_scope(store.spark):
        reported_ids_df = store.spark.range(0).toDF("orders_id")
        if posts is not None:
            # Materialize so that the payloads applied are exactly those whose orders were read.
            posts = materialize(unseen_posts(store.latest(), posts), store.spark)
            results = classify_results(parse_results(posts), settings)
            reported_ids_df = materialize(results.select("orders_id").distinct())
        _ingest_required_rows(store, database, settings, reported_ids_df)
        sent_df = dispatch(store, settings)
        if posts is not None and not posts.isEmpty():
            apply_posts(store, posts, settings)
    push(store, database, settings)
    return sent_df


def _ingest_required_rows(
    store: Store, database: ShopDatabase, settings: Settings, reported_ids_df: DataFrame
) -> None:
    """Ingest the ready and reported orders with their related rows, unless there is no work to do.

    Line items are queried by order ID rather than status, so an order whose status changes between
    two reads is still priced from all of its lines.
    """
    spark, batch = store.spark, store.begin(POLL)
    with database.naming(reported_ids_df) as is_reported:
        reported_orders_df = materialize(database.read(spark, ORDERS, is_reported))
        register = materialize(database.read(spark, REGISTER, is_reported))
    is_ready = f"`orders_status` = {settings.ready_status:d} AND `invoice_dokument` = 0"
    ready_df = materialize(database.read(spark, ORDERS, is_ready))
    # A poll interrupted before its dispatch leaves stored orders that may no longer be ready.
    if ORDERS in batch.base:
        undispatched_df = eligible_orders(batch.base.read(ORDERS), settings)
        if all(df.isEmpty() for df in (ready_df, reported_ids_df, undispatched_df)):
            return
    orders = ready_df.unionByName(
        reported_orders_df.join(ready_df, "orders_id", "left_anti")
    )
    with database.naming(eligible_orders(orders, settings)) as is_pending:
        is_attempt = f"`orders_status_id` = {settings.sent_status:d} AND {is_pending}"
        predicates = dict.fromkeys(CONTENT_TABLES, is_pending)
        predicates[HISTORY] = is_attempt if settings.allow_reprint else NO_ROWS
        tables = {
            name: database.read(spark, name, predicate)
            for name, predicate in predicates.items()
        }
        tables |= {ORDERS: orders, REGISTER: register}
        batch.write({name: Replace(df) for name, df in tables.items()})
    batch.publish()


def _has_full_snapshot(store: Store) -> bool:
    actions = (store.version(n).action for n in range(store.latest().number, 0, -1))
    return (
        next((action for action in actions if action in (LOAD, PULL, POLL)), POLL)
        != POLL
    )
