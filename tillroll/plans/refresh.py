"""Incrementally load new orders and edited lines and totals into the store.

Only orders with changed rows are written, and an order whose rows were all deleted is recorded as
empty. Existing orders, the log, the register and the sent receipts are never modified, so no order
is resent.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, some, when, xxhash64

from tillroll.operators.groups import lookup
from tillroll.operators.selection import OrderFilter, eligible_orders
from tillroll.plans.ledger import FeedOffsetBounds
from tillroll.plans.state import COVERED_ORDERS, cluster_by_order, uncovered_orders
from tillroll.settings import Settings
from tillroll.sources.schemas import COLUMNS, CONTENT_TABLES, ORDERS
from tillroll.sources.shop import Shop
from tillroll.sources.store import Append, Change, Overwrite, Store, Upsert
from tillroll.sources.workspace import materialize, scratch_scope


def refresh(store: Store, export: Shop) -> DataFrame:
    """Insert new orders and sync all lines and totals from the export in a single version.

    Returns each stored order's `action`: inserted, updated or unchanged. No version is published
    if there are no differences.
    """
    batch = store.begin("refresh")
    state, stored = batch.base, batch.base.shop()
    new_orders = export.orders.join(stored.orders, "orders_id", "left_anti")
    differences = materialize(
        _diff_contents(stored, export)
        .union(new_orders.select("orders_id", lit(ORDERS)))
        .union(
            uncovered_orders(state, export.orders).select(
                "orders_id", lit(COVERED_ORDERS)
            )
        )
    )
    if tables := _changed_tables(differences):
        with scratch_scope(store.spark):
            changes, offsets = _overwrite_changes(
                export, differences, tables
            ), FeedOffsetBounds.of_store(state)
            changes[COVERED_ORDERS] = Append(
                uncovered_orders(state, _distinct_order_ids(differences))
            )
            if ORDERS in tables:
                changes[ORDERS] = Upsert(new_orders)
                offsets = replace(
                    offsets,
                    latest=max(
                        offsets.latest, FeedOffsetBounds.of_export(export).latest
                    ),
                )
            state = batch.write(changes).publish(offsets.as_progress())
    action = when(some(col("table") == ORDERS), "inserted").otherwise("updated")
    diffs_by_order = differences.where(col("table") != COVERED_ORDERS).groupBy(
        "orders_id"
    )
    return (
        state.read(ORDERS)
        .select("orders_id")
        .join(diffs_by_order.agg(action.alias("action")), "orders_id", "left")
        .fillna("unchanged", ["action"])
    )


def apply_edits(store: Store, orders: DataFrame, edited: Shop) -> DataFrame:
    """Overwrite the given orders' lines and totals with those in `edited`, in a single version.

    Rows missing from `edited` are deleted. Other orders' rows are neither compared nor written, so
    `edited` may be a full export or only the edits. Returns the `orders_id` of the changed orders.
    No version is published if none changed and all are already covered. Safe to call while a
    stream is running on the store.
    """
    order_filter = OrderFilter.of(materialize(_distinct_order_ids(orders)))
    edited = order_filter.narrow(edited)

    def commit_edits() -> DataFrame:
        batch = store.begin("edit")
        differences = _diff_contents(order_filter.narrow(batch.base.shop()), edited)
        differences = materialize(
            differences.join(order_filter.ids, "orders_id", "left_semi")
        )
        with scratch_scope(store.spark):
            changes = _overwrite_changes(
                edited, differences, _changed_tables(differences)
            )
            newly_covered = uncovered_orders(batch.base, order_filter.ids, order_filter)
            if changes or not newly_covered.isEmpty():
                batch.write(
                    {**changes, COVERED_ORDERS: Append(newly_covered)}
                ).publish()
        return _distinct_order_ids(differences)

    return store.retrying(commit_edits)


def refresh_pending(store: Store, export: Shop, settings: Settings) -> DataFrame:
    """Run `apply_edits` on only the orders eligible for the next dispatch."""
    return apply_edits(
        store, eligible_orders(store.latest().read(ORDERS), settings), export
    )


def _overwrite_changes(
    export: Shop, differences: DataFrame, tables: dict[str, bool]
) -> dict[str, Change]:
    """Build an `Overwrite` per changed content table from the export's rows for changed orders."""
    changes = {}
    for table in tables.keys() & CONTENT_TABLES:
        changed_ids = differences.where(col("table") == table).select("orders_id")
        prefiltered = OrderFilter.of(changed_ids).restrict_to_batch(export.table(table))
        replacements = lookup(prefiltered, changed_ids, "orders_id", "left_semi")
        if tables[table]:
            replacements = replacements.unionByName(
                export.table(table).where("orders_id IS NULL")
            )
        changes[table] = Overwrite(
            cluster_by_order(materialize(replacements)), changed_ids
        )
    return changes


def _changed_tables(differences: DataFrame) -> dict[str, bool]:
    """Map each changed table to whether its rows with a null `orders_id` changed."""
    return dict(differences.groupBy("table").agg(some(isnull("orders_id"))).collect())


def _distinct_order_ids(df: DataFrame) -> DataFrame:
    return df.select("orders_id").dropna().distinct()


def _diff_contents(stored: Shop, export: Shop) -> DataFrame:
    """Return the (`orders_id`, `table`) pairs whose rows differ, including null order IDs.

    Rows are compared as multisets, so duplicates count. Row hashes are added for the export and
    subtracted for the store, which reduces each order to a single checksum before the shuffle.
    """

    def signed_hashes(shop: Shop, table: str, sign: int) -> DataFrame:
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        row_hash = xxhash64(*COLUMNS[table], *map(isnull, COLUMNS[table]))
        signed_hash = (row_hash.cast("decimal(20,0)") * sign).alias("term")
        return shop.table(table).select(
            "orders_id", lit(table).alias("table"), signed_hash
        )

    sides = [(stored, -1), (export, 1)]
    hashed_tables = (
        signed_hashes(shop, table, sign)
        for shop, sign in sides
        for table in CONTENT_TABLES
    )
    grouped = reduce(DataFrame.union, hashed_tables).groupBy("orders_id", "table")
    return (
        grouped.agg(F.sum("term").alias("balance"))
        .where("balance != 0")
        .drop("balance")
    )
