"""Dispatch receipts to the printer and record each dispatch.

Receipts, statuses and history rows are published atomically as one version. An order is therefore
never marked as sent without its receipt being stored, and never sent twice by concurrent runs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by

from tillroll.functions.times import timestamp_literal
from tillroll.operators import history, orders
from tillroll.operators.pricing import HEADER_COLUMNS
from tillroll.operators.receipts import ORDER_FIELDS, Receipts
from tillroll.operators.results import (
    ARRIVAL_KEY,
    is_terminal,
    is_error,
    is_printed,
    latest_result,
)
from tillroll.operators.selection import eligible_orders, requires_receipt
from tillroll.plans.ledger import FEED_POSITIONS, sent_positions
from tillroll.plans.receipts import WITH_REPRINTS
from tillroll.plans.state import split_by_layout, open_state
from tillroll.settings import DETERMINISTIC_SETTINGS, Settings
from tillroll.sources.schemas import HISTORY, ORDERS, PRODUCTS, TOTALS
from tillroll.sources.shop import Shop, Source
from tillroll.sources.store import Append, Change, Replace, Store, Upsert, Version
from tillroll.sources.workspace import materialize, create_empty_df, scratch_scope

# All dispatched receipts. Headers and items join on `version` and `orders_id`.
SENT_RECEIPTS = "sent_receipts"
SENT_ITEMS = "sent_items"
# Failures already retried, tracked so that none is retried twice.
RETRIED_FAILURES = "retried_failures"
# Run timestamps for which `dispatch_history` has logged the pending orders.
LOGGED_RUNS = "logged_runs"

DISPATCH_INPUTS = (ORDERS, PRODUCTS, TOTALS, HISTORY)


def receipt_output_changes(
    headers: DataFrame, lines: DataFrame, version: int
) -> dict[str, Change]:
    """Build the appends that store receipts. `change_id` is null unless the feed triggered one."""
    version_column = lit(version).cast("long").alias("version")
    if "change_id" not in headers.columns:
        headers = headers.withColumn("change_id", lit(None).cast("long"))
    return {
        SENT_RECEIPTS: Append(
            headers.select(version_column, "change_id", *HEADER_COLUMNS, "n_items")
        ),
        SENT_ITEMS: Append(lines.select(version_column, "*")),
    }


def non_empty_receipt_parts(
    parts: Sequence[tuple[DataFrame, Shop]], settings: Settings
) -> list[Receipts]:
    """Build receipts for each non-empty (orders, shop) pair, or for the first if all are empty."""
    receipts = [Receipts.of(orders_df, shop, settings) for orders_df, shop in parts]
    return [part.settled() for part in receipts if part.batch.size] or receipts[:1]


def union_parts(
    parts: Sequence[Receipts], get_df: Callable[[Receipts], DataFrame]
) -> DataFrame:
    """Apply `get_df` to each part and union the results by column name."""
    return reduce(DataFrame.unionByName, map(get_df, parts))


def dispatch_changes(
    pending_df: DataFrame, parts: Sequence[Receipts], state: Version, settings: Settings
) -> dict[str, Change]:
    """Build the table changes for a dispatch: receipts, items, statuses, history and ledger."""
    return {
        **_output_changes_for_parts(parts, state),
        ORDERS: Upsert(orders.mark_dispatched(pending_df, settings)),
        HISTORY: Append(history.dispatch_history(pending_df, settings)),
        FEED_POSITIONS: Upsert(
            union_parts(parts, lambda part: sent_positions(state, part.batch))
        ),
    }


def reprint_changes(
    awaiting_df: DataFrame, state: Version, settings: Settings
) -> dict[str, Change]:
    """Build the table changes for a reprint: receipts, items and history.

    The orders go to ready and back to sent within one version, so the reset only appears in their
    history and no other dispatch can pick them up.
    """
    reset_df = history.status_history(
        awaiting_df, settings.ready_status, settings.retry_comment, settings
    )
    return {
        **_output_changes_for_parts(
            non_empty_receipt_parts(split_by_layout(state, awaiting_df), settings),
            state,
        ),
        HISTORY: Append(
            reset_df.unionByName(history.dispatch_history(awaiting_df, settings))
        ),
    }


def _output_changes_for_parts(
    parts: Sequence[Receipts], state: Version
) -> dict[str, Change]:
    headers = union_parts(parts, lambda part: part.headers("n_items"))
    return receipt_output_changes(
        headers, union_parts(parts, Receipts.lines), state.number + 1
    )


def sent_headers(version: Version) -> DataFrame:
    """Return the receipt headers dispatched in the given version."""
    return version.read_written(SENT_RECEIPTS).select(*HEADER_COLUMNS)


def is_awaiting_print(settings: Settings) -> Column:
    """Return whether an order is in the sent status and still requires a receipt."""
    return (col("orders_status") == settings.sent_status) & requires_receipt()


def dispatch(store: Store, settings: Settings) -> DataFrame:
    """Dispatch every order that is ready to print and return the stored headers.

    If no orders are ready, only the orders table is read and nothing is published.
    """
    batch = store.begin("dispatch")
    with scratch_scope(store.spark):
        pending_df = materialize(eligible_orders(batch.base.read(ORDERS), settings))
        parts = non_empty_receipt_parts(
            split_by_layout(batch.base, pending_df), settings
        )
        if not parts[0].batch.size:
            return create_empty_df(store.spark, parts[0].headers().schema)
        version = batch.write(
            dispatch_changes(pending_df, parts, batch.base, settings)
        ).publish()
    return sent_headers(version)


def failed_prints(results: DataFrame) -> DataFrame:
    """Return the orders whose latest attempt failed without printing, with the error code."""
    latest_df = latest_result(
        results.where(is_terminal()), "status", "errorcode"
    ).fillna(0, ["status"])
    return latest_df.where(is_error() & ~is_printed()).drop("status")


def retry(store: Store, results: DataFrame, settings: Settings) -> DataFrame:
    """Resend the failed orders and return the stored headers, each with its latest error code.

    A retry always counts as a reprint, and an order is not retried again until the printer
    reports a new failure.
    """
    settings = replace(settings.pinned(), allow_reprint=True)
    batch = store.begin("retry")
    failures_df = batch.base.not_yet_in(
        RETRIED_FAILURES, failed_prints(results), *ARRIVAL_KEY
    )
    awaiting_df = batch.base.read(ORDERS).where(is_awaiting_print(settings))
    with scratch_scope(store.spark):
        retry_df = materialize(
            awaiting_df.select(*ORDER_FIELDS).join(failures_df, "orders_id")
        )
        changes = {
            **reprint_changes(retry_df, batch.base, settings),
            RETRIED_FAILURES: Append(retry_df.select(*failures_df.columns)),
        }
        version = batch.write(changes).publish()
    errors_df = version.read_written(RETRIED_FAILURES).select("orders_id", "errorcode")
    return sent_headers(version).join(errors_df, "orders_id")


def dispatch_receipts(
    spark: SparkSession,
    source: Source,
    settings: Settings = DETERMINISTIC_SETTINGS,
    state_dir: str | None = None,
) -> DataFrame:
    """Build and store the receipt of every order that is ready, and mark the order as sent."""
    store = open_state(
        spark, source, state_dir, attach=DISPATCH_INPUTS, settings=settings
    )
    return dispatch(store, settings)


def retry_failed_prints(
    spark: SparkSession,
    source: Source,
    settings: Settings = DETERMINISTIC_SETTINGS,
    state_dir: str | None = None,
) -> DataFrame:
    """Requeue every failed print and resend it with its attempt count."""
    store = open_state(spark, source, state_dir, attach=DISPATCH_INPUTS)
    retried_df = retry(store, Shop.open(spark, source).results, settings)
    return retried_df.select("orders_id", "errorcode", "step", "total", "card", "cash")


def resume_dispatch(
    spark: SparkSession,
    source: Source,
    settings: Settings = WITH_REPRINTS,
    state_dir: str | None = None,
    writes_before_stop: int = 2,
) -> DataFrame:
    """Simulate a crash between the writes of a dispatch, then restart it and audit the result.

    Each dispatched order should end up with one receipt, the sent status, and `step` + 1 sent
    entries in its history.
    """
    store = open_state(spark, source, state_dir, attach=DISPATCH_INPUTS)
    aborted_batch = store.begin("dispatch")
    pending_df = eligible_orders(aborted_batch.base.read(ORDERS), settings)
    with scratch_scope(spark):
        parts = non_empty_receipt_parts(
            split_by_layout(aborted_batch.base, pending_df), settings
        )
        changes = dispatch_changes(pending_df, parts, aborted_batch.base, settings)
        aborted_batch.write(dict(islice(changes.items(), writes_before_stop)))

    reopened_store = Store(spark, store.root)
    sent_df = dispatch(reopened_store, settings)
    final_state = reopened_store.latest()
    published_df = (
        final_state.read(SENT_RECEIPTS) if SENT_RECEIPTS in final_state else sent_df
    )
    audit_df = (
        published_df.groupBy("orders_id")
        .agg(
            count("*").alias("n_receipts"),
            max_by("total", "step").alias("total"),
            F.max("step").alias("step"),
        )
        .join(
            final_state.read(ORDERS).select("orders_id", "orders_status"), "orders_id"
        )
    )
    sent_entries_df = history.sent_entries(final_state.read(HISTORY), settings)
    return history.with_entry_count(audit_df, sent_entries_df, "n_sent_rows")


def mark_dispatched(
    spark: SparkSession,
    source: Source,
    settings: Settings = DETERMINISTIC_SETTINGS,
    state_dir: str | None = None,
) -> DataFrame:
    """Write and return the next orders snapshot, with every pending order marked as sent."""
    batch = open_state(spark, source, state_dir, attach=[ORDERS]).begin(
        "mark_dispatched"
    )
    updated_df = orders.mark_dispatched(batch.base.read(ORDERS), settings)
    return batch.write({ORDERS: Replace(updated_df)}).publish().read(ORDERS)


def dispatch_history(
    spark: SparkSession,
    source: Source,
    settings: Settings = DETERMINISTIC_SETTINGS,
    state_dir: str | None = None,
) -> DataFrame:
    """Log every pending order as sent and return the stored history.

    The run timestamp is the idempotency key, so a rerun appends nothing. An earlier timestamp still
    counts as a new run, because the shop's clock goes back when daylight saving time ends.
    """
    settings = settings.pinned()
    store = open_state(spark, source, state_dir, copy=[HISTORY], attach=[ORDERS])
    batch = store.begin("dispatch_history")
    run_df = spark.range(1, numPartitions=1).select(
        timestamp_literal(settings.now()).alias("run_time")
    )
    if (
        LOGGED_RUNS in batch.base
        and batch.base.not_yet_in(LOGGED_RUNS, run_df, "run_time").isEmpty()
    ):
        return batch.base.read(HISTORY)
    entries_df = history.dispatch_history(
        eligible_orders(batch.base.read(ORDERS), settings), settings
    )
    return (
        batch.write({HISTORY: Append(entries_df), LOGGED_RUNS: Append(run_df)})
        .publish()
        .read(HISTORY)
    )
