"""Resend orders that an operator requested or that failed in either printer feed."""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, struct, when

from tillroll.operators.receipts import ORDER_FIELDS
from tillroll.operators.requests import with_order_ids
from tillroll.operators.results import ARRIVAL_KEY, ARRIVAL_KEY_TYPE, last_reports
from tillroll.plans.dispatch import (
    RETRIED_FAILURES,
    is_awaiting_print,
    reprint_changes,
    sent_headers,
)
from tillroll.plans.results import RESULT_TARGETS, apply_posts, posted_reports
from tillroll.plans.state import open_state
from tillroll.settings import DETERMINISTIC_SETTINGS, Settings
from tillroll.sources.schemas import CONTENT_TABLES
from tillroll.sources.shop import Shop, Source
from tillroll.sources.store import Append, Store, Upsert, Version
from tillroll.sources.workspace import materialize, scratch_scope

# Tracks each order's latest request and latest raw payload error already handled by a retry.
RETRIED_CAUSES = "retried_causes"

_RETRY_CAUSE_COLUMNS = ("request_id", "posted_error", "split_error")


def resend(
    store: Store, inbox: Shop, settings: Settings, named_only: bool = False
) -> DataFrame:
    """Retry the orders requested in `inbox` and, unless `named_only` is set, the failed orders.

    Each candidate gets an `outcome`: 'printed' if either feed or the register records a print,
    'not_retryable' if it is not awaiting print, 'already_retried' if there has been no new request
    or error since its last retry, and otherwise 'retried', with the new receipt's amounts.
    """
    settings = replace(settings.pinned(), allow_reprint=True)
    batch = store.begin("retry")
    candidates = materialize(_retry_candidates(batch.base, inbox, settings, named_only))
    retried = candidates.where(col("outcome") == "retried")
    failures = inbox.results.join(
        retried.select("split_error.*"), list(ARRIVAL_KEY), "left_semi"
    )
    with scratch_scope(store.spark):
        changes = {
            **reprint_changes(retried, batch.base, settings),
            RETRIED_CAUSES: Upsert(
                retried.select("orders_id", "request_id", "posted_error")
            ),
            RETRIED_FAILURES: Append(
                failures.select("orders_id", *ARRIVAL_KEY, "errorcode")
            ),
        }
        published = batch.write(changes).publish()
    return candidates.join(sent_headers(published), "orders_id", "left").select(
        "orders_id", "chosen_by", "outcome", "step", "total", "card", "cash"
    )


def retry_unprinted_orders(
    spark: SparkSession,
    source: Source,
    settings: Settings = DETERMINISTIC_SETTINGS,
    state_dir: str | None = None,
    named_only: bool = False,
) -> DataFrame:
    """Apply the raw payloads, then resend requested and failed orders that have not printed."""
    store = open_state(
        spark, source, state_dir, attach=[*RESULT_TARGETS, *CONTENT_TABLES]
    )
    inbox = Shop.open(spark, source)
    apply_posts(store, inbox.payloads, settings)
    return resend(store, inbox, settings, named_only)


def _retry_candidates(
    state: Version, inbox: Shop, settings: Settings, named_only: bool
) -> DataFrame:
    """Return the stored orders that have a retry cause, with their latest causes and `outcome`."""
    shop = state.shop()
    retried_causes = state.read_or_empty(
        RETRIED_CAUSES,
        f"orders_id bigint, request_id bigint, posted_error {ARRIVAL_KEY_TYPE}",
    )
    retried_failures = state.read_or_empty(
        RETRIED_FAILURES, "orders_id bigint, payload_id bigint, pos int"
    )
    event_sources = [
        with_order_ids(inbox.requests).where("orders_id != 0"),
        posted_reports(state).withColumnRenamed("last_error", "posted_error"),
        last_reports(inbox.results).withColumnRenamed("last_error", "split_error"),
        shop.register.selectExpr("orders_id", "true AS registered"),
        retried_causes.withColumnsRenamed(
            {cause: f"answered_{cause}" for cause in _RETRY_CAUSE_COLUMNS}
        ),
        retried_failures.select(
            "orders_id", struct(*ARRIVAL_KEY).alias("answered_split_error")
        ),
    ]
    events = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), event_sources
    )
    latest_values = [
        F.max(name).alias(name) for name in events.drop("orders_id").columns
    ]

    def is_new(cause: str) -> Column:
        last_handled = col(f"answered_{cause}")
        return coalesce(col(cause) > last_handled, col(cause).isNotNull())

    is_requested = col("request_id").isNotNull()
    has_failed = coalesce("posted_error", "split_error").isNotNull()
    outcome = (
        when(col("last_print").isNotNull() | col("registered"), "printed")
        .when(~is_awaiting_print(settings).eqNullSafe(True), "not_retryable")
        .when(greatest(*map(is_new, _RETRY_CAUSE_COLUMNS)), "retried")
        .otherwise("already_retried")
    )
    return (
        events.groupBy("orders_id")
        .agg(*latest_values)
        .where(is_requested if named_only else is_requested | has_failed)
        .join(shop.orders.select(*ORDER_FIELDS, "invoice_dokument"), "orders_id")
        .select(
            *ORDER_FIELDS,
            *(
                greatest(cause, f"answered_{cause}").alias(cause)
                for cause in _RETRY_CAUSE_COLUMNS
            ),
            when(is_requested, "request").otherwise("failure").alias("chosen_by"),
            outcome.alias("outcome"),
        )
    )
