"""Single entry point for the print cycle commands."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillroll.operators.history import with_entry_count
from tillroll.plans.changes import merge
from tillroll.plans.dispatch import dispatch, retry
from tillroll.plans.preview import preview
from tillroll.plans.refresh import refresh, refresh_pending
from tillroll.plans.resending import resend
from tillroll.plans.results import RESULT_TARGETS, apply_posts
from tillroll.plans.state import open_state
from tillroll.settings import DETERMINISTIC_SETTINGS, Settings
from tillroll.sources.schemas import PRODUCTS, TOTALS
from tillroll.sources.shop import Shop, Source
from tillroll.sources.store import Store

COMMANDS: dict[str, Callable[[Store, Shop, Settings], DataFrame]] = {
    "refresh": lambda store, inputs, _: refresh(store, inputs),
    "refresh-pending": refresh_pending,
    "merge": lambda store, inputs, settings: merge(store, inputs.changes, settings),
    "dispatch": lambda store, _, settings: dispatch(store, settings),
    "results": lambda store, inputs, settings: apply_posts(
        store, inputs.payloads, settings
    ),
    "retry": lambda store, inputs, settings: retry(store, inputs.results, settings),
    "resend": resend,
    "resend-named": lambda store, inputs, settings: resend(
        store, inputs, settings, named_only=True
    ),
    "preview": lambda store, inputs, settings: preview(
        store.latest().shop(), inputs.requests, settings
    ),
}


def run_command(
    command: str, store: Store, inputs: Shop, settings: Settings
) -> DataFrame:
    """Run a command against the latest stored state and return its result.

    `inputs` holds the external data: a newer export, changes, printer payloads, results or requests.
    """
    if command not in COMMANDS:
        raise ValueError(
            f"unknown command {command!r}; choose from {', '.join(COMMANDS)}"
        )
    return COMMANDS[command](store, inputs, settings)


def print_cycle(
    spark: SparkSession,
    source: Source,
    settings: Settings = DETERMINISTIC_SETTINGS,
    state_dir: str | None = None,
) -> DataFrame:
    """Dispatch, apply the printer payloads and dispatch again; return each order's final state."""
    store = open_state(
        spark, source, state_dir, copy=RESULT_TARGETS, attach=[PRODUCTS, TOTALS]
    )
    inputs = Shop.open(spark, source)
    initial_shop = store.latest().shop()
    first_sent_df = run_command("dispatch", store, inputs, settings)
    run_command("results", store, inputs, settings)
    second_sent_df = run_command("dispatch", store, inputs, settings)
    final_shop = store.latest().shop()

    def select_statuses(shop: Shop, alias: str) -> DataFrame:
        return shop.orders.select("orders_id", col("orders_status").alias(alias))

    sent_df = first_sent_df.unionByName(second_sent_df).select(
        "orders_id", lit(True).alias("dispatched")
    )
    outcome_df = (
        select_statuses(initial_shop, "status_before")
        .join(select_statuses(final_shop, "status_after"), "orders_id")
        .join(sent_df, "orders_id", "left")
        .fillna(False, ["dispatched"])
    )
    return with_entry_count(outcome_df, final_shop.history, "n_history").join(
        final_shop.register.select("orders_id", "receipts_nr"), "orders_id", "left"
    )
