"""Recover parseable results from printer payloads that could not be applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.operators.groups import lookup
from tillroll.operators.payloads import all_readable_results
from tillroll.operators.results import is_printed
from tillroll.operators.selection import OrderFilter
from tillroll.sources.shop import Shop, Source
from tillroll.sources.store import Replace, Store
from tillroll.sources.workspace import materialize, scratch_scope

# Recovered results, stored for manual review only. They are never applied.
SALVAGED_RESULTS = "salvaged_results"


def salvage_printer_results(
    spark: SparkSession, source: Source, state_dir: str | None = None
) -> DataFrame:
    """Store and return the parseable results from malformed or incorrectly nested payloads.

    `unrecorded_print` flags a print of a known order missing from both feeds and the register.
    """
    batch = Store(spark, state_dir).begin("salvage")
    shop = batch.base.shop(fallback=Shop.open(spark, source))
    with scratch_scope(spark):
        parsed = materialize(all_readable_results(shop.payloads))
        salvaged = parsed.where(col("cause").isNotNull())
        restrict_to_salvaged = OrderFilter.of(
            salvaged.where(is_printed())
        ).restrict_to_batch
        posted_ids, split_ids, registered_ids = (
            restrict_to_salvaged(df).select("orders_id")
            for df in (
                parsed.where(col("cause").isNull() & is_printed()),
                shop.results.where(is_printed()),
                shop.register,
            )
        )
        unrecorded = (
            restrict_to_salvaged(shop.orders)
            .selectExpr("orders_id", "true AS unrecorded")
            .join(
                posted_ids.union(split_ids).union(registered_ids).distinct(),
                "orders_id",
                "left_anti",
            )
        )
        flagged = lookup(salvaged, unrecorded, "orders_id", "left").select(
            *salvaged.columns,
            (is_printed() & col("unrecorded").isNotNull()).alias("unrecorded_print"),
        )
        published = batch.write({SALVAGED_RESULTS: Replace(flagged)}).publish()
    return published.read(SALVAGED_RESULTS)
