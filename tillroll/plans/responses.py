"""Render responses to the printer's polling requests from the sent receipts.

Responses are built from the stored receipts rather than from the orders, so a lost response can be
replayed verbatim instead of leaving its orders stuck in the sent status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    floor,
    lit,
    octet_length,
    pmod,
    when,
)

from tillroll.operators.documents import (
    collect_ordered,
    receipts_xml,
    response_document,
)
from tillroll.operators.groups import Groups
from tillroll.plans.dispatch import DISPATCH_INPUTS, SENT_ITEMS, SENT_RECEIPTS, dispatch
from tillroll.plans.state import open_state
from tillroll.settings import DETERMINISTIC_SETTINGS, Settings
from tillroll.sources.shop import Source
from tillroll.sources.store import Version


def printer_responses(
    state: Version,
    settings: Settings,
    after_version: int = 0,
    page_ids: int = 1000,
    page_bytes: int = 8 << 20,
) -> DataFrame:
    """Paginate receipts sent after `after_version` into documents to serve by `version`, `page`.

    A page covers `page_ids` consecutive order IDs (change IDs for receipts from the change feed),
    which bounds its size without a global row number. Within that range, a receipt that takes the
    cumulative size past a multiple of `page_bytes` starts a new page, keyed by its own ID, so no
    page exceeds that size by more than its first receipt. Returns a single empty page if there are
    no receipts.
    """

    def read_sent(table: str) -> DataFrame:
        df = state.read(table).where(col("version") > after_version)
        return df.withColumn("handover", concat_ws(":", "version", "orders_id"))

    if SENT_RECEIPTS not in state or read_sent(SENT_RECEIPTS).isEmpty():
        return state.spark.range(1, numPartitions=1).select(
            lit(state.number).cast("long").alias("version"),
            col("id").alias("page"),
            col("id").alias("n_receipts"),
            response_document(lit("")).alias("document"),
        )
    headers, items = (
        Groups.of(read_sent(table), "handover") for table in (SENT_RECEIPTS, SENT_ITEMS)
    )
    sort_key = coalesce("change_id", "orders_id")
    running_window = Window.partitionBy("version", "first_id").orderBy("place")
    page = when(col("part") == 0, col("first_id")).otherwise(F.min("place"))
    return (
        receipts_xml(headers, items, settings)
        .whole()
        .withColumns(
            {"first_id": sort_key - pmod(sort_key, page_ids), "place": sort_key}
        )
        .withColumn(
            "part", floor(F.sum(octet_length("xml")).over(running_window) / page_bytes)
        )
        .groupBy("version", "first_id", "part")
        .agg(
            page.alias("page"),
            count("*").alias("n_receipts"),
            response_document(collect_ordered("xml", "place")).alias("document"),
        )
        .drop("first_id", "part")
    )


def dispatch_responses(
    spark: SparkSession,
    source: Source,
    settings: Settings = DETERMINISTIC_SETTINGS,
    state_dir: str | None = None,
) -> DataFrame:
    """Dispatch all eligible orders and return the complete XML documents for the printer."""
    store = open_state(spark, source, state_dir, attach=DISPATCH_INPUTS)
    previous_version = store.latest().number
    dispatch(store, settings)
    return printer_responses(store.latest(), settings, after_version=previous_version)
