"""Report on receipts invalidated by order changes made after printing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tillroll.functions.columns import explode_rows
from tillroll.functions.text import is_unset
from tillroll.operators.groups import Groups
from tillroll.operators.orders import FEED_FIELDS
from tillroll.operators.pricing import tender_type
from tillroll.settings import DETERMINISTIC_SETTINGS, Settings
from tillroll.sources.shop import Shop, Source


def receipts_to_correct(
    spark: SparkSession, source: Source, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Find receipts whose order was later cancelled, invoiced, or changed tax ID or tender type.

    Compares the order's latest version with its version as of the first register entry, so
    reverted changes are not reported.
    """
    shop = Shop.open(spark, source)
    register_entries = shop.register.select(
        "orders_id", "receipts_nr", "receipts_date_generated"
    )
    version = struct("change_id", *FEED_FIELDS)
    as_of_print = when(col("changed_at") <= col("receipts_date_generated"), version)
    old, new = col("old"), col("new")

    def is_cancelled(order: Column) -> Column:
        return order["orders_status"].eqNullSafe(settings.cancelled_status)

    def get_tax_id(order: Column) -> Column:
        return when(is_unset(order["customers_nip"]), "").otherwise(
            order["customers_nip"]
        )

    def get_tender_type(order: Column) -> Column:
        return tender_type(order["payment_method"], settings)

    def build_finding(reason: str, field: str, condition: Column) -> tuple[Column, ...]:
        return (
            condition,
            lit(reason),
            old[field].cast("string"),
            new[field].cast("string"),
        )

    is_newly_invoiced = (old["invoice_dokument"] == 0) & (new["invoice_dokument"] != 0)
    findings = explode_rows(
        build_finding(
            "cancelled", "orders_status", is_cancelled(new) & ~is_cancelled(old)
        ),
        build_finding("invoice", "invoice_dokument", is_newly_invoiced),
        build_finding("tax_id", "customers_nip", get_tax_id(old) != get_tax_id(new)),
        build_finding(
            "tender", "payment_method", get_tender_type(old) != get_tender_type(new)
        ),
    )
    return (
        Groups.of(shop.changes, "orders_id")
        .lookup(register_entries)
        .summarize(
            ["receipts_nr"],
            F.max(as_of_print).alias("old"),
            F.max(version).alias("new"),
        )
        .where(old["change_id"] < new["change_id"])
        .select("*", findings.alias("applies", "reason", "old_value", "new_value"))
        .where("applies")
        .select(
            "orders_id",
            "reason",
            "receipts_nr",
            "old_value",
            "new_value",
            "new.change_id",
        )
    )
