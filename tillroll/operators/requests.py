"""Resolve user-entered order numbers to orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tillroll.functions.text import leading_integer
from tillroll.operators.groups import lookup


def requested_orders(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the orders matching the distinct requested IDs. ID 0 is treated as missing."""
    requested_ids_df = with_order_ids(requests).select("orders_id").distinct()
    return (
        orders.where(col("orders_id") != 0)
        .join(requested_ids_df, "orders_id")
        .to(orders.schema)
    )


def resolve_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Left join the requests to `responses` by order ID and add each request's `outcome`."""
    outcome = (
        when(col("orders_id") == 0, "missing_id")
        .when(col("outcome").isNull(), "not_found")
        .otherwise(col("outcome"))
    )
    lookup_df = responses.withColumn("outcome", lit("ok"))
    return lookup(with_order_ids(requests), lookup_df, "orders_id", "left").select(
        "request_id",
        "orders_id",
        outcome.alias("outcome"),
        *responses.drop("orders_id").columns,
    )


def with_order_ids(requests: DataFrame) -> DataFrame:
    """Return each request's ID and its parsed order ID."""
    return requests.select(
        "request_id", leading_integer(col("order_id")).alias("orders_id")
    )
