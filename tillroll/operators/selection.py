"""Select the orders to process and prune reads of the other tables to those orders."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, lit, log2, signum

from tillroll.operators.bloom import BloomFilter
from tillroll.operators.ranges import range_boundaries
from tillroll.session import broadcast_threshold, byte_setting
from tillroll.settings import Settings
from tillroll.sources.shop import Shop

# Session config key for the maximum size of a batch's Bloom filter, in bytes. Defaults to a multiple
# of the broadcast threshold: roughly the size of a hash table of IDs right at that threshold.
BLOOM_BYTES_SETTING = "spark.tillroll.bloomFilterBytes"

_BLOOM_THRESHOLDS = 4
_ID_BYTES = 8
_PUSHED_RANGES = 8
_BANDS_PER_DOUBLING = 16


def requires_receipt() -> Column:
    """Return whether an order gets a receipt rather than an invoice. A null flag means neither."""
    return col("invoice_dokument") == 0


def is_eligible(settings: Settings) -> Column:
    """Return whether an order is in the ready status and requires a receipt."""
    return (col("orders_status") == settings.ready_status) & requires_receipt()


def eligible_orders(orders: DataFrame, settings: Settings) -> DataFrame:
    """Return the orders eligible for the next dispatch."""
    return orders.where(is_eligible(settings))


@dataclass(frozen=True)
class OrderFilter:
    """A shuffle-free pre-filter for a batch of orders. False positives are possible.

    A batch is usually a small fraction of all orders. Its ID ranges are pushed down to the scans
    to skip row groups, and its IDs are broadcast if their size, estimated from the count, fits the
    broadcast threshold. Larger batches broadcast a size-limited Bloom filter, or use only the
    ranges if that does not fit either. The caller's join removes the false positives.
    """

    ids: DataFrame
    size: int
    ranges: list[tuple[int, int]]
    # Bloom filters cached by size limit, so that all tables reuse the same filter.
    _blooms: dict[int, BloomFilter | None] = field(default_factory=dict, repr=False)

    @classmethod
    def of(cls, orders: DataFrame) -> OrderFilter:
        """Build a filter, computing the batch size and ID ranges in one job over `orders_id`."""
        order_id = col("orders_id")
        ids_df = orders.select(order_id).where(order_id.isNotNull())
        # Bucket IDs on a logarithmic scale: about 2,000 buckets cover every 64-bit ID.
        magnitude = log2(F.abs(order_id.cast("double")) + 1)
        bucket = floor(signum(order_id) * magnitude * _BANDS_PER_DOUBLING)
        bucket_stats = (
            ids_df.groupBy(bucket)
            .agg(F.min(order_id), F.max(order_id), F.count("*"))
            .collect()
        )
        id_ranges = sorted((low, high) for _, low, high, _ in bucket_stats)
        return cls(
            ids_df,
            sum(count for *_, count in bucket_stats),
            _coalesce_ranges(id_ranges),
        )

    def restrict_to_batch(self, df: DataFrame) -> DataFrame:
        """Filter out rows outside the batch as far as possible without a shuffle."""
        range_predicates = (
            col("orders_id").between(low, high) for low, high in self.ranges
        )
        pruned_df = df.where(reduce(or_, range_predicates, lit(False)))
        threshold = broadcast_threshold(df.sparkSession)
        if self.size * _ID_BYTES <= threshold:
            ids_df = broadcast(self.ids.toDF("wanted_id"))
            return pruned_df.join(
                ids_df, col("orders_id") == col("wanted_id"), "left_semi"
            )
        max_bytes = byte_setting(
            df.sparkSession, BLOOM_BYTES_SETTING, _BLOOM_THRESHOLDS * threshold
        )
        if max_bytes not in self._blooms:
            self._blooms[max_bytes] = BloomFilter.of(self.ids, self.size, max_bytes)
        return (
            bloom.keep(pruned_df, "orders_id")
            if (bloom := self._blooms[max_bytes])
            else pruned_df
        )

    def cuts(self, orders_per_range: int) -> list[int]:
        """Return boundary IDs splitting the batch into ranges of about `orders_per_range` orders."""
        return range_boundaries(
            self.ids, "orders_id", -(-self.size // orders_per_range)
        )

    def narrow(self, shop: Shop) -> Shop:
        """Return a view of the shop with this filter applied to every table."""
        return Shop(lambda table: self.restrict_to_batch(shop.table(table)))


def _coalesce_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted, disjoint ranges into at most `_PUSHED_RANGES`, split at the widest gaps."""
    if not ranges:
        return []
    gaps = [(left[1], right[0]) for left, right in pairwise(ranges)]
    widest_gaps = sorted(gaps, key=lambda gap: gap[1] - gap[0], reverse=True)[
        : _PUSHED_RANGES - 1
    ]
    lower_bounds = sorted([ranges[0][0], *(gap_end for _, gap_end in widest_gaps)])
    upper_bounds = sorted([ranges[-1][1], *(gap_start for gap_start, _ in widest_gaps)])
    return list(zip(lower_bounds, upper_bounds, strict=True))
