"""Read and write receipt XML exports: UTF-8 text files with one `receipt` element per line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    left,
    length,
    lit,
    monotonically_increasing_id,
    substring_index,
    when,
)

from tillroll.operators.documents import ReceiptXml
from tillroll.operators.ranges import range_index

# `monotonically_increasing_id` stores the row number within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 1 << 33


def write_receipt_files(
    receipts: ReceiptXml, folder: str, boundaries: Sequence[int]
) -> None:
    """Write receipts to a new folder, sorted by `orders_id` and split into files at `boundaries`.

    Long receipts are never assembled in memory. Their chunks are sorted, which can spill to disk,
    and written directly. In that case newlines separate the lines rather than terminate them.
    """

    def partition_and_sort(df: DataFrame, *secondary_sort_cols: str) -> DataFrame:
        partitioned_df = df.repartitionById(
            len(boundaries) + 1, range_index(col("orders_id"), boundaries)
        )
        return partitioned_df.sortWithinPartitions("orders_id", *secondary_sort_cols)

    if receipts.long is None:
        partition_and_sort(receipts.short).select("xml").write.text(
            folder, lineSep="\n"
        )
        return
    chunks_df = receipts.long.union(receipts.short.select("orders_id", lit(0), "xml"))
    is_first_row = monotonically_increasing_id() % _ROWS_PER_PARTITION == 0
    line_feed = when(is_first_row, "").when(col("chunk") > 0, "").otherwise("\n")
    # The text writer always appends a separator, so strip each chunk's final ">" and use that.
    trimmed_chunk = left("piece", length("piece") - 1)
    lines_df = partition_and_sort(chunks_df, "chunk").select(
        concat(line_feed, trimmed_chunk)
    )
    lines_df.write.text(folder, lineSep=">")


def read_receipt_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export as (`orders_id`, `xml`) rows. The ID is each receipt's first attribute."""
    order_id = substring_index(substring_index("value", '"', 2), '"', -1).cast("long")
    lines_df = spark.read.text(folder, lineSep="\n")
    return lines_df.select(order_id.alias("orders_id"), col("value").alias("xml"))
