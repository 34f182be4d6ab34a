"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Two sets that meet the threshold t differ in at most d elements, where d is (1 - t) / t times the
smaller set's size, so their parity sketches differ in at most d bits. When split into more than d
segments, the sketches must match on at least one, which reduces the search to an equi-join. Sets
are sketched per size band, and each pair is joined in the band of its smaller set.

Sketches have more segments than this bound requires. Each document can therefore drop those most
frequent in the corpus, which prevents shared boilerplate from generating candidate pairs.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    flatten,
    length,
    map_from_arrays,
    max_by,
    row_number,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tillroll.functions.columns import column_named
from tillroll.llm.batches import (
    make_list_array,
    map_texts,
    counts_to_offsets,
    counts_to_row_indices,
    ranges,
    row_sums,
    splitmix64,
    make_struct_array,
)
from tillroll.llm.linking import threshold_to_fraction, find_similarity_components
from tillroll.llm.parity import segment_digests
from tillroll.llm.shingles import Words, shingle_set
from tillroll.llm.spreading import broadcast_if_small, with_group_aggregates
from tillroll.llm.tables import select_texts_with_ids, materialize_step
from tillroll.operators.groups import Groups
from tillroll.operators.groups import lookup
from tillroll.sources.workspace import materialize

# The low bits of a join key hold its size band.
_BAND_MASK = 63
_SKETCH_SCHEMA = (
    "size long, digest struct<plain: long, scrambled: long>,"
    " bands array<struct<band: long, spare: long, keys: array<long>>>"
)


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents into connected components by the Jaccard similarity of their shingle sets.

    Returns one row per document ID with `n_shingles`, `class_id` (the smallest ID with an identical
    set) and `component_id` (the smallest ID in its component). There are no false negatives, and
    the threshold is inclusive.

    Texts that are null or contain no words have no shingles and match nothing. Texts are never
    truncated. IDs must be integers, and rows with a null ID are ignored. For duplicate IDs, the
    text with the most shingles is used. Empty input produces empty output.
    """
    exact_threshold = threshold_to_fraction(threshold)
    texts = select_texts_with_ids(docs, id_column, text_column)
    sketch = map_texts(
        col("text"),
        partial(sketch_texts, shingle_words, exact_threshold),
        _SKETCH_SCHEMA,
    )
    sketches = materialize(
        texts.select("id", "version", sketch.alias("sketch")).select(
            "id", "version", "sketch.*"
        )
    )
    classes = materialize(_assign_equivalence_classes(sketches))
    representatives = classes.where("id = class_id")

    def load_sets(ids: DataFrame) -> DataFrame:
        return (
            texts.join(broadcast_if_small(ids), "id", "left_semi")
            .select(
                "id",
                "version",
                shingle_set(col("text"), shingle_words).alias("shingles"),
            )
            .join(representatives, ["id", "version"], "left_semi")
            .dropDuplicates(["id", "version"])
            .select("id", "shingles")
        )

    components = materialize(
        find_similarity_components(
            _select_rare_segments(sketches, representatives), load_sets, exact_threshold
        )
    )
    with_min_id = with_group_aggregates(
        components, "component", "id", smallest=(F.min, "id")
    )
    return lookup(
        classes, with_min_id.withColumnRenamed("id", "class_id"), "class_id", "left"
    ).select(
        col("id").alias(id_column),
        col("size").alias("n_shingles"),
        coalesce("smallest", "class_id").alias("component_id"),
        "class_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each `jaccard_components` component.

    All columns are preserved. IDs must be integers; hash other types into a separate column first.
    Rows with a null ID are retained. If a retained ID has several rows, the longest text is kept.
    """
    doc_id = column_named(id_column)
    text = column_named(text_column)
    texts = docs.select(doc_id.alias("doc_id"), text.alias("text")).where(
        "doc_id IS NOT NULL"
    )

    def find_near_duplicates() -> DataFrame:
        components = jaccard_components(texts, shingle_words, threshold)
        return (
            components.where("doc_id != component_id").select("doc_id").toDF(id_column)
        )

    retained_docs = docs.join(
        broadcast_if_small(materialize_step(docs.sparkSession, find_near_duplicates)),
        id_column,
        "left_anti",
    )
    duplicate_ids = materialize(
        texts.groupBy("doc_id")
        .count()
        .where("count > 1")
        .select("doc_id")
        .toDF(id_column)
    )
    columns = [column_named(name) for name in docs.columns]
    if duplicate_ids.isEmpty():
        return retained_docs.select(*columns)
    duplicate_ids = broadcast_if_small(duplicate_ids)
    longest_row = max_by(struct(*columns), struct(length(text), xxhash64(text)))
    deduplicated = (
        retained_docs.join(duplicate_ids, id_column, "left_semi")
        .groupBy(doc_id)
        .agg(longest_row)
    )
    return (
        retained_docs.join(duplicate_ids, id_column, "left_anti")
        .select(*columns)
        .union(deduplicated.toDF("id", "row").select("row.*"))
    )


def _assign_equivalence_classes(sketches: DataFrame) -> DataFrame:
    """Map each ID to the smallest ID with an identical set. Only that representative is joined."""
    rows = sketches.select(
        "id", "size", "version", "digest", "bands.band", "bands.spare"
    )
    largest_sketch = F.max(struct(*rows.columns[1:]))
    documents = (
        rows.groupBy("id").agg(largest_sketch.alias("chosen")).select("id", "chosen.*")
    )
    return with_group_aggregates(documents, "digest", "id", first=(F.min, "id")).select(
        "id",
        "version",
        "size",
        when(col("size") > 0, col("first")).otherwise(col("id")).alias("class_id"),
        map_from_arrays("band", "spare").alias("spare"),
    )


def _select_rare_segments(sketches: DataFrame, representatives: DataFrame) -> DataFrame:
    """Return each document's shared segments, excluding its `spare` most frequent per band.

    This is prefix filtering: the remaining segments, together with the unshared ones, are its
    d + 1 rarest. The rarest segment shared by two similar documents has at most d ranked before it
    in either document, so both retain it.
    """
    segments = sketches.select("id", explode(flatten("bands.keys")).alias("key"))
    with_frequency = (
        Groups.of(segments, "key").with_aggregate("holders", count("*")).rows()
    )
    band = col("key").bitwiseAND(_BAND_MASK)
    frequency_window = Window.partitionBy("id", band).orderBy(desc("holders"), "key")
    return materialize(
        with_frequency.where("holders > 1")
        .join(representatives.select("id", "spare"), "id")
        .withColumn("place", row_number().over(frequency_window))
        .where(col("place") > try_element_at("spare", band))
        .select("key", "id")
    )


def sketch_texts(shingle_words: int, threshold: Fraction, texts: pa.Array) -> pa.Array:
    """Compute each text's shingle set size, set digest, and join keys for each applicable band."""
    hashes, sizes = Words.of(texts).shingle_sets(shingle_words)
    numerator, denominator = threshold.as_integer_ratio()

    def max_distance(smaller_size: np.ndarray) -> np.ndarray:
        return smaller_size * (denominator - numerator) // numerator

    # Band b covers sizes of bit length b. A set is also sketched in the bands of smaller matches.
    max_band, min_band = np.frexp([sizes, -(-sizes * numerator // denominator)])[1]
    n_bands = np.where(sizes > 0, max_band - min_band + 1, 0)
    doc_idx = counts_to_row_indices(n_bands)
    band = ranges(min_band, n_bands)
    max_size = (1 << band) - 1
    n_segments = max_distance(max_size) * 5 // 4 + 16
    n_required = max_distance(np.minimum(sizes[doc_idx], max_size)) + 1

    members = hashes[ranges(counts_to_offsets(sizes)[doc_idx], sizes[doc_idx])]
    digests = segment_digests(members, sizes[doc_idx], n_segments)
    # Treat empty segments as the most frequent, and use them only if too few are non-empty.
    n_surplus = row_sums(digests != 0, n_segments) - n_required
    is_used = (digests != 0) | np.repeat(n_surplus < 0, n_segments)
    keys = (digests ^ splitmix64(ranges(0, n_segments))).view(np.int64)
    keys = keys & ~_BAND_MASK | np.repeat(band, n_segments)
    bands = make_struct_array(
        band=band,
        spare=n_surplus,
        keys=make_list_array(keys[is_used], row_sums(is_used, n_segments)),
    )
    digest = make_struct_array(
        plain=row_sums(hashes, sizes).view(np.int64),
        scrambled=row_sums(splitmix64(hashes), sizes).view(np.int64),
    )
    return make_struct_array(
        size=sizes, digest=digest, bands=make_list_array(bands, n_bands)
    )
