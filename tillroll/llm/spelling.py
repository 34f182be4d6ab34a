"""Group spelling variants by mapping rare words to a much more frequent word at edit distance 1.

One edit changes a word's letter-count vector by an L1 distance of at most two: a substitution
removes one letter and adds another, and a deletion removes one. Each word length therefore has a
k-d tree over those vectors, queried by words of that length and words one letter longer.

The top of each tree is built from a bounded sample and only partitions the work: each word is
indexed in the one cell that contains it and queries the cells whose bounding box is in range. A
task builds the subtree for its cell, searches it, and verifies the letter order of the candidates.
The result is exact and does not depend on the sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    struct,
    translate,
    when,
    xxhash64,
)

from tillroll.functions.columns import explode_rows, column_named
from tillroll.llm.letter_tree import (
    LetterTree,
    LetterBitPlanes,
    WordIndex,
    to_code_points,
)
from tillroll.llm.spreading import broadcast_if_small, uncoalesced
from tillroll.operators.groups import lookup
from tillroll.sources.workspace import materialize

# ASCII letters and the upper quarter of Latin-1, for use inside a regex character class.
LATIN_LETTERS = "A-Za-zÀ-ÿ"

# A word's role in a cell: indexed member, query from the same cell, or query from another cell.
_MEMBER, _RESIDENT, _VISITOR = range(3)
_ROUTED_SCHEMA = "word string, n long, length long, cell long, role long"
_PAIRS_SCHEMA = "word string, n long, near string, near_n long"

# Maps each word length to the bit planes and the routing tree built on them.
RoutingTrees = dict[int, tuple[LetterBitPlanes, LetterTree]]


@dataclass(frozen=True)
class TreeSettings:
    """Partitioning settings for the search. They do not affect the result.

    Routing trees are built from a sample of about `sample_letters` letters in total. Each task
    indexes at most about `cell_letters` letters and handles four times as many in queries.
    """

    sample_letters: int = 1 << 20
    cell_letters: int = 1 << 18


def letter_runs(
    docs: DataFrame,
    min_length: int = 1,
    letters: str = LATIN_LETTERS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one (ID, `word`) row per maximal run of at least `min_length` letters.

    Only A-Z is lowercased, and texts are never truncated. Null and empty texts produce no rows,
    and duplicate input rows produce duplicate output.
    """
    pattern = lit(f"[{letters}]{{{min_length},}}")
    runs = explode(regexp_extract_all(column_named(text_column), pattern, 0))
    is_ascii = octet_length("run") == F.length("run")
    word = when(is_ascii, lower("run")).otherwise(
        translate("run", ascii_uppercase, ascii_lowercase)
    )
    return docs.select(column_named(id_column).alias("id"), runs.alias("run")).select(
        col("id").alias(id_column), word.alias("word")
    )


def spelling_variants(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    dominance: float = 5,
    settings: TreeSettings = TreeSettings(),
    word_column: str = "word",
) -> DataFrame:
    """Return one row per `word` with at least `min_length` letters and count `n` >= `min_count`.

    `n_near` counts the words one code point insertion, deletion or substitution away. The most
    frequent of them, with ties broken by code point order, is the word's `form` if its count
    `form_n` is at least `dominance` times `n`; otherwise both are null. `root` is the last word in
    the chain of forms.

    Each input row is one occurrence, so duplicates count. Null and empty words are ignored, words
    are never truncated, and empty input produces empty output.
    """
    if dominance <= 1:
        raise ValueError(
            "a form must be commoner than its variants, so dominance must exceed 1"
        )
    counts = materialize(
        occurrences.select(column_named(word_column).alias("word"))
        .where(F.length("word") >= max(min_length, 1))
        .groupBy("word")
        .agg(count("*").alias("n"))
        .where(col("n") >= min_count)
    )
    symmetric_pairs = explode_rows(("word", "near", "near_n"), ("near", "word", "n"))
    most_frequent = F.min(struct((-col("near_n")).alias("rank"), "near"))
    neighbours = (
        find_one_edit_pairs(counts, settings)
        .select(symmetric_pairs.alias("word", "near", "near_n"))
        .groupBy("word")
        .agg(count("*").alias("n_near"), most_frequent.alias("best"))
    )
    is_dominant = -col("best.rank") >= dominance * col("n")
    words = materialize(
        counts.join(neighbours, "word", "left").select(
            "word",
            when(is_dominant, col("best.near")).alias("form"),
            "n",
            coalesce("n_near", lit(0)).alias("n_near"),
            when(is_dominant, -col("best.rank")).alias("form_n"),
        )
    )
    return words.join(_resolve_roots(words), "word", "left").select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def find_one_edit_pairs(
    counts: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Return each pair of words at edit distance 1 once, as `word`, `n`, `near` and `near_n`.

    `counts` is a materialized table of distinct, non-empty words and their counts `n`. A word's
    matches are bounded by its number of possible edits, however many words share its letters.
    """
    route = partial(_route_words, _build_routing_trees(counts, settings))
    routed = materialize(counts.select("word", "n").mapInArrow(route, _ROUTED_SCHEMA))
    # No plane separates anagrams and the sample is bounded, so a cell may need several tasks.
    is_member = col("role") == _MEMBER
    load = col("length") / settings.cell_letters
    slice_counts = (
        routed.groupBy("length", "cell")
        .agg(
            ceil(count_if(is_member) * least(load, lit(1))).alias("member_slices"),
            ceil(count_if(~is_member) * least(load / 4, lit(1))).alias("query_slices"),
        )
        .where("member_slices > 0")
    )
    n_salts = when(is_member, col("member_slices")).otherwise(col("query_slices"))
    n_replicas = col("member_slices") + col("query_slices") - n_salts
    tile = when(is_member, array("own", "other")).otherwise(array("other", "own"))
    return (
        routed.join(broadcast_if_small(materialize(slice_counts)), ["length", "cell"])
        .withColumn("own", pmod(xxhash64("word"), n_salts))
        .withColumn("other", explode(sequence(lit(0), n_replicas - 1)))
        .select(*routed.columns, tile.alias("tile"))
        .transform(uncoalesced, "length", "cell", "tile")
        .groupBy("length", "cell", "tile")
        .applyInArrow(_search_tile, _PAIRS_SCHEMA)
    )


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Find the `root` of each word with a form by pointer jumping, halving each path per pass."""
    roots = words.where("form IS NOT NULL").select("word", col("form").alias("root"))
    while True:
        joined = materialize(
            lookup(roots, roots.toDF("root", "further"), "root", "left")
        )
        if joined.where("further IS NOT NULL").isEmpty():
            return roots
        roots = joined.select("word", coalesce("further", "root").alias("root"))


def _build_routing_trees(counts: DataFrame, settings: TreeSettings) -> RoutingTrees:
    (n_letters,) = counts.agg(F.sum(F.length("word"))).first()
    sample_fraction = min(1.0, settings.sample_letters / (n_letters or 1))
    is_sampled = pmod(xxhash64("word", "n"), lit(2**40)) < 2**40 * sample_fraction
    trees = {}
    for length, _, words in _group_by_length(
        counts.where(is_sampled).select("word").toArrow()["word"]
    ):
        leaf_size = max(1.0, sample_fraction * settings.cell_letters / length)
        if len(words) > leaf_size:
            planes = LetterBitPlanes.of(words)
            trees[length] = planes, LetterTree.grow(
                planes.points(words), leaf_size, tight=False
            )
    return trees


def _route_words(
    tops: RoutingTrees, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each word as a member of its own cell and as a query for every cell it must search."""

    def find_cells(
        words: np.ndarray, length: int, max_added: int, max_removed: int
    ) -> np.ndarray:
        if length not in tops:
            return np.array([np.arange(len(words)), np.zeros(len(words), np.int64)])
        planes, tree = tops[length]
        return np.array(tree.search(planes.points(words), max_added, max_removed))

    for batch in batches:
        for length, row_indices, words in _group_by_length(batch["word"]):
            own_cells = find_cells(words, length, 0, 0)
            substitution_cells = find_cells(words, length, 1, 1)
            # Substitution is symmetric, so only the lower-numbered cell queries the other.
            is_higher_cell = (
                substitution_cells[1]
                > own_cells[1, np.argsort(own_cells[0])][substitution_cells[0]]
            )
            for (word_indices, cell_ids), target_length, role in [
                (own_cells, length, _MEMBER),
                (own_cells, length, _RESIDENT),
                (substitution_cells[:, is_higher_cell], length, _VISITOR),
                (find_cells(words, length - 1, 0, 1), length - 1, _VISITOR),
            ]:
                routing_columns = (
                    np.full(len(cell_ids), target_length),
                    cell_ids,
                    np.full(len(cell_ids), role),
                )
                names = [*batch.column_names, "length", "cell", "role"]
                yield pa.record_batch(
                    [*batch.take(row_indices[word_indices]).columns, *routing_columns],
                    names=names,
                )


def _search_tile(tile: pa.Table) -> pa.Table:
    length = tile["length"][0].as_py()
    roles = tile["role"].to_numpy()
    counts = tile.select(["word", "n"])
    members = counts.filter(roles == _MEMBER)
    queries = counts.filter(roles != _MEMBER)
    matches = [np.zeros((2, 0), np.int64)]
    if len(members):
        member_words = to_code_points(members["word"], length)
        query_groups = list(_group_by_length(queries["word"]))
        index = WordIndex(
            member_words,
            LetterBitPlanes.of(member_words, *(words for *_, words in query_groups)),
        )
        for _, row_indices, words in query_groups:
            matches += [
                np.array([row_indices[word_idx], member_idx])
                for word_idx, member_idx in index.one_edit_from(words)
            ]
    query_idx, member_idx = np.hstack(matches)
    word = queries.take(query_idx)
    neighbour = members.take(member_idx)
    # Words in the same cell match in both directions, so emit only the pair in sorted order.
    should_emit = pc.or_(
        roles[roles != _MEMBER][query_idx] == _VISITOR, pc.less(word[0], neighbour[0])
    )
    pairs = pa.table(
        [*word.columns, *neighbour.columns], names=["word", "n", "near", "near_n"]
    )
    return pairs.filter(should_emit)


def _group_by_length(words: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (length, row indices, code points) for each distinct word length."""
    lengths = pc.utf8_length(words).to_numpy()
    for length in np.unique(lengths).tolist():
        row_indices = np.flatnonzero(lengths == length)
        yield length, row_indices, to_code_points(words.take(row_indices), length)
