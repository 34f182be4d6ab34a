"""Skew-aware operators match the standard ones without sending a hot key to a single task."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lag, lead, row_number

from tests.comparing import assert_same_rows
from tillroll.operators import components
from tillroll.operators.groups import HOT_ROWS_SETTING, Groups, lookup
from tillroll.operators.selection import OrderFilter


@pytest.fixture(scope="module")
def events(spark):
    """Return skewed data with two hot keys, many infrequent keys, and null keys and values."""
    return spark.range(3000).selectExpr(
        "IF(id % 3 = 0, -1, IF(id % 5 = 0, -2, IF(id % 7 = 0, NULL, id % 400))) AS k",
        "hash(id) AS at",
        "IF(id % 4 = 0, NULL, pmod(hash(id, 1), 1000)) AS v",
    )


@pytest.mark.parametrize("hot_rows, hot_keys", [("100", {-1, -2}), ("100000", set())])
def test_group_windows_match_native_windows(events, configured, hot_rows, hot_keys):
    v = col("v")
    window = Window.partitionBy("k").orderBy("at")
    with configured({HOT_ROWS_SETTING: hot_rows}):
        groups = Groups.of(events, "k").ordered_by("at")
    assert set(groups.hot_keys) == hot_keys
    cases = [
        (groups.numbered("x"), row_number().over(window)),
        (groups.with_previous("x", v), lag(v).over(window)),
        (groups.with_next("x", v), lead(v).over(window)),
        (groups.with_running_count("x", v > 500), count_if(v > 500).over(window)),
        (groups.with_running_max("x", v), F.max(v).over(window)),
        (groups.with_aggregate("x", F.sum(v)), F.sum(v).over(Window.partitionBy("k"))),
    ]
    for actual, native_expr in cases:
        assert_same_rows(
            actual.rows(), events.where("k IS NOT NULL").withColumn("x", native_expr)
        )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_matches_native_join(spark, events, how):
    names_df = spark.range(-1, 200).selectExpr("id AS k", "string(id) AS name")
    expected_df = events.where("k IS NOT NULL").join(names_df, "k", how)
    assert_same_rows(lookup(events, names_df, "k", how), expected_df)


@pytest.mark.parametrize("at", ["id", "0"], ids=["distinct rows", "identical rows"])
def test_hot_key_is_distributed_across_slices(spark, at):
    df = spark.range(0, 900_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, -1, id) AS k", f"{at} AS at"
    )
    groups = Groups.of(df, "k").ordered_by("at")
    slice_sizes = [size for _, size in groups.hot.groupBy("_slice").count().collect()]
    assert sum(slice_sizes) == 300_000 and max(slice_sizes) <= 900_000 / 16
    numbered_df = groups.numbered("n").rows().where("k = -1")
    assert numbered_df.agg(count_distinct("n"), F.max("n")).first() == (
        300_000,
        300_000,
    )


def test_order_filter_is_exact_below_broadcast_threshold_and_superset_above(
    spark, configured
):
    batch_ids = [-(2**63), -5, 0, 1, *(3**n for n in range(2, 30)), 2**63 - 1]
    other_ids = [-6, 2, 10, 2**50]
    df = spark.createDataFrame(
        [(n,) for n in [*batch_ids, *other_ids, None]], "orders_id long"
    )
    order_filter = OrderFilter.of(df.where(~col("orders_id").isin(other_ids)))
    assert order_filter.size == len(batch_ids) and len(order_filter.ranges) == 8
    assert_same_rows(order_filter.restrict_to_batch(df), [(n,) for n in batch_ids])
    with configured({"spark.sql.autoBroadcastJoinThreshold": "40b"}):
        matched_ids = {
            row.orders_id for row in order_filter.restrict_to_batch(df).collect()
        }
    assert matched_ids == {*batch_ids, 2, 10}


@pytest.mark.parametrize(
    "threshold, most_others", [("10k", 0.01), ("3k", 0.2), ("2k", None)]
)
def test_bloom_filter_keeps_batch_and_limits_false_positives(
    spark, configured, threshold, most_others
):
    df = spark.range(-100_000, 100_001).toDF("orders_id")
    in_batch = col("orders_id") % 10 == 0
    with configured({"spark.sql.autoBroadcastJoinThreshold": threshold}):
        filtered_df = OrderFilter.of(df.where(in_batch)).restrict_to_batch(df)
    true_positives, false_positives = filtered_df.agg(
        count_if(in_batch), count_if(~in_batch)
    ).first()
    assert true_positives == 20_001
    assert (
        0 < false_positives < most_others * 180_000
        if most_others
        else false_positives > 179_000
    )


def reference_components(edges):
    members = defaultdict(set)
    values = defaultdict(set)
    for member, value in edges:
        if member is not None and value is not None:
            members[value].add(member)
            values[member].add(value)
    unvisited = set(values)
    while unvisited:
        component, frontier = set(), {min(unvisited)}
        while frontier:
            component |= frontier
            frontier = {
                neighbor for m in frontier for v in values[m] for neighbor in members[v]
            } - component
        unvisited -= component
        n_values = len(set().union(*(values[member] for member in component)))
        yield from (
            (member, min(component), len(component), n_values) for member in component
        )


@pytest.mark.parametrize("links_per_chunk", ["10000", "3"])
def test_connected_components_match_reference_bfs(
    spark, configured, monkeypatch, links_per_chunk
):
    rng = random.Random(3)
    chain = rng.sample(range(-500, 500), 120)
    edges = [
        (member, f"chain {n + offset}")
        for n, member in enumerate(chain)
        for offset in (0, 1)
    ]
    edges += [(1000 + n, "shared by many") for n in range(200)]
    edges += [(member, f"spoke {n}") for n in range(200) for member in (2000 + n, 2100)]
    edges += [
        (rng.randrange(3000, 3200), f"tangle {rng.randrange(200)}") for _ in range(220)
    ]
    edges += [*edges[:50], (None, "chain 1"), (9000, None), (9001, "alone")]
    monkeypatch.setattr(components, "_BATCHES_PER_CHUNK", 1)
    options = {"spark.sql.execution.arrow.maxRecordsPerBatch": links_per_chunk}
    with configured({**options, HOT_ROWS_SETTING: "100"}):
        edges_df = spark.createDataFrame(edges, "member long, value string")
        assert_same_rows(
            components.group_by_shared_values(edges_df), reference_components(edges)
        )
