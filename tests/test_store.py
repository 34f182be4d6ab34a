from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import array, col, inline, lit, raise_error, struct

from tests.comparing import assert_same_rows
from tillroll.sources import store as store_module
from tillroll.sources.schemas import SchemaError
from tillroll.sources.store import (
    Append,
    Overwrite,
    PublishConflict,
    Replace,
    Store,
    Upsert,
)
from tillroll.sources.workspace import materialize, scratch_scope, get_shared_folder


@pytest.fixture
def store(spark, state_dir):
    return Store(spark, state_dir)


@pytest.fixture
def rows(spark):
    """Return a factory for DataFrames with `orders_id` in [start, stop) and a constant label."""
    return lambda start, stop, label: spark.range(start, stop, 1, 1).select(
        col("id").alias("orders_id"), lit(label).alias("label")
    )


def publish(store, **changes):
    return store.begin("test").write(changes).publish()


def test_versions_are_unaffected_by_later_writes(store, rows):
    v1 = publish(store, log=Append(rows(0, 2, "a")), keyed=Upsert(rows(0, 2, "a")))
    publish(store, log=Append(rows(1, 2, "a")), keyed=Upsert(rows(1, 3, "b")))
    v3 = publish(store, keyed=Upsert(rows(2, 4, "c")))
    v4 = publish(store, keyed=Replace(rows(9, 10, "d")))
    assert_same_rows(v1.read("keyed"), [(0, "a"), (1, "a")])
    assert_same_rows(v3.read("keyed"), [(0, "a"), (1, "b"), (2, "c"), (3, "c")])
    assert_same_rows(v3.read_written("keyed"), [(2, "c"), (3, "c")])
    assert_same_rows(v4.read("keyed"), [(9, "d")])
    assert_same_rows(v4.read("log"), [(0, "a"), (1, "a"), (1, "a")])


def test_failed_write_aborts_entire_batch(store, rows):
    publish(store, good=Append(rows(0, 1, "old")))
    failing_df = rows(0, 1, "new").withColumn(
        "label", raise_error("disk lost").cast("string")
    )
    with pytest.raises(Exception, match="disk lost"):
        publish(store, good=Append(rows(1, 2, "new")), bad=Append(failing_df))
    assert "bad" not in store.latest()
    assert_same_rows(store.latest().read("good"), [(0, "old")])


def test_only_one_concurrent_publish_succeeds(store, rows):
    batches = [
        store.begin("race").write({"log": Append(rows(n, n + 1, "x"))})
        for n in range(6)
    ]
    with ThreadPoolExecutor(len(batches)) as pool:
        errors = [
            future.exception()
            for future in [pool.submit(batch.publish) for batch in batches]
        ]
    assert sum(isinstance(error, PublishConflict) for error in errors) == 5
    assert store.latest().number == 1
    assert_same_rows(store.latest().read("log"), [(errors.index(None), "x")])


def test_increment_compaction_preserves_rows(store, rows, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_INCREMENTS", 3)
    increment_sizes = []
    for n in range(8):
        state = publish(
            store, log=Append(rows(0, 1, n)), keyed=Upsert(rows(n, n + 2, n))
        )
        increment_sizes.append(list(state.tables["log"].increments.values()))
        assert_same_rows(state.read("log"), [(0, label) for label in range(n + 1)])
        assert_same_rows(
            state.read("keyed"), [(key, min(key, n)) for key in range(n + 2)]
        )
    assert increment_sizes[3:] == [[1, 1, 1], [3, 1], [3, 1, 1], [3, 2, 1], [6, 1]]


def test_overwrite_by_order_replaces_deletes_and_compacts(spark, store, monkeypatch):
    def make_df(labels_by_order: dict):
        structs = [
            struct(lit(orders_id).cast("long"), lit(label))
            for orders_id in labels_by_order
            for label in labels_by_order[orders_id]
        ]
        rows_array = array(*structs).cast(
            "array<struct<orders_id: bigint, label: string>>"
        )
        return spark.range(1, numPartitions=1).select(inline(rows_array))

    monkeypatch.setattr(store_module, "MAX_INCREMENTS", 3)
    expected = {1: "aa", 2: "ab", 3: "a", None: "a"}
    publish(store, lines=Replace(make_df(expected)))
    for updates in [
        {1: "b"},
        {2: "", None: "cc"},
        {1: "", 4: "dd"},
        {2: "e", None: ""},
        {5: ""},
    ]:
        order_ids_df = make_df(dict.fromkeys(updates, "x")).select("orders_id")
        state = publish(store, lines=Overwrite(make_df(updates), order_ids_df))
        expected |= updates
        assert_same_rows(state.read("lines"), make_df(expected))
        assert_same_rows(state.read_written("lines"), make_df(updates))
    assert len(store.unused_folders(keep_versions=1)) == 2 * 3
    with pytest.raises(ValueError, match="whole orders"):
        publish(store, lines=Upsert(make_df({1: "f"})))


def test_unused_folders_exclude_retained_versions_and_in_progress_batches(
    spark, store, rows
):
    def read_unused_labels(keep_versions):
        folders = store.unused_folders(keep_versions)
        return {row.label for row in spark.read.parquet(*folders).collect()}

    store.begin("test").write({"log": Append(rows(0, 1, "stopped"))})
    publish(store, log=Append(rows(0, 1, "superseded")))
    publish(store, log=Replace(rows(0, 1, "base")))
    publish(store, log=Append(rows(0, 1, "increment")))
    store.begin("test").write({"log": Append(rows(0, 1, "running"))})
    assert read_unused_labels(keep_versions=3) == {"stopped"}
    assert read_unused_labels(keep_versions=2) == {"stopped", "superseded"}


def test_rejects_increments_with_mismatched_schema_or_write_mode(store, rows):
    publish(store, keyed=Upsert(rows(0, 1, "a")))
    publish(store, keyed=Upsert(rows(0, 1, "b")))
    with pytest.raises(SchemaError):
        publish(store, keyed=Upsert(rows(0, 1, 7)))
    with pytest.raises(ValueError, match="kept by key"):
        publish(store, keyed=Append(rows(0, 1, "c")))


def test_scratch_scope_removes_only_its_own_tables(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_file = get_first_input_file(materialize(spark.range(1)))
    with scratch_scope(spark):
        inner_file = get_first_input_file(materialize(spark.range(1)))
        assert (
            inner_file.is_relative_to(urlparse(get_shared_folder(spark)).path)
            and inner_file.exists()
        )
    assert outer_file.exists() and not inner_file.exists()


def test_cluster_without_shared_folder_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
