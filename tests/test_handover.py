"""Batch dispatch, merge and stream on a shared store send one receipt per transition to ready."""

import random
from itertools import permutations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import collect_set, sort_array

from tests.comparing import assert_matches_definition, assert_same_rows
from tests.planning import run_concurrently
from tests.shops import make_change_feed, order, write_table
from tests.test_streams import LandingZone, read_shuffled_rows, split_into_three_batches
from tillroll.plans.changes import merge, merge_order_changes
from tillroll.plans.dispatch import SENT_RECEIPTS, dispatch, dispatch_receipts
from tillroll.plans.ledger import FEED_POSITIONS, SEEN_CHANGES
from tillroll.plans.state import load, load_shop_snapshot
from tillroll.settings import DETERMINISTIC_SETTINGS
from tillroll.sources.schemas import CHANGES, HISTORY, ORDERS, SHOP_TABLES
from tillroll.sources.shop import Shop
from tillroll.sources.store import Batch, Store
from tillroll.streaming.dispatch import ASSUMED_SENT, LATE_CHANGES, stream_dispatch
from tillroll.streaming.pacing import in_steps

STEPS = {
    "load": load_shop_snapshot,
    "dispatch": dispatch_receipts,
    "merge": merge_order_changes,
    "stream": stream_dispatch,
}

pytestmark = pytest.mark.usefixtures("few_partitions")


def causes(store: Store):
    return store.latest().read(SENT_RECEIPTS).select("orders_id", "change_id")


def statuses(store: Store):
    return store.latest().read(ORDERS).select("orders_id", "orders_status")


@pytest.fixture
def landing(spark, tmp_path, make_shop):
    """Return a factory for a landing zone with the given orders and an empty change feed."""
    return lambda *orders: LandingZone(
        spark,
        tmp_path,
        make_shop(shop_orders=list(orders)),
        "stream_dispatch",
        [CHANGES],
    )


def test_receipts_are_sent_exactly_once_for_any_step_order(spark, make_shop, tmp_path):
    shop_dir = make_shop(
        shop_orders=[order(1), order(2), order(3, 2), order(4)],
        order_changes=make_change_feed(
            (1, 17), (2, 2), (2, 17), (2, 17), (3, 2), (3, 17), (5, 17)
        ),
    )

    def run_and_verify(steps):
        store = Store(spark, str(tmp_path / "-".join(steps)))
        for step in (*steps, "dispatch"):
            STEPS[step](spark, shop_dir, state_dir=store.root)
        assert_same_rows(causes(store).select("orders_id"), [(n,) for n in range(1, 6)])
        assert_same_rows(statuses(store), [(n, 18) for n in range(1, 6)])
        assert not {LATE_CHANGES, ASSUMED_SENT} & store.latest().tables.keys()

    runs = run_concurrently(run_and_verify, permutations(STEPS))
    assert {
        steps: run.exception() for steps, run in runs.items() if run.exception()
    } == {}


@pytest.mark.parametrize("catch_up", [["stream"], ["merge", "dispatch"]])
def test_only_status_reset_triggers_resend_after_batch_dispatch(
    spark, landing, catch_up
):
    zone = landing(order(1), order(2), order(3), order(4))
    shop_dir, store = str(zone.folder), zone.store
    zone.land(order_changes=make_change_feed((1, 2), (1, 17), (2, 17)))
    dispatch_receipts(spark, shop_dir, state_dir=store.root)
    # The feed lacks order 3's first ready event, so its receipt must not be matched to the reset.
    zone.land(
        order_changes=make_change_feed(
            (1, 18), (1, 17), (2, 17), (3, 18), (3, 17), (4, 17), first_id=10
        )
    )
    for step in catch_up:
        STEPS[step](spark, shop_dir, state_dir=store.root)
    assert sorted(row.orders_id for row in causes(store).collect()) == [
        1,
        1,
        2,
        3,
        3,
        4,
    ]


def test_skips_changes_up_to_snapshot_feed_position(spark, landing):
    zone = landing(order(1), order(2, 19), order(3, 2))
    store = zone.store
    export = Shop.open(spark, str(zone.folder))
    snapshot_changes = make_change_feed(
        (1, 17), (1, 18), (1, 17), (2, 17), (2, 19), (3, 2)
    )
    zone.land(
        order_changes=snapshot_changes
        + make_change_feed((1, 17), (2, 17), (3, 17), (1, 5), (1, 17), first_id=7)
    )
    load(store, export, feed_position=6)
    dispatch(store, DETERMINISTIC_SETTINGS)
    assert_same_rows(zone.run().select("change_id", "step"), [(8, 0), (9, 0), (11, 1)])
    assert (
        merge(store, export.changes, DETERMINISTIC_SETTINGS)
        .where("action != 'unchanged'")
        .isEmpty()
    )
    assert dispatch(store, DETERMINISTIC_SETTINGS).isEmpty()
    assert_same_rows(causes(store), [(1, None), (2, 8), (3, 9), (1, 11)])


def test_receipt_from_snapshot_without_feed_position_matches_one_change(
    spark, landing, caplog
):
    zone = landing(order(1))
    export = Shop.open(spark, str(zone.folder))
    load(zone.store, Shop.of(**{name: export.table(name) for name in SHOP_TABLES}))
    dispatch(zone.store, DETERMINISTIC_SETTINGS)
    assert zone.run(order_changes=make_change_feed((1, 2))).isEmpty()
    zone.run(order_changes=make_change_feed((1, 17), (1, 18), (1, 17), first_id=2))
    assert_same_rows(causes(zone.store), [(1, None), (1, 4)])
    assert_same_rows(zone.store.latest().read(ASSUMED_SENT).select("change_id"), [(2,)])
    assert "1 changes are taken to be older" in caplog.text


def test_merging_non_reset_change_preserves_dispatched_status(
    spark, make_shop, state_dir
):
    first, second = make_change_feed((1, 17), (1, 17))
    for changes in ([first], [first, {**second, "payment_method": "blik"}]):
        shop_dir = make_shop(order_changes=changes)
        merged_df = merge_order_changes(spark, shop_dir, state_dir)
        dispatch_receipts(spark, shop_dir, state_dir=state_dir)
    assert_same_rows(merged_df, [(1, 18, 0, None, "blik", 2, "updated")])
    assert_same_rows(causes(Store(spark, state_dir)), [(1, None)])


def test_orders_loaded_after_stream_dispatch_are_not_resent(spark, landing):
    zone = landing()
    orders_file = zone.folder / f"{ORDERS}.parquet"
    orders_file.unlink()
    zone.run(order_changes=make_change_feed((1, 17)))
    write_table(orders_file, ORDERS, [order(1), order(2)])
    dispatch_receipts(spark, str(zone.folder), state_dir=zone.store.root)
    assert_same_rows(causes(zone.store), [(1, 1), (2, None)])


def test_out_of_order_backlog_is_sent_in_bounded_steps(
    spark, tmp_path, awkward_dir, monkeypatch
):
    zone = LandingZone(spark, tmp_path, awkward_dir, "stream_dispatch", [CHANGES])
    for input_batch in split_into_three_batches(
        order_changes=read_shuffled_rows(awkward_dir, CHANGES)
    ):
        zone.land(**input_batch)
    original_publish = Batch.publish

    def fail_on_third_step(batch, *progress):
        if batch.number == 4:
            raise OSError("made-up crash")
        return original_publish(batch, *progress)

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patched.setattr(Batch, "publish", fail_on_third_step)
        stream_dispatch(spark, str(tmp_path), state_dir=zone.store.root, step_ids=60)
    sent_df = stream_dispatch(
        spark, str(tmp_path), state_dir=zone.store.root, step_ids=60
    )
    assert_matches_definition(sent_df, "stream_dispatch", awkward_dir)

    versions = [zone.store.version(n) for n in range(2, zone.store.latest().number + 1)]
    ids = [
        sorted({n for (n,) in version.read_written(SEEN_CHANGES).collect()})
        for version in versions
    ]
    assert sum(ids, []) == list(range(0, 540, 3)) and max(map(len, ids)) <= 60
    assert all(
        {SENT_RECEIPTS, ORDERS, HISTORY} <= version.written.keys()
        for version in versions
    )
    baseline_store = Store(spark, str(tmp_path / "at-once"))
    stream_dispatch(spark, awkward_dir, state_dir=baseline_store.root)
    for table in (ORDERS, HISTORY, FEED_POSITIONS):
        assert_same_rows(versions[-1].read(table), baseline_store.latest().read(table))


@pytest.mark.parametrize("n_ids, step_ids", [(0, 1), (3, 1), (7, 2), (3000, 400)])
def test_step_size_is_bounded_for_skewed_ids(spark, state_dir, n_ids, step_ids):
    ids = sorted(n**3 for n in random.Random(1).sample(range(-5000, 5000), n_ids))
    ids_df = spark.createDataFrame(
        [(n,) for n in [*ids, *ids[:1] * 999, None, None]], "id long"
    )
    state = Store(spark, state_dir).latest()
    steps = in_steps(
        "id", step_ids, lambda _, df: df.dropna(), state, ids_df.coalesce(2)
    )
    ids_by_step = [step.agg(sort_array(collect_set("id"))).first()[0] for step in steps]
    assert sum(ids_by_step, []) == ids and max(map(len, ids_by_step)) <= step_ids
