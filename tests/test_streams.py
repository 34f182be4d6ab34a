"""Test that streaming output is independent of batching, input order, restarts and replays."""

import os
import random
import shutil
from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from operator import itemgetter
from pathlib import Path
from threading import Barrier

import pytest
from pyspark.errors import StreamingQueryException

from tests import by_hand
from tests.by_hand import NOW, ReferenceState
from tests.comparing import (
    assert_matches_definition,
    assert_state_matches,
    assert_same_rows,
)
from tests.shops import (
    make_status_entry,
    make_order_line,
    order,
    make_payload,
    read_table,
    result,
    write_table,
)
from tillroll.catalog import JOBS
from tillroll.plans.dispatch import SENT_ITEMS, SENT_RECEIPTS, dispatch
from tillroll.plans.state import open_state
from tillroll.settings import DETERMINISTIC_SETTINGS
from tillroll.sources.schemas import (
    CHANGES,
    COLUMNS,
    HISTORY,
    PAYLOADS,
    RESULTS,
    SHOP_TABLES,
)
from tillroll.sources.shop import FILES_PER_BATCH_SETTING, stream_shop_table
from tillroll.sources.store import Batch, Store
from tillroll.streaming.dispatch import LATE_CHANGES, dispatch_feed
from tillroll.streaming.monitors import ERROR_RATES, error_rates_feed
from tillroll.streaming.results import results_feed

ORDER_INDEPENDENT_STREAMS = {
    "stream_order_status": [RESULTS],
    "stream_error_rates": [RESULTS],
    "stream_error_bursts": [RESULTS],
    "stream_daily_takings": [RESULTS],
    "stream_overdue_prints": [HISTORY],
    "stream_result_matching": [RESULTS, HISTORY],
}


class LandingZone:
    """A copy of an export whose streamed tables start empty and receive files incrementally."""

    def __init__(
        self, spark, folder: Path, data_dir: str, job: str, streamed_tables: list[str]
    ):
        self.spark = spark
        self.folder = folder
        self.job = JOBS[job]
        self.n_files = 0
        self.store = Store(spark, str(folder / "state"))
        for table in COLUMNS.keys() - streamed_tables:
            shutil.copyfile(f"{data_dir}/{table}.parquet", folder / f"{table}.parquet")
        self.land(**dict.fromkeys(streamed_tables, []))

    def land(self, **tables):
        self.n_files += 1
        for table, rows in tables.items():
            write_table(
                self.folder / f"{table}.parquet" / f"{self.n_files}.parquet",
                table,
                rows,
            )

    def run(self, **tables):
        """Write new input files, then restart the job and process all available data."""
        self.land(**tables)
        return self.job(self.spark, str(self.folder), state_dir=self.store.root)

    def run_bumpily(self, batches, monkeypatch):
        """Process three batches, injecting a failure just before and just after a publish."""
        original_publish = Batch.publish

        def crash_before_publish(*_):
            raise OSError("made-up crash")

        def crash_after_publish(*args):
            original_publish(*args)
            raise OSError("made-up crash")

        self.run(**batches[0])
        for failing_publish, batch in [
            (crash_before_publish, batches[1]),
            (crash_after_publish, {}),
        ]:
            with monkeypatch.context() as patch:
                patch.setattr(Batch, "publish", failing_publish)
                with pytest.raises(StreamingQueryException, match="made-up crash"):
                    self.run(**batch)
        return self.run(**batches[2])


def split_into_three_batches(**tables):
    def slice_batch(rows, index):
        return rows[len(rows) * index // 3 : len(rows) * (index + 1) // 3]

    return [
        {table: slice_batch(rows, index) for table, rows in tables.items()}
        for index in range(3)
    ]


def read_shuffled_rows(data_dir, table):
    rows = read_table(data_dir, table)
    return random.Random(1).sample(rows, len(rows))


@pytest.mark.parametrize("job", ORDER_INDEPENDENT_STREAMS)
def test_output_is_unaffected_by_input_order_and_crashes(
    spark, tmp_path, awkward_dir, monkeypatch, job
):
    landing = LandingZone(
        spark, tmp_path, awkward_dir, job, ORDER_INDEPENDENT_STREAMS[job]
    )
    batches = split_into_three_batches(
        **{
            table: read_shuffled_rows(awkward_dir, table)
            for table in ORDER_INDEPENDENT_STREAMS[job]
        }
    )
    assert_matches_definition(
        landing.run_bumpily(batches, monkeypatch), job, awkward_dir
    )


def test_payload_health_counts_each_payload_exactly_once(
    spark, tmp_path, data_dir, monkeypatch
):
    payloads = read_shuffled_rows(data_dir, PAYLOADS)
    n_payloads = Counter()
    n_results = Counter()
    n_bytes = Counter()
    for row in payloads:
        results = by_hand.parse_printer_results([row])
        outcome = by_hand.get_rejection_reason(row["body"]) or (
            "ok" if results else "no_results"
        )
        key = row["received_at"].date(), outcome
        n_payloads[key] += 1
        n_results[key] += len(results)
        n_bytes[key] += len((row["body"] or "").encode())
    landing = LandingZone(
        spark, tmp_path, data_dir, "stream_payload_health", [PAYLOADS]
    )
    assert_same_rows(
        landing.run_bumpily(
            split_into_three_batches(printer_payloads=payloads), monkeypatch
        ),
        [(*key, n_payloads[key], n_results[key], n_bytes[key]) for key in n_payloads],
    )


def test_stream_results_matches_reference(spark, tmp_path, awkward_dir, monkeypatch):
    payloads = read_shuffled_rows(awkward_dir, PAYLOADS)
    reference = ReferenceState.open(awkward_dir)
    reference.apply(payloads)
    batches = split_into_three_batches(printer_payloads=payloads)
    batches[2][PAYLOADS] += payloads[:10]
    landing = LandingZone(spark, tmp_path, awkward_dir, "stream_results", [PAYLOADS])
    history_counts = reference.history_counts()
    receipt_columns = ("receipts_nr", "receipts_date_sell", "receipts_payment_type")
    expected = [
        (
            orders_id,
            row["orders_status"],
            history_counts[orders_id],
            *map(reference.register.get(orders_id, {}).get, receipt_columns),
        )
        for orders_id, row in reference.orders.items()
    ]
    assert_same_rows(landing.run_bumpily(batches, monkeypatch), expected)
    assert_state_matches(landing.store.latest().shop(), reference)


def test_stream_dispatch_ignores_redelivered_changes(
    spark, tmp_path, awkward_dir, monkeypatch
):
    changes = sorted(read_table(awkward_dir, CHANGES), key=itemgetter("change_id"))
    batches = split_into_three_batches(order_changes=changes)
    batches[2][CHANGES] += changes[::3]
    landing = LandingZone(spark, tmp_path, awkward_dir, "stream_dispatch", [CHANGES])
    sent_df = landing.run_bumpily(batches, monkeypatch)
    assert_matches_definition(sent_df, "stream_dispatch", awkward_dir)
    comment = "Wysłano do drukarki fiskalnej"
    new_history_rows = [
        (row.orders_id, 18, NOW, 0, comment) for row in sent_df.collect()
    ]
    expected = [*read_table(awkward_dir, HISTORY), *new_history_rows]
    assert_same_rows(landing.store.latest().read(HISTORY), expected)


def test_rate_limiting_out_of_order_backlog_preserves_output(
    spark, tmp_path, awkward_dir, configured
):
    for job, table in [("stream_dispatch", CHANGES), ("stream_results", PAYLOADS)]:
        (tmp_path / job).mkdir()
        landing = LandingZone(spark, tmp_path / job, awkward_dir, job, [table])
        for batch in split_into_three_batches(
            **{table: read_shuffled_rows(awkward_dir, table)}
        ):
            landing.land(**batch)
        with configured({FILES_PER_BATCH_SETTING: "2"}):
            rate_limited_df = landing.run()
        assert_same_rows(rate_limited_df, JOBS[job](spark, awkward_dir))


def test_quarantines_late_changes_but_not_redeliveries(
    spark, tmp_path, empty_dir, caplog
):
    first, second, third = (
        {"change_id": n, **order(7, status)} for n, status in enumerate([2, 17, 5], 1)
    )
    landing = LandingZone(spark, tmp_path, empty_dir, "stream_dispatch", [CHANGES])
    landing.run(order_changes=[first, third])
    assert landing.run(order_changes=[first, second, second, third]).isEmpty()
    late_df = landing.store.latest().read(LATE_CHANGES)
    assert_same_rows(
        late_df.select("change_id", "orders_status", "applied_id"), [(2, 17, 3)]
    )
    assert "1 changes came after their successors" in caplog.text


def test_each_streamed_receipt_joins_to_its_items(spark, tmp_path, make_shop):
    def make_changes(first_id, *statuses):
        return [
            {"change_id": n, **order(1, status)}
            for n, status in enumerate(statuses, first_id)
        ]

    shop_dir = make_shop(
        shop_products=[make_order_line(1, 1, "100"), make_order_line(2, 1, "10")]
    )
    landing = LandingZone(spark, tmp_path, shop_dir, "stream_dispatch", [CHANGES])
    landing.run(order_changes=make_changes(1, 17, 17, 18, 17))
    landing.run(order_changes=make_changes(5, 17, 18, 17))
    state = landing.store.latest()
    items_df = state.read(SENT_RECEIPTS).join(
        state.read(SENT_ITEMS), ["version", "orders_id"]
    )
    assert_same_rows(
        items_df.select("change_id", "step", "line_no"),
        [
            (change_id, step, line_no)
            for step, change_id in enumerate([1, 4, 7])
            for line_no in (1, 2)
        ],
    )


def test_concurrent_dispatch_and_results_streams_share_store(
    spark, make_shop, state_dir
):
    shop_dir = make_shop(
        shop_orders=[order(1, customers_note="kept"), order(2, 18)],
        order_changes=[{"change_id": 1, **order(1)}, {"change_id": 2, **order(3, 2)}],
        printer_payloads=[make_payload(1, {"id": 2, "status": 2})],
    )
    store = open_state(spark, shop_dir, state_dir, attach=SHOP_TABLES)
    start_barrier = Barrier(2, timeout=120)
    started_feeds = set()

    def start_with_barrier(feed):
        def compute_changes(state, batch_df):
            if feed.name not in started_feeds:
                started_feeds.add(feed.name)
                start_barrier.wait()
            return feed.changes(state, batch_df)

        return replace(feed, changes=compute_changes).start(store)

    queries = [
        start_with_barrier(
            dispatch_feed(
                stream_shop_table(spark, shop_dir, CHANGES), DETERMINISTIC_SETTINGS
            )
        ),
        start_with_barrier(
            results_feed(
                stream_shop_table(spark, shop_dir, PAYLOADS), DETERMINISTIC_SETTINGS
            )
        ),
    ]
    for query in queries:
        query.awaitTermination()
    stored_shop = store.latest().shop()
    assert_same_rows(
        stored_shop.history.select("orders_id", "orders_status_id"), [(1, 18), (2, 19)]
    )
    assert_same_rows(
        stored_shop.orders.select("orders_id", "orders_status", "customers_note"),
        [(1, 18, "kept"), (2, 19, None), (3, 2, None)],
    )
    assert dispatch(store, DETERMINISTIC_SETTINGS).isEmpty()


def test_late_error_merges_two_bursts(spark, tmp_path, empty_dir):
    def make_error(payload_id, orders_id, time):
        return result(payload_id, orders_id, 1, f"2024-01-05 {time}", errorcode=21)

    landing = LandingZone(spark, tmp_path, empty_dir, "stream_error_bursts", [RESULTS])
    isolated_errors = [
        make_error(1, 7, "10:00"),
        make_error(2, 7, "11:00"),
        make_error(3, 7, "11:30:00.000001"),
    ]
    assert landing.run(printer_results=isolated_errors).count() == 3
    merged_df = landing.run(printer_results=[make_error(4, 8, "10:30")])
    assert_same_rows(merged_df.select("n_errors", "n_orders"), [(3, 2), (1, 1)])


def test_late_dispatch_updates_result_match(spark, tmp_path, empty_dir):
    landing = LandingZone(
        spark, tmp_path, empty_dir, "stream_result_matching", [RESULTS, HISTORY]
    )
    batches = [
        {RESULTS: [result(1, 7, 2, "2024-01-05 10:00")]},
        {HISTORY: [make_status_entry(7, 18, "2024-01-04 10:00")]},
        {HISTORY: [make_status_entry(7, 18, "2024-01-06 09:00")]},
        {HISTORY: [make_status_entry(7, 18, "2024-01-05 10:00")]},
    ]
    delays = [
        [row.delay_seconds for row in landing.run(**batch).collect()]
        for batch in batches
    ]
    assert delays == [[None], [86400], [86400], [0]]


def test_deadline_persists_across_restart_and_late_print_retracts_alert(
    spark, tmp_path, empty_dir
):
    landing = LandingZone(
        spark, tmp_path, empty_dir, "stream_overdue_prints", [HISTORY]
    )
    history_at_deadline = [
        make_status_entry(7, 18, "2024-01-05 10:00"),
        make_status_entry(8, 1, "2024-01-05 11:00"),
    ]
    assert landing.run(shop_history=history_at_deadline).isEmpty()
    alerts_df = landing.run(
        shop_history=[make_status_entry(8, 2, "2024-01-05 11:00:01")]
    )
    assert_same_rows(alerts_df, [(7, datetime(2024, 1, 5, 10), None)])
    assert landing.run(
        shop_history=[make_status_entry(7, 19, "2024-01-05 11:00")]
    ).isEmpty()


def test_late_arriving_print_moves_revenue_to_earlier_date(spark, tmp_path, make_shop):
    shop_dir = make_shop(
        shop_orders=[order(7)], shop_products=[make_order_line(1, 7, "100")]
    )
    landing = LandingZone(spark, tmp_path, shop_dir, "stream_daily_takings", [RESULTS])
    landing.run(printer_results=[result(2, 7, 2, "2024-01-06")])
    revenue_df = landing.run(printer_results=[result(1, 7, 2, "2024-01-05")])
    assert_same_rows(revenue_df, [(date(2024, 1, 5), "cash", 1, 123)])


def test_processes_file_with_old_mtime_and_checkpoints_state(
    spark, tmp_path, empty_dir
):
    landing = LandingZone(spark, tmp_path, empty_dir, "stream_order_status", [RESULTS])
    landing.run(printer_results=[result(2, 7, 2)])
    old_file = tmp_path / f"{RESULTS}.parquet" / "old.parquet"
    write_table(old_file, RESULTS, [result(1, 7, 1, errorcode=12)])
    os.utime(old_file, (0, 0))
    assert_same_rows(landing.run(), [(7, 19, 0, 2, 0, 1)])
    assert any(tmp_path.glob("state/streams/*/state/**/*.changelog"))


def test_running_stream_processes_new_files(spark, tmp_path, awkward_dir, configured):
    landing = LandingZone(spark, tmp_path, awkward_dir, "stream_error_rates", [RESULTS])
    with configured({FILES_PER_BATCH_SETTING: "1"}):
        feed = error_rates_feed(stream_shop_table(spark, str(tmp_path), RESULTS))
    query = feed.start(landing.store, every="100 milliseconds")
    try:
        for batch in split_into_three_batches(
            printer_results=read_shuffled_rows(awkward_dir, RESULTS)
        ):
            landing.land(**batch)
        query.processAllAvailable()
    finally:
        query.stop()
    state = landing.store.latest()
    assert state.number == 4
    assert_matches_definition(
        state.read(ERROR_RATES), "stream_error_rates", awkward_dir
    )
