"""Tests for stream restarts, batch replays and late postings. Full backfills are compared with SQL elsewhere."""

import hashlib

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallybin.operators.warehouse.resolution import resolve_items
from tallybin.sources.schemas import SCHEMAS
from tallybin.streaming import consumers, feed
from tests.support import (
    make_arrow_table,
    parse_date,
    finished_stages,
    review_log,
    staged,
    collect_sorted,
)


def make_issue_posting(
    txn_id: str, txn_date: str, txn_time: str = "12:00", item: str = "A"
) -> tuple:
    return txn_id, item, parse_date(txn_date), txn_time, "ISSUE", 5


CONSUMERS = {
    "ingest": (consumers.LedgerIngest, "postings", [(1,), (3,)]),
    "usage": (consumers.RecordedWeeklyUsage, "units", [(15,)]),
    "stock": (consumers.StockAlerts, "balance", [(-15,)]),
    "duplicates": (
        lambda records_df, output_dir: consumers.DuplicateAlerts(
            records_df.sparkSession, output_dir
        ),
        "txn_id",
        [("T2",), ("T3",)],
    ),
}


@pytest.mark.parametrize("name", CONSUMERS)
def test_batch_replayed_after_crash_is_applied_exactly_once(spark, tmp_path, name):
    make_consumer, column, expected = CONSUMERS[name]
    records_df = resolve_items(
        staged(spark, "item_master", [{"item_number": "A"}]), review_log(spark)
    )
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    batches = [
        [make_issue_posting("T1", "2025-03-04")],
        [
            make_issue_posting("T2", "2025-03-04"),
            make_issue_posting("T3", "2025-03-05"),
            make_issue_posting("T4", "2025-03-05", item="?"),
        ],
        [],
    ]
    for batch_id, postings in enumerate(batches):
        pq.write_table(
            make_arrow_table(SCHEMAS["inventory_transactions"], postings),
            input_dir / f"{batch_id}.parquet",
        )

    def run_stream(process_batch) -> None:
        feed.start_posting_stream(
            spark,
            str(input_dir),
            str(tmp_path / "progress"),
            process_batch,
            files_per_batch=1,
        ).awaitTermination()

    def crash_after_write(batch_df, batch_id: int) -> None:
        make_consumer(records_df, str(tmp_path)).apply(batch_df, batch_id)
        if batch_df.count() == 3:
            raise OSError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        run_stream(crash_after_write)
    restarted_consumer = make_consumer(records_df, str(tmp_path))
    run_stream(restarted_consumer.apply)
    assert collect_sorted(restarted_consumer.read(), column) == expected


def test_late_posting_creates_and_updates_alerts_across_month_boundary(spark, tmp_path):
    alerts = consumers.DuplicateAlerts(spark, str(tmp_path))
    arrivals = [
        (make_issue_posting("T1", "2025-02-01"), []),
        (make_issue_posting("T2", "2025-01-31", "08:00"), [("T1", "T2", 1)]),
        (
            make_issue_posting("T3", "2025-01-31", "09:00"),
            [("T1", "T3", 1), ("T3", "T2", 0)],
        ),
    ]
    for batch_id, (posting, expected) in enumerate(arrivals):
        alerts.apply(staged(spark, "inventory_transactions", [posting]), batch_id)
        assert (
            collect_sorted(alerts.read(), "txn_id", "previous_txn_id", "gap_days")
            == expected
        )


def test_new_batch_avoids_full_reshuffle_of_earlier_postings_in_same_date_range(
    large_spark, tmp_path
):
    alerts = consumers.DuplicateAlerts(large_spark, str(tmp_path))
    shuffle_bytes = []
    item_numbers = [
        hashlib.sha256(str(index).encode()).hexdigest() for index in range(5000)
    ]
    first_batch = [
        make_issue_posting(f"T{index}", "2025-03-10", item=item_number)
        for index, item_number in enumerate(item_numbers)
    ]
    for batch_id, postings in enumerate(
        [first_batch, [make_issue_posting("LATE", "2025-03-11", item=item_numbers[7])]]
    ):
        with finished_stages(large_spark) as stages:
            alerts.apply(
                staged(large_spark, "inventory_transactions", postings), batch_id
            )
        shuffle_bytes.append(sum(stage.shuffleWriteBytes() for stage in stages))
    assert collect_sorted(alerts.read(), "txn_id", "previous_txn_id", "gap_days") == [
        ("LATE", "T7", 1)
    ]
    assert shuffle_bytes[1] < sum(map(len, item_numbers)) / 3 < shuffle_bytes[0]
