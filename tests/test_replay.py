"""Tests for backfilling from a stored ledger."""

import pytest

from tallybin.sources.schemas import SCHEMAS
from tallybin.streaming import feed
from tests.support import finished_stages, make_df, collect_sorted
from tests.test_streaming import make_issue_posting


@pytest.mark.parametrize(("size", "batches"), [(0, 0), (1, 1), (300, 3)])
def test_replay_delivers_batches_in_entry_order_without_sorting(
    spark, tmp_path, size, batches
):
    txn_ids = [f"T{i:03}" for i in range(size)]
    delivered_batches = []
    postings_df = make_df(
        spark,
        SCHEMAS[feed.LEDGER],
        [make_issue_posting(txn_id, "2025-03-04") for txn_id in reversed(txn_ids)],
    )
    with finished_stages(spark) as stages:
        feed.replay(
            postings_df,
            str(tmp_path),
            lambda df, _: delivered_batches.append(collect_sorted(df, "txn_id")),
        )
    assert len(delivered_batches) == batches
    assert [txn_id for batch in delivered_batches for (txn_id,) in batch] == txn_ids
    write_stages = [stage for stage in stages if stage.outputRecords()]
    assert sum(stage.outputRecords() for stage in write_stages) == size
    assert not any(stage.peakExecutionMemory() for stage in write_stages)
