"""Check that multiple tasks can write the same bucket of the staged ledger."""

from tallybin.sources import bucketed
from tests.support import finished_stages, collect_sorted


def test_parallel_writers_produce_one_file_per_bucket_per_month(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(bucketed, "ROWS_PER_WRITER", 500, raising=False)
    postings_df = spark.range(6000).selectExpr(
        "string(id) AS txn_id", "DATE '2025-11-01' + int(id % 180) AS txn_date"
    )
    with finished_stages(spark) as stages:
        ledger_df = bucketed.write_ledger(postings_df, str(tmp_path), "ledger")
    assert collect_sorted(ledger_df) == collect_sorted(postings_df)
    assert [stage.numTasks() for stage in stages if stage.outputRecords()] == [
        3 * bucketed.MIN_BUCKETS
    ]
    assert len(list(tmp_path.glob("ledger/*/*.parquet"))) == 6 * bucketed.MIN_BUCKETS
    assert ledger_df.filter("txn_id = '77'").count() == 1
