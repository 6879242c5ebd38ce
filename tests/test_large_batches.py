"""Check that a large batch of postings increases the task count rather than the rows per task."""

from pyspark.sql import functions as F

from tallybin.streaming.consumers import RecordedWeeklyUsage
from tallybin.terms import ARTICLE_KEY
from tests.support import finished_stages, collect_sorted

RECORDS, WEEKS = 60_000, 10


def test_large_batch_aggregation_and_sort_are_distributed_across_tasks(spark, tmp_path):
    # Every 10,000th record is merged into the next one.
    records_df = spark.range(RECORDS).selectExpr(
        "string(id) AS item_number",
        f"string(id + int(id % 10000 = 0)) AS {ARTICLE_KEY}",
        "false AS is_dead",
    )
    issues_df = spark.range(RECORDS * WEEKS, numPartitions=1).selectExpr(
        f"string(id % {RECORDS}) AS item_number",
        f"DATE '2025-03-03' + int(id div {RECORDS}) * 7 AS txn_week",
        "'ISSUE' AS txn_type",
        "-2d AS qty",
    )
    late_postings_df = issues_df.filter("item_number != '7'").withColumn(
        "txn_type", F.lit("BACKFLUSH")
    )
    usage = RecordedWeeklyUsage(records_df, str(tmp_path))
    with finished_stages(spark) as stages:
        usage.apply(issues_df, 0)
        usage.apply(late_postings_df, 1)
        actual = collect_sorted(usage.read().groupBy(*usage.AMOUNTS).count())
    assert actual == [
        (2, 0, 1, WEEKS),
        (4, 2, 2, (RECORDS - 13) * WEEKS),
        (8, 4, 4, 6 * WEEKS),
    ]
    assert (
        spark.read.parquet(str(next(tmp_path.glob("weekly_usage/data-1-*")))).count()
        == (RECORDS - 7) * WEEKS
    )
    stages_using_memory = [stage for stage in stages if stage.peakExecutionMemory()]
    assert (
        max(
            (stage.inputRecords() + stage.shuffleReadRecords()) / stage.numTasks()
            for stage in stages_using_memory
        )
        <= 500_000
    )
