from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallybin.operators.frames import sum_by
from tallybin.operators.joins import (
    join_with_preaggregation,
    lookup_join,
    join_many_to_many,
    with_membership_flag,
)
from tests.support import make_df, collect_sorted

SKEWED_KEYS = ["hot"] * 900 + [None] * 300 + [f"item {i}" for i in range(300)]


def make_fact_and_lookup_dfs(session):
    fact_df = make_df(session, "id int, item string", enumerate(SKEWED_KEYS))
    lookup_rows = [
        ("hot", 1),
        (None, 2),
        ("item 0", 3),
        *[(f"item {i}", i) for i in range(0, 400, 2)],
    ]
    return fact_df, make_df(session, "item string, cost int", lookup_rows)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(large_spark, how):
    fact_df, lookup_df = make_fact_and_lookup_dfs(large_spark)
    assert Counter(lookup_join(fact_df, lookup_df, "item", how).collect()) == Counter(
        fact_df.join(lookup_df, "item", how).collect()
    )


@pytest.mark.parametrize("key", ["hot", None])
def test_skewed_key_is_distributed_across_all_partitions(large_spark, key):
    fact_df = make_df(
        large_spark,
        "id int, item string",
        enumerate([key] * 900 + SKEWED_KEYS[-300:] * 2),
    )
    joined_df = lookup_join(
        fact_df, make_fact_and_lookup_dfs(large_spark)[1], "item"
    ).withColumn("task", F.spark_partition_id())
    partition_counts = Counter(
        row.task for row in joined_df.collect() if row.item == key
    )
    assert len(partition_counts) == 3
    assert max(partition_counts.values()) < 0.6 * 900


def test_lookup_table_is_broadcast_only_within_size_threshold(
    spark, large_spark, capsys
):
    lookup_join(*make_fact_and_lookup_dfs(spark), "item").explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
    lookup_join(*make_fact_and_lookup_dfs(large_spark), "item").explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_membership_flag_preserves_row_count_and_does_not_match_nulls(large_spark):
    fact_df, lookup_df = make_fact_and_lookup_dfs(large_spark)
    flagged_df = with_membership_flag(fact_df, lookup_df.select("item"), "is_known")
    assert collect_sorted(flagged_df.groupBy("is_known").count()) == [
        (False, 450),
        (True, 1050),
    ]


def test_sums_match_with_and_without_preaggregation(spark, large_spark):
    broadcast_sums, preaggregated_sums = (
        collect_sorted(
            sum_by(
                join_with_preaggregation(
                    *make_fact_and_lookup_dfs(session), "item", ["id"]
                ),
                ["cost"],
                "id",
            )
        )
        for session in (spark, large_spark)
    )
    assert broadcast_sums == preaggregated_sums


def test_many_to_many_join_matches_plain_join_and_distributes_skewed_keys(large_spark):
    left_df = make_df(
        large_spark, "id int, item string", enumerate(SKEWED_KEYS + ["one-sided"])
    )
    right_df = make_df(
        large_spark,
        "other int, item string",
        enumerate(SKEWED_KEYS[850:] + ["one-sided"] * 3000),
    )
    joined_df = join_many_to_many(left_df, right_df, "item", pairs_per_tile=500)
    assert Counter(joined_df.collect()) == Counter(
        left_df.join(right_df, "item").collect()
    )
    max_counts_df = (
        joined_df.groupBy("item", F.spark_partition_id())
        .count()
        .groupBy("item")
        .max("count")
    )
    max_partition_rows = dict(max_counts_df.collect())
    assert (
        max_partition_rows["hot"] < 900 * 50 / 2
        and max_partition_rows["one-sided"] < 3000
    )
