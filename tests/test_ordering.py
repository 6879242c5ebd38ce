"""Test the partitioned ordering operators against a plain sort, including a skewed group spanning all partitions."""

import random
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallybin.operators.frames import with_binary_search
from tallybin.operators.ordering import (
    compute_quantiles,
    with_previous,
    with_rank,
    with_running_totals,
)
from tests.support import make_df, collect_sorted

GROUPS = ["hot"] * 12 + ["a", "z", None]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    return [
        (rng.choice(GROUPS), row_id, rng.randrange(-5, 20) / 2) for row_id in range(600)
    ]


@pytest.fixture(scope="module")
def table(large_spark, rows):
    return make_df(large_spark, "bin string, id int, amount double", rows)


def test_running_totals_accumulate_across_partitions(table, rows):
    result_df = with_running_totals(
        table, ["bin"], [F.desc("amount"), "id"], {"run": F.col("amount")}
    )
    expected = []
    for group in set(GROUPS):
        group_rows = sorted(
            (row for row in rows if row[0] == group), key=lambda row: (-row[2], row[1])
        )
        running_totals = list(accumulate(row[2] for row in group_rows))
        expected += [
            (row[1], total, running_totals[-1])
            for row, total in zip(group_rows, running_totals)
        ]
    assert collect_sorted(result_df, "id", "run", "run_total") == sorted(expected)


def test_rank_without_group_keys_is_global(table):
    ranked_df = with_rank(table, [], [F.desc("id")], "place")
    assert collect_sorted(ranked_df, "id", "place", "place_total") == [
        (n, 600 - n, 600) for n in range(600)
    ]


def test_lag_crosses_partitions_but_not_groups(table, rows):
    last_id_by_group, expected = {}, []
    for group, row_id, _ in rows:
        expected.append((row_id, last_id_by_group.get(group)))
        last_id_by_group[group] = row_id
    assert (
        collect_sorted(
            with_previous(table, ["bin"], ["id"], ["id"]), "id", "previous.id"
        )
        == expected
    )


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.floats(-1e6, 1e6) | st.sampled_from([0.0, 1.0]), min_size=1),
        min_size=8,
    )
)
def test_quantiles_match_numpy(large_spark, groups):
    levels = {"low": 0, "p15": 0.15, "median": 0.5, "p995": 0.995, "high": 1}
    data = [
        (group_id, value)
        for group_id, values in enumerate(groups)
        for value in [*values, None]
    ]
    result = collect_sorted(
        compute_quantiles(
            make_df(large_spark, "id int, x double", data), ["id"], "x", levels
        )
    )
    for (_, *actual), values in zip(result, groups, strict=True):
        assert actual == pytest.approx(
            np.quantile(values, list(levels.values())), abs=1e-6
        )


def test_quantile_at_data_point_is_exact(spark):
    df = make_df(spark, "x double", [(n / 7,) for n in range(101)])
    assert compute_quantiles(df, [], "x", {"q": 0.55}).first()[0] == 55 / 7


def test_quantile_of_empty_input_is_null(spark):
    assert collect_sorted(
        compute_quantiles(make_df(spark, "x double", []), [], "x", {"median": 0.5})
    ) == [(None,)]


def test_binary_search_counts_leading_values_matching_predicate(spark):
    cases = [(list(range(size)), value) for size in range(9) for value in range(-1, 10)]
    result_df = with_binary_search(
        make_df(spark, "edges array<int>, x int", cases), "found", "edges", "<= x", 8
    )
    assert all(
        actual == sum(edge <= x for edge in edges)
        for edges, x, actual in result_df.collect()
    )
