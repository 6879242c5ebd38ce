"""Test Spearman rank correlations over multiple blocks against pandas."""

from itertools import combinations

import pytest

from tallybin.operators.forecast import diagnostics
from tests.support import finished_stages, count_shuffled_rows, collect_sorted

COLUMN_EXPRESSIONS = {
    "a": "id % 97",
    "b": "id % 97 + id % 13",
    "c": "if(id % 5 = 0, id div 100, 0)",
    "d": "-(id div 70) / 8",
}


def test_spearman_shuffles_only_distinct_values_per_block(large_spark):
    num_rows = 3 * 2**16
    column_pairs = list(combinations(COLUMN_EXPRESSIONS, 2))
    df = large_spark.range(num_rows, numPartitions=2).selectExpr(
        "id", *[f"{COLUMN_EXPRESSIONS[name]} {name}" for name in COLUMN_EXPRESSIONS]
    )
    with finished_stages(large_spark) as stages:
        actual = collect_sorted(diagnostics.spearman(df, ["id"], column_pairs))
    expected = df.toArrow().to_pandas().rank().corr()
    assert actual == [
        (a, b, pytest.approx(expected[a][b], abs=1e-12)) for a, b in column_pairs
    ]
    assert 0 < count_shuffled_rows(stages) < num_rows / 2
