import random
from collections import Counter

import pytest

from tallybin.llm.mixing import (
    cyclic_weights,
    mix_sources,
    repeat_documents,
    water_fill,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_results,
    has_same_rows,
    split_words,
)
from tests.support import make_df, collect_sorted

SCHEMA = "doc_id long, text string, source string"


@pytest.mark.parametrize(
    "budget, targets",
    [
        (0.1, [15, 10, 5, 0]),
        (1.0, [20, 180, 100, 0]),
        (5.0, [20, 180, 300, 0]),
        (0.0, [0, 0, 0, 0]),
    ],
)
def test_excess_is_redistributed_until_no_source_exceeds_its_cap(
    spark, budget, targets
):
    # At a budget of 300, "a" exceeds its cap immediately; "b" does so only after receiving excess from "a".
    rows = [("a", 3.0, 10), ("b", 2.0, 90), ("c", 1.0, 150), ("d", 0.0, 50)]
    targets_df = water_fill(
        make_df(spark, "name string, weight double, source_size long", rows), budget, 2
    )
    assert [
        target for _, target in collect_sorted(targets_df, "name", "target")
    ] == pytest.approx(targets)


def reference_water_fill(weights, sizes, budget, max_epochs) -> list[float]:
    """Allocate the budget by weight, repeatedly redistributing any excess to sources still below their caps."""
    caps, targets, remaining = (
        [max_epochs * size for size in sizes],
        [0.0] * len(sizes),
        budget * sum(sizes),
    )
    while remaining > 1e-9 and (
        below_cap := [i for i, cap in enumerate(caps) if targets[i] < cap]
    ):
        for i in below_cap:
            targets[i] += remaining * weights[i] / sum(weights[j] for j in below_cap)
        remaining = sum(max(target - cap, 0) for target, cap in zip(targets, caps))
        targets = list(map(min, targets, caps))
    return targets


@pytest.mark.parametrize("budget", [0.5, 1.5, 1.95])
def test_water_fill_matches_reference_on_random_sources(spark, budget):
    rng = random.Random(budget)
    weights = [rng.uniform(0.1, 5) for _ in range(40)]
    sizes = [int(rng.lognormvariate(5, 2)) for _ in range(40)]
    sources_df = make_df(
        spark,
        "name int, weight double, source_size long",
        zip(range(40), weights, sizes),
    )
    actual = [
        target
        for _, target in collect_sorted(
            water_fill(sources_df, budget, 2), "name", "target"
        )
    ]
    assert actual == pytest.approx(reference_water_fill(weights, sizes, budget, 2))


def test_cyclic_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs = make_df(
        spark, "source string", zip(["b", None, "\U0001d4b3", "Z", "\uffee", "b"])
    )
    expected = {"Z": 3, "b": 1, "\uffee": 2, "\U0001d4b3": 3, None: 1}
    assert dict(collect_sorted(cyclic_weights(docs, [3, 1, 2]))) == expected


def test_each_source_is_sampled_within_half_a_document_of_its_target(large_spark):
    rng = random.Random(0)
    sources = (
        ["hot"] * 300
        + ["small"] * 10
        + ["middle"] * 100
        + ["unweighted"] * 5
        + [None] * 100
    )
    rows = [
        (doc_id, generate_text(doc_id, rng.randint(1, 40)), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(*row, None) for row in EDGE_CASE_ROWS] + [(600, None, "blank")]
    weights = [
        ("hot", 1.0),
        ("small", 3.0),
        ("middle", 1.0),
        (None, 0.5),
        ("blank", 1.0),
        ("absent", 9.0),
    ]
    docs = documents(large_spark, rows, SCHEMA)
    weights = make_df(large_spark, "source string, weight double", weights)
    mixed_df = mix_sources(docs, weights, budget=0.8)
    actual = collect_results(
        mixed_df,
        "doc_id",
        "text",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        "taken",
    )

    sizes = Counter()
    sampled_sizes = Counter()
    targets = {row[2]: row[5] for row in actual}
    for _, text, source, size, source_size, target, copies, sampled_words in actual:
        assert size == len(split_words(text)) and sampled_words == copies * size
        assert abs(copies - target / max(source_size, 1)) < 1
        sizes[source] += size
        sampled_sizes[source] += sampled_words
    assert len(actual) == len(rows) and all(row[4] == sizes[row[2]] for row in actual)
    words_per_weight = (0.8 * sizes.total() - 2 * sizes["small"]) / 2.5
    expected_targets = {
        "hot": words_per_weight,
        "middle": words_per_weight,
        None: words_per_weight / 2,
        "small": 2 * sizes["small"],
    }
    assert targets == pytest.approx(expected_targets | {"unweighted": 0, "blank": 0})
    assert all(
        abs(sampled_sizes[source] - target) <= 20 for source, target in targets.items()
    )

    repeated_df = repeat_documents(
        mix_sources(docs.repartition(5), weights, budget=0.8)
    )
    expected = [(row[0], epoch) for row in actual for epoch in range(row[6])]
    assert has_same_rows(collect_results(repeated_df, "doc_id", "epoch"), expected)


@pytest.mark.parametrize(
    "rows, expected", [([], []), ([(1, "word " * 300_000, None)], [(300_000, 2)])]
)
def test_handles_empty_input_and_single_long_document(spark, rows, expected):
    docs = documents(spark, rows, SCHEMA)
    assert (
        collect_results(
            mix_sources(docs, cyclic_weights(docs, [1]), budget=1.6), "size", "copies"
        )
        == expected
    )
