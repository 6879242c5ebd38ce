"""Test text normalisation, and check similarity joins and clustering against brute force."""

import random
from itertools import combinations

import pytest

from tallybin.functions.text import description_tokens, first_figure, supplier_key
from tallybin.operators.components import connected_components
from tallybin.operators.similarity import find_best_matches, find_similar_pairs
from tallybin.operators.warehouse.resolution import resolve_items
from tallybin.sources.storage import materialize
from tests.support import make_df, review_log, staged, collect_sorted

TOKEN_SETS_SCHEMA = "id int, tokens array<string>"


def evaluate(spark, column_fn, texts) -> list:
    return [
        row[0]
        for row in make_df(spark, "text string", [(t,) for t in texts])
        .select(column_fn("text"))
        .collect()
    ]


def test_supplier_key_normalises_names_to_lowercase_ascii_letters(spark):
    expected_keys = {
        "NORTH-GATE": "northgate",
        "North Gate, Inc.": "northgate",
        "Ferroco": "ferro",
        "Acme Co Ltd": "acmeco",
        "\u212aelvin Müller 2": "elvinmller",
        "株式会社": "",
        None: None,
    }
    assert evaluate(spark, supplier_key, expected_keys) == list(expected_keys.values())


def test_extracts_first_integer_from_note(spark):
    expected_values = {
        "about 1,200": 1,
        "007 left": 7,
        "2147483647": 2147483647,
        "2147483648": None,
        "٣": None,
        "": None,
    }
    assert evaluate(spark, first_figure, expected_values) == list(
        expected_values.values()
    )


def test_numeric_tokens_are_deduplicated_by_value(spark):
    expected_counts = {
        "1/4 .25 0.250 002/008": 1,
        "10 10.0 010 20/2": 1,
        "0 0.0 .0 0/7": 1,
        "1/3 2/6": 1,
        "1/3 0.3333333333333333": 2,
        "12345678901234567890123 12345678901234567890124": 2,
        f"{'9' * 60} 0{'9' * 60} {'9' * 59}8": 2,
        "5 5. 1/0 2/0 1.2.3 1.5/3": 6,
        'Bolt, BOLT;bolt"': 1,
        "\u212a Ø": 0,
    }
    assert list(map(len, evaluate(spark, description_tokens, expected_counts))) == list(
        expected_counts.values()
    )


def make_near_duplicate_sets(seed: int) -> list[frozenset]:
    """Generate clusters of similar token sets from a small vocabulary, sized above and below the long-set threshold."""
    vocabulary = [f"w{i}" for i in range(60)]
    base_sets = [
        random.Random(size).sample(vocabulary, size) for size in [*range(1, 19), 40]
    ]
    rng = random.Random(seed)
    variants = {
        frozenset(
            rng.sample(base_tokens, max(1, len(base_tokens) - rng.randrange(4)))
            + rng.sample(vocabulary, rng.randrange(3))
        )
        for base_tokens in base_sets
        for _ in range(12)
    }
    return sorted(variants, key=sorted)


def jaccard(a: frozenset, b: frozenset) -> float:
    return len(a & b) / len(a | b)


def make_token_sets_df(spark, sets):
    return make_df(
        spark,
        TOKEN_SETS_SCHEMA,
        [(set_id, sorted(tokens)) for set_id, tokens in enumerate(sets)],
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_similar_pairs_match_brute_force(spark, threshold):
    sets = make_near_duplicate_sets(1)
    pairs = [
        (a, b, jaccard(sets[a], sets[b])) for a, b in combinations(range(len(sets)), 2)
    ]
    expected = [pair for pair in pairs if pair[2] >= threshold]
    assert len(expected) > 100
    assert (
        collect_sorted(find_similar_pairs(make_token_sets_df(spark, sets), threshold))
        == expected
    )


def test_best_match_picks_highest_similarity_and_breaks_ties_by_lowest_id(spark):
    probes = make_near_duplicate_sets(2)
    catalog = make_near_duplicate_sets(3)
    expected = []
    for probe_id, probe in enumerate(probes):
        similarities = [jaccard(probe, entry) for entry in catalog]
        if (best_score := max(similarities)) >= 0.62:
            expected.append((probe_id, similarities.index(best_score), best_score))
    assert (
        collect_sorted(
            find_best_matches(
                make_token_sets_df(spark, probes),
                make_token_sets_df(spark, catalog),
                0.62,
            )
        )
        == expected
    )


@pytest.mark.parametrize(("shared", "own"), [(5, 1), (30, 5)])
def test_prunes_below_threshold_pairs_that_share_boilerplate(spark, shared, own):
    # Without pruning, these candidate pairs would require billions of comparisons.
    boilerplate = {f"w{i}" for i in range(shared)}
    sets = [
        boilerplate | {f"{set_id}-{i}" for i in range(own)} for set_id in range(50_000)
    ]
    sets.append(sets[0] | {"extra"})
    assert collect_sorted(
        find_similar_pairs(materialize(make_token_sets_df(spark, sets)), 0.8),
        "id",
        "match",
    ) == [(0, 50_000)]


def reference_clusters(edges) -> dict:
    cluster_by_node = {}
    for a, b in edges:
        merged = cluster_by_node.get(a, {a}) | cluster_by_node.get(b, {b})
        cluster_by_node.update(dict.fromkeys(merged, merged))
    return cluster_by_node


def test_numbers_over_38_digits_are_compared_by_value(spark):
    digits = "1234567890" * 4
    numeric_strings = [
        f"{digits}.5",
        f"00{digits}.500",
        f"{digits}.6",
        digits,
        f"{digits}.0",
    ]
    rows = (
        make_df(spark, "text string", zip(numeric_strings))
        .select(description_tokens("text"))
        .collect()
    )
    assert rows[0] == rows[1] != rows[2] != rows[3] == rows[4]


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(4).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, n) for n in range(300, 400)],
        (500, 501),
        (501, 502),
        (502, 500),
    ]
    expected = sorted(
        (node, min(members)) for node, members in reference_clusters(edges).items()
    )
    assert (
        collect_sorted(connected_components(make_df(spark, "a int, b int", edges)))
        == expected
    )
