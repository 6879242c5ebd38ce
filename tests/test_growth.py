"""Scalability tests for inputs where a naive plan would grow quadratically or worse, or repeatedly scan the ledger."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tallybin.operators import ordering, similarity
from tallybin.operators.audit import postings
from tallybin.operators.warehouse import bills
from tallybin.operators.warehouse.resolution import resolve_items
from tallybin.plans.audit import AuditPlan
from tallybin.plans.policy import PolicyPlan
from tallybin.sources.storage import materialize
from tallybin.sources.versioned import VersionedTable
from tests.support import make_df, review_log, staged, collect_sorted


def track_scratch_row_counts(monkeypatch, module) -> list[int]:
    """Patch `module.materialize` to append each scratch table's row count to the returned list."""
    row_counts = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(module, "materialize", materialize_and_count)
    return row_counts


def make_near_duplicate_sets(spark, num_sets: int, size: int):
    """Build a DataFrame of token sets that share all but one token."""
    tokens = F.array_append(
        F.lit([f"common{i:02}" for i in range(size - 1)]),
        F.format_string("own%d", "id"),
    )
    return spark.range(num_sets).select(
        F.format_string("%05d", "id").alias("id"), tokens.alias("tokens")
    )


def make_conflicts_df(spark, pairs):
    return make_df(
        spark,
        "id string, other string",
        sorted({*pairs, *(pair[::-1] for pair in pairs)}),
    )


@pytest.mark.parametrize("size", [10, 12])
def test_spanning_pairs_grow_linearly_with_near_duplicate_cluster_size(spark, size):
    pairs_df = similarity.find_spanning_pairs(
        make_near_duplicate_sets(spark, 20_000, size),
        0.8,
        (),
        make_conflicts_df(spark, []),
    )
    assert collect_sorted(pairs_df.groupBy("id").count()) == [("00000", 19_999)]


def test_best_match_avoids_all_pairs_comparison_for_long_near_duplicates(
    spark, monkeypatch
):
    row_counts = track_scratch_row_counts(monkeypatch, similarity)
    token_sets_df = make_near_duplicate_sets(spark, 20_000, 12)
    assert (
        similarity.find_best_matches(token_sets_df, token_sets_df, 0.62)
        .filter("id = match")
        .count()
        == 20_000
    )
    assert max(row_counts) <= 2 * 12 * 20_000


@pytest.mark.parametrize("other_conflicts", [0, 0.4])
def test_spanning_pairs_preserve_connected_components_after_excluding_conflicts(
    spark, other_conflicts
):
    rng, sets = random.Random(3), {}
    for i in range(240):
        base_tokens = [f"{i % 12}-{j}" for j in range(8 + i % 12 // 2)]
        unique_tokens = [f"own{i}-{j}" for j in range(rng.randint(0, 2))]
        sets[f"{i:03}"] = {
            *base_tokens[: len(base_tokens) - rng.randint(0, 2)],
            *unique_tokens,
        }
    similar_pairs = [
        (a, b)
        for a, b in combinations(sets, 2)
        if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8
    ]
    conflicting_ids = set(rng.sample(sorted(sets), 150))
    conflicts = {
        pair
        for pair in similar_pairs
        if set(pair) <= conflicting_ids or rng.random() < other_conflicts
    }

    def find_components(pairs):
        component_by_id = {set_id: frozenset([set_id]) for set_id in sets}
        for left, right in pairs:
            if (left, right) not in conflicts:
                component_by_id |= dict.fromkeys(
                    merged := component_by_id[left] | component_by_id[right], merged
                )
        return set(component_by_id.values())

    token_sets_df = make_df(
        spark,
        "id string, tokens array<string>",
        [(set_id, sorted(tokens)) for set_id, tokens in sets.items()],
    )
    spanning_pairs = collect_sorted(
        similarity.find_spanning_pairs(
            token_sets_df, 0.8, (), make_conflicts_df(spark, conflicts)
        ),
        "id",
        "match",
    )
    assert set(spanning_pairs) < set(similar_pairs) and find_components(
        spanning_pairs
    ) == find_components(similar_pairs)


def test_flatten_boms_merges_paths_between_two_cycles(spark, monkeypatch):
    levels = [
        ["TOP"],
        *([f"S{depth}-{i}" for i in range(10)] for depth in range(9)),
        ["END"],
    ]
    edges = [
        (parent, child)
        for parents, children in zip(levels, levels[1:])
        for parent in parents
        for child in children
    ]
    edges += [
        ("TOP", "TWIN"),
        ("TWIN", "TOP"),
        ("END", "LAST"),
        ("LAST", "END"),
        ("LAST", "PART"),
    ]
    row_counts = track_scratch_row_counts(monkeypatch, bills)
    flattened_df = bills.flatten_boms(
        staged(spark, "bill_of_materials", [(*edge, 1.0) for edge in edges])
    )
    assert collect_sorted(flattened_df.filter("product_number = 'TWIN'")) == [
        ("TWIN", "PART", 1e9, 10**9, 13)
    ]
    assert max(row_counts) < 1000


def test_only_skewed_movement_keys_are_sorted_in_slices(large_spark, monkeypatch):
    # A third of the postings share one hot key, with ten every other day. The rest come in pairs, 0 to 2 days apart.
    ledger_df = large_spark.range(9000).selectExpr(
        "format_string('%05d', id) AS txn_id",
        "if(id < 3000, 'HOT', string(id div 2)) AS item_number",
        "DATE '2024-01-01' + int(if(id < 3000, id div 10 * 2, id % 2 * (id div 2 % 3))) AS txn_date",
        "inline(array(('08:00', 'ISSUE', 1d, '', '', ''))) AS (txn_time, txn_type, qty, job_id, location, user_id)",
    )
    row_counts = track_scratch_row_counts(monkeypatch, ordering)
    expected = [(f"{i:05}", 0) for i in range(3000) if i % 10]
    expected += [
        (f"{i:05}", i // 2 % 3) for i in range(3001, 9000, 2) if i // 2 % 3 < 2
    ]
    assert (
        collect_sorted(
            postings.find_repeated_movements(postings.fingerprint_movements(ledger_df)),
            "txn_id",
            "gap_days",
        )
        == expected
    )
    assert row_counts == [3000]


def test_upsert_writes_incrementally_and_compaction_expires_old_layers(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), "id long, qty int", ["id"], max_layers=3
    )
    table.upsert(spark.range(100).withColumn("qty", F.lit(0)), 0)
    for version in (1, 2, 3):
        table.upsert(spark.range(version, 4).withColumn("qty", F.lit(version)), version)
    assert collect_sorted(table.read()) == [
        (key, key if key < 4 else 0) for key in range(100)
    ]
    assert sorted(
        spark.read.parquet(str(layer)).count() for layer in tmp_path.glob("data-*/all")
    ) == [1, 100]


@pytest.mark.parametrize(
    "kind, dataset, most",
    [
        (AuditPlan, "error_register", 4),
        (PolicyPlan, "reorder_queue", 3),
        (AuditPlan, "corrected_ledger", 2),
    ],
)
def test_ledger_scan_count_is_bounded_without_broadcast_joins(
    large_spark, tiny_dir, kind, dataset, most
):
    plan = kind(large_spark, tiny_dir)
    scan_count = large_spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_count.add(1)
        yield from batches

    plan.use(ledger=plan.ledger.coalesce(1).mapInArrow(count_scans, plan.ledger.schema))
    getattr(plan, dataset).collect()
    assert 0 < scan_count.value <= most
