import math
import random

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tallybin.llm.cells import CellIndex, assign_cells
from tallybin.llm.embedding_dedup import group_similar_vectors
from tallybin.llm.search import quantised_terms, top_k
from tests.llm.corpus import (
    documents,
    collect_results,
    has_same_rows,
    find_component_ids,
)
from tests.support import collect_sorted

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
SPARSE_VECTORS_SCHEMA = "id long, terms array<struct<term string, weight double>>"
INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [1.0, math.inf]]


def reference_top_k(queries, corpus, k, skip_own_id):
    for query_id, query_terms in queries:
        scores = [
            (
                -sum(
                    weight * terms.get(term, 0) for term, weight in query_terms.items()
                ),
                match_id,
            )
            for match_id, terms in corpus
            if not (skip_own_id and match_id == query_id)
        ]
        for rank, (negated_score, match_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, match_id, -negated_score


def test_dense_search_matches_brute_force_across_blocks_and_ties(large_spark):
    rng = random.Random(0)
    rows = [
        (vec_id, [rng.choice([-0.3, 0, 0.001, 0.5]) for _ in range(4)])
        for vec_id in range(-20, 120)
    ]
    rows += [(120, []), (130, [0.5] * 3000)]
    edge_case_rows = [rows[0], (None, [9.0]), *enumerate(INVALID_VECTORS, 200)]
    vectors_df = documents(
        large_spark, rows + edge_case_rows, VECTORS_SCHEMA
    ).withColumnRenamed("vec_id", "id")
    vectors_df = vectors_df.withColumn(
        "terms", quantised_terms(F.col("embedding"), 256)
    )
    quantised_rows = [
        (vec_id, {dim: math.floor(256 * x) for dim, x in enumerate(vector)})
        for vec_id, vector in rows
    ]
    actual_df = top_k(
        vectors_df.filter("id % 2 = 0"),
        vectors_df,
        5,
        skip_own_id=True,
        block_rows=30,
        batch_bytes=20_000,
    )
    assert collect_sorted(actual_df) == sorted(
        reference_top_k(
            [row for row in quantised_rows if row[0] % 2 == 0], quantised_rows, 5, True
        )
    )


def test_sparse_search_ranks_all_rows_when_k_exceeds_corpus_size(spark):
    corpus = [(1, {"a": 1.5, "b": 1.0}), (2, {"c": 4.0}), (3, {"a": -1.0}), (4, {})]
    queries = [(1, {"a": 2.0, "unknown": 9.0}), (7, {})]
    queries_df, corpus_df, empty_df = (
        documents(
            spark,
            [(vec_id, list(terms.items())) for vec_id, terms in rows],
            SPARSE_VECTORS_SCHEMA,
        )
        for rows in (queries, corpus, [])
    )
    assert collect_sorted(top_k(queries_df, corpus_df, 9)) == sorted(
        reference_top_k(queries, corpus, 9, False)
    )
    assert (
        top_k(queries_df, empty_df, 2).isEmpty()
        and top_k(empty_df, corpus_df, 2).isEmpty()
    )


def test_scores_match_reference_across_term_frequencies_and_integer_widths(spark):
    rng = random.Random(1)

    def random_term_weights(scale):
        unique_terms = {f"t{int(rng.paretovariate(0.5))}" for _ in range(8)}
        return {term: rng.randint(-9, 9) * scale for term in sorted(unique_terms)}

    rows = [
        (vec_id, random_term_weights(10**7 if vec_id == 7 else 1))
        for vec_id in range(150)
    ]
    vectors_df = documents(
        spark,
        [(vec_id, list(terms.items())) for vec_id, terms in rows],
        SPARSE_VECTORS_SCHEMA.replace("double", "long"),
    )
    assert collect_sorted(top_k(vectors_df, vectors_df, 3, block_rows=20)) == sorted(
        reference_top_k(rows, rows, 3, False)
    )


def test_raises_on_64_bit_score_overflow(spark):
    vectors_df = documents(spark, [(1, [2e7]), (2, [1e7])], VECTORS_SCHEMA)
    vectors_df = vectors_df.select(
        F.col("vec_id").alias("id"),
        quantised_terms(F.col("embedding"), 256).alias("terms"),
    )
    with pytest.raises(PythonException, match="does not fit in 64 bits"):
        top_k(vectors_df, vectors_df, 1)


def make_vectors_at_cosine(vectors, cosine, rng):
    """Return a random unit vector with exactly the given cosine similarity to each input unit vector."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= np.vecdot(orthogonal, vectors)[:, None] * vectors
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def random_unit_vectors(count, num_dims, rng):
    vectors = rng.normal(size=(count, num_dims))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_high_recall_just_above_threshold_and_no_matches_below(spark):
    rng = np.random.default_rng(0)
    base_vectors = random_unit_vectors(8000, 64, rng)
    vectors = np.concatenate(
        [
            base_vectors,
            make_vectors_at_cosine(base_vectors[:4000], 0.9501, rng),
            make_vectors_at_cosine(base_vectors[4000:], 0.9499, rng),
        ]
    )
    grouped_df = group_similar_vectors(
        documents(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    )
    link_counts = np.array(
        [n_links for _, n_links in collect_sorted(grouped_df, "vec_id", "n_links")]
    ).reshape(2, 2, 4000)
    assert link_counts[:, 0].mean() > 0.97 and link_counts.max() == 1
    assert not link_counts[:, 1].any()


@pytest.mark.parametrize("sample_rows, levels", [(256, 2), (56, 3)])
def test_recall_and_link_counts_with_multilevel_index(large_spark, sample_rows, levels):
    rng = np.random.default_rng(2)
    base_vectors = random_unit_vectors(2000, 64, rng)
    vectors = np.concatenate(
        [base_vectors, make_vectors_at_cosine(base_vectors, 0.9501, rng)]
    )
    index = CellIndex(sample_rows=sample_rows, cell_rows=64)
    assert index.levels(len(vectors)) == levels
    grouped_df = group_similar_vectors(
        documents(large_spark, enumerate(vectors.tolist()), VECTORS_SCHEMA), 0.95, index
    )
    ids, link_counts, component_ids = np.array(
        collect_sorted(grouped_df, "vec_id", "n_links", "component_id")
    ).T
    assert link_counts.mean() > 0.95 and link_counts.max() == 1
    assert (component_ids == np.where(link_counts, ids % 2000, ids)).all() and len(
        ids
    ) == len(vectors)


def make_dense_cluster_with_neighbor_counts(count, typical_cosine):
    """Return a dense cluster of unit vectors and each vector's neighbor count at cosine similarity >= 0.95."""
    rng = np.random.default_rng(count)
    vectors = make_vectors_at_cosine(
        random_unit_vectors(1, 64, rng).repeat(count, axis=0),
        math.sqrt(typical_cosine),
        rng,
    )
    return vectors, np.concatenate(
        [
            (batch @ vectors.T >= 0.95).sum(axis=1) - 1
            for batch in np.array_split(vectors, 20)
        ]
    )


@pytest.mark.parametrize(
    "count, typical_cosine, index",
    [
        (20_000, 0.9, CellIndex()),
        (8000, 0.93, CellIndex()),
        (8000, 0.91, CellIndex(sample_rows=128, cell_rows=128)),
    ],
)
def test_dense_cluster_recall_with_one_and_two_index_levels(
    spark, count, typical_cosine, index
):
    vectors, expected = make_dense_cluster_with_neighbor_counts(count, typical_cosine)
    grouped_df = group_similar_vectors(
        documents(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA), 0.95, index
    )
    link_counts = np.array(collect_sorted(grouped_df, "vec_id", "n_links"))[:, 1]
    assert (link_counts <= expected).all() and link_counts.sum() > 0.95 * expected.sum()


def test_full_recall_finds_all_links(spark):
    vectors, expected = make_dense_cluster_with_neighbor_counts(1500, 0.91)
    index = CellIndex(sample_rows=48, cell_rows=64, recall=1)
    grouped_df = group_similar_vectors(
        documents(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA), 0.95, index
    )
    assert (
        collect_sorted(grouped_df, "vec_id", "n_links") == list(enumerate(expected))
        and expected.any()
    )


def test_comparisons_per_vector_stay_bounded_as_corpus_outgrows_sample(spark):
    index = CellIndex(sample_rows=256, cell_rows=128)

    def count_comparisons_per_vector(count):
        vectors = random_unit_vectors(count, 16, np.random.default_rng(count))
        assignments_df = assign_cells(
            documents(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA).select(
                "embedding"
            ),
            0.95,
            index,
        )
        by_cell = assignments_df.select(
            "home", F.explode("cells").alias("cell")
        ).groupBy("cell")
        _, primary_counts, probe_counts = np.array(
            collect_sorted(by_cell.agg(F.count_if(F.expr("cell = home")), F.count("*")))
        ).T
        assert primary_counts.sum() == count
        return (
            np.array([(primary_counts**2).sum(), (primary_counts * probe_counts).sum()])
            / count
        )

    # Smaller cells put more boundaries within the search radius, so probes increase, but far slower than corpus size.
    primary_growth, total_growth = count_comparisons_per_vector(
        16_000
    ) / count_comparisons_per_vector(1000)
    assert primary_growth < 1.5 and total_growth < 2.5


def test_links_and_groups_match_brute_force_with_tiled_cells(large_spark):
    rng = np.random.default_rng(1)
    chain = [random_unit_vectors(1, 8, rng)]
    for _ in range(6):
        chain.append(make_vectors_at_cosine(chain[-1], 0.96, rng))
    cluster = make_vectors_at_cosine(
        random_unit_vectors(1, 8, rng).repeat(40, axis=0), 0.98, rng
    )
    vectors = np.concatenate(
        [*chain, cluster, cluster[:5], cluster[:2], random_unit_vectors(30, 8, rng)]
    )
    ids = rng.permutation(len(vectors)).tolist()
    adjacency = vectors @ vectors.T >= 0.95
    component_ids = find_component_ids(ids, lambda i, j: adjacency[i, j])
    expected = [
        (vec_id, n_matches - 1, component_id, vec_id == component_id)
        for vec_id, n_matches, component_id in zip(
            ids, adjacency.sum(1).tolist(), component_ids
        )
    ]

    scales = np.array([1e200, 1e-200] + [1.0] * (len(vectors) - 2))[:, None]
    singleton_rows = list(
        enumerate([*INVALID_VECTORS, [], [0.0, -0.0], [0.0, -0.0]], 200)
    )
    high_dim_vector = [0.0] * 2000 + [1.0]
    rows = [
        *zip(ids, (vectors * scales).tolist()),
        *singleton_rows,
        (None, vectors[0].tolist()),
        (300, high_dim_vector),
        (300, high_dim_vector),
    ]
    expected += (
        [(vec_id, 0, vec_id, True) for vec_id, _ in singleton_rows]
        + [(None, 0, None, True)]
        + [(300, 1, 300, True)] * 2
    )
    index = CellIndex(cell_rows=20, block_rows=16, recall=1)
    grouped_df = group_similar_vectors(
        documents(large_spark, rows, VECTORS_SCHEMA), 0.95, index
    )
    assert has_same_rows(
        collect_results(grouped_df, "vec_id", "n_links", "component_id", "kept"),
        expected,
    )


def test_vectors_differing_only_by_signed_zero_share_a_group(spark):
    grouped_df = group_similar_vectors(
        documents(
            spark, [(1, [1.0, 0.0]), (2, [1.0, -0.0]), (3, [0.0, 1.0])], VECTORS_SCHEMA
        )
    )
    assert collect_sorted(grouped_df, "vec_id", "n_links", "component_id") == [
        (1, 1, 1),
        (2, 1, 1),
        (3, 0, 3),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_input_without_valid_vectors(spark, rows):
    assert collect_results(
        group_similar_vectors(documents(spark, rows, VECTORS_SCHEMA)), "kept"
    ) == [(True,)] * len(rows)
