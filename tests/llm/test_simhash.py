import random

import numpy as np
import pytest
import xxhash

from tallybin.llm.simhash import (
    build_band_masks,
    drop_near_duplicates,
    group_near_duplicates,
    find_hamming_pairs,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_results,
    has_same_rows,
    find_component_ids,
    split_words,
)


def reference_fingerprint(text):
    words = split_words(text)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def flip_random_bits(value, num_bits, rng):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 9])
def test_hamming_pairs_match_brute_force(radius):
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(4)]
    fingerprints = [
        flip_random_bits(rng.choice(centres), rng.randint(0, radius + 1), rng)
        for _ in range(300)
    ]
    starts, stops = np.sort(
        [[rng.randint(0, 300) for _ in fingerprints] for _ in range(2)], axis=0
    )
    expected = {
        (i, j)
        for i in range(300)
        for j in range(starts[i], stops[i])
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    }
    assert (
        set(
            zip(
                *find_hamming_pairs(
                    np.array(fingerprints, np.uint64), starts, stops, radius
                )
            )
        )
        == expected
    )


@pytest.mark.parametrize("count, masks", [(10**6, 4), (10**9, 10), (10**12, 20)])
def test_fingerprints_within_radius_match_on_at_least_one_band_mask(count, masks):
    rng = random.Random(0)
    band_masks = build_band_masks(3, count)
    assert len(band_masks) == masks
    for difference in (flip_random_bits(0, 3, rng) for _ in range(2000)):
        assert any(difference & mask == 0 for mask in band_masks)


def test_groups_match_brute_force_with_tiled_cells(large_spark):
    rng, words, rows = random.Random(0), generate_text(1, 1500).split(), []
    for doc_id in rng.sample(range(60), 60):
        words[rng.randrange(1500)] = f"w{doc_id}"
        rows.append((doc_id, " ".join(words)))
    rows += [
        (100, rows[0][1].replace(" ", "\n ").replace("a", "A")),
        (101, generate_text(2, 30_000)),
        *EDGE_CASE_ROWS,
    ]
    rows_with_id = [row for row in rows if row[0] is not None]
    fingerprints = [reference_fingerprint(text) for _, text in rows_with_id]
    component_ids = find_component_ids(
        [row[0] for row in rows_with_id],
        lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 3,
    )
    expected = [
        *zip([row[0] for row in rows_with_id], fingerprints, component_ids),
        (None, reference_fingerprint(dict(rows)[None]), None),
    ]
    grouped_df = group_near_duplicates(documents(large_spark, rows), block_rows=4)
    actual = collect_results(grouped_df, "doc_id", "fingerprint", "component_id")
    assert has_same_rows(
        [
            (doc_id, fingerprint % 2**64, component_id)
            for doc_id, fingerprint, component_id in actual
        ],
        expected,
    )
    assert len(set(component_ids[:60])) < 10 < len(set(fingerprints[:60]))


def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = documents(
        spark, [(2, generate_text(1, 50)), (1, generate_text(1, 50)), *EDGE_CASE_ROWS]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert has_same_rows(
        collect_results(deduplicated_df, "doc_id"),
        zip([1, 9001, 9004, 9005, None, 9006, 9007, 9007]),
    )


def test_deduplication_avoids_shuffling_text_with_few_duplicates(spark, capsys):
    deduplicated_df = drop_near_duplicates(
        spark.range(6).selectExpr("id AS doc_id", "concat('text ', id % 3) AS text")
    )
    deduplicated_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 1, 2]


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()
