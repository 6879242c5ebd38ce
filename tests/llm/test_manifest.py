import hashlib
import zlib
from functools import reduce

import pyarrow.parquet as pq
import pytest

from tallybin.llm import queries
from tallybin.llm.manifest import (
    LEAF_FIELDS,
    build_manifest,
    leaf_digest,
    verify_documents,
    with_proofs,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_results,
    has_same_rows,
)
from tests.support import make_arrow_table, collect_sorted

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
ROWS = [
    *((7 * i - 20, "web", "en", 2**63 - 1, generate_text(i, 5)) for i in range(3)),
    *((doc_id, "book", "en", doc_id, text) for doc_id, text in EDGE_CASE_ROWS),
    *((doc_id, None, None, 3, "-") for doc_id in range(20, 24)),
    *(
        (30 + i, "", lang, 0, generate_text(0, 40_000))
        for i, lang in enumerate(["", "𝒳", "￮"])
    ),
]


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row) -> str:
    return digest(
        *(
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in row
        )
    )


def build_merkle_tree(nodes: list[str], arity: int) -> tuple[str, list[list[dict]]]:
    """Return the Merkle root and an inclusion proof for each node."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    sibling_groups = [
        nodes[start : start + arity] for start in range(0, len(nodes), arity)
    ]
    root, parent_proofs = build_merkle_tree(
        [digest(*group) for group in sibling_groups], arity
    )
    return root, [
        [{"before": "".join(group[:i]), "after": "".join(group[i + 1 :])}, *proof]
        for group, proof in zip(sibling_groups, parent_proofs)
        for i in range(len(group))
    ]


def reference_manifest(rows, arity=2):
    """Yield each row with its leaf hash, language subtree root, Merkle root and inclusion proof."""
    langs = sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], leaf_of(row))
    )
    lang_groups = [[row for row in sorted_rows if row[2] == lang] for lang in langs]
    subtrees = [
        build_merkle_tree(list(map(leaf_of, lang_rows)), arity)
        for lang_rows in lang_groups
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    for lang_rows, (subroot, proofs), subroot_proof in zip(
        lang_groups, subtrees, subroot_proofs
    ):
        for row, proof in zip(lang_rows, proofs):
            yield row, leaf_of(row), subroot, root, proof + subroot_proof


@pytest.mark.parametrize(
    ("rows", "arity"), [(ROWS, 2), (ROWS, 3), (ROWS[:1], 2), ([], 2)]
)
def test_proofs_match_reference_merkle_tree(large_spark, rows, arity):
    leaves_df = documents(large_spark, rows, SCHEMA).withColumn(
        "leaf", leaf_digest(*LEAF_FIELDS)
    )
    proofs_df = with_proofs(leaves_df.selectExpr("*", "1 AS root", "2 AS tree"), arity)
    expected = (
        [(row[0], *rest, 2) for row, *rest in reference_manifest(rows, arity)]
        if rows
        else []
    )
    assert has_same_rows(
        collect_results(
            proofs_df, "doc_id", "leaf", "subroot", "root", "proof", "tree"
        ),
        expected,
    )


def test_verification_passes_only_for_unmodified_documents_in_manifest(spark):
    rows = [(None, "a", "en", 1, "x"), (1, "a", "en", 1, "y"), (2, "a", "de", 1, "z")]
    manifest = build_manifest(documents(spark, rows, SCHEMA))
    root = next(reference_manifest(rows))[3]
    candidate_df = documents(
        spark, [*rows[:2], (2, "a", "de", 1, "Z"), (3, *rows[1][1:])], SCHEMA
    )
    actual = collect_sorted(
        verify_documents(candidate_df, manifest, root), "doc_id", "verified"
    )
    assert actual == [(None, True), (1, True), (2, False), (3, False)]


def test_report_flags_exactly_the_tampered_rows(spark, tmp_path):
    rows = ROWS + [
        (doc_id, "web", "de", doc_id if doc_id % 2 else None, "x")
        for doc_id in range(100, 140)
    ]
    pq.write_table(make_arrow_table(SCHEMA, rows), tmp_path / "documents.parquet")
    expected = []
    for row, leaf, subroot, root, proof in reference_manifest(rows):
        is_tampered = (
            None not in (row[0], row[3]) and zlib.crc32(str(row[0]).encode()) % 7 == 0
        )
        candidate_leaf = (
            leaf_of((*row[:3], row[3] + 1, row[4])) if is_tampered else leaf
        )
        computed_root = reduce(
            lambda node, step: digest(step["before"], node, step["after"]),
            proof,
            candidate_leaf,
        )
        siblings_digest = digest(*(step["before"] + step["after"] for step in proof))
        expected.append(
            (
                row[0],
                leaf,
                subroot,
                root,
                siblings_digest,
                computed_root,
                not is_tampered,
            )
        )
    assert not all(row[-1] for row in expected)
    assert has_same_rows(
        collect_sorted(queries.manifest_proofs(spark, str(tmp_path))), expected
    )
