import random
import re

import pyarrow.parquet as pq
import pytest

from tallybin.llm import queries
from tallybin.llm.license_texts import NOTICES, Template
from tallybin.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_results,
    has_same_rows,
)
from tests.support import make_arrow_table, collect_sorted

LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def reference_license_search(text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (pos, label)
        for phrase, label in LICENSE_PHRASES.items()
        for pos in range(len(words))
        if words[pos : pos + len(phrase.split())] == phrase.split()
    ]
    positions = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


def test_report_matches_reference_search_and_uses_no_python_udfs(
    spark, tmp_path, capsys
):
    rng = random.Random(0)
    words = "MIT mit License license LİCENSE licensed apache General public lesser émit 2".split()
    separators = [" ", " ", "\n", "_", ", ", " ", "\x00"]
    rows = [
        (
            doc_id,
            "".join(rng.choice(words) + rng.choice(separators) for _ in range(doc_id)),
        )
        for doc_id in range(200)
    ]
    rows += [
        rows[150],
        (None, "mit license"),
        (300, generate_text(0, 80_000) + " MIT license" * 20_000),
        *EDGE_CASE_ROWS,
    ]
    pq.write_table(
        make_arrow_table("doc_id long, text string", rows),
        tmp_path / "documents.parquet",
    )
    report = queries.license_mentions(spark, str(tmp_path))
    actual = collect_sorted(report)
    assert has_same_rows(
        [row[:6] for row in actual],
        [(doc_id, *reference_license_search(text)) for doc_id, text in rows],
    )
    for *_, base_labels, labels, score in actual:
        assert set(labels.split(",")) - {"lgpl"} == set(
            base_labels.split(",")
        ) and score == bool(labels)
    report.explain()
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", capsys.readouterr().out)


def test_each_notice_matches_only_its_own_license(spark):
    rows = [
        (label, f"{generate_text(1, 30)}\n# {notice.upper()}\n{generate_text(2, 30)}")
        for label, notice in NOTICES.items()
    ]
    rows += [
        ("cc-by-nc-sa", "Licensed under CC BY-NC-SA 4.0."),
        (None, generate_text(3, 500) + " the terms of the license"),
    ]
    actual = collect_results(
        scan_licenses(documents(spark, rows, "doc_id string, text string")),
        "doc_id",
        "licenses",
    )
    assert has_same_rows(
        actual, [(label, [label] if label else []) for label, _ in rows]
    )


def test_fuzzy_matching_merges_nearby_alignment_diagonals(large_spark):
    words = [f"w{i}" for i in range(40)]
    texts = {
        "inserted": ["x", *words[:20], "y", "z", *words[20:]],
        "deleted": words[:15] + words[18:],
        "replaced": [*words[:10], "x", *words[11:]],
        "twice": words + words,
        "just enough": words[12:],
        "too little": words[13:],
        "torn apart": words[:20] + ["x"] * 11 + words[20:],
        "swapped": words[20:] + words[:20],
        "stuttered": words[:5] * 50 + words,
        "kelvin": ["\u212a", "K"],
    }
    docs = documents(
        large_spark,
        zip(texts, map(" ".join, texts.values())),
        "doc_id string, text string",
    )
    scanned_df = scan_licenses(
        docs, [Template("long", " ".join(words), 0.7), Template("letter", "k")]
    )
    actual = {
        name: [(match["start"], match["end"], match["score"]) for match in matches]
        for name, matches in collect_results(scanned_df, "doc_id", "matches")
        if matches
    }
    assert actual == {
        "inserted": [(1, 43, 40 / 42)],
        "deleted": [(0, 37, 37 / 40)],
        "replaced": [(0, 40, 39 / 40)],
        "twice": [(0, 40, 1), (40, 80, 1)],
        "just enough": [(0, 28, 0.7)],
        "stuttered": [(240, 290, 40 / 50)],
        "kelvin": [(1, 2, 1)],
    }


def test_handles_empty_input_and_rejects_invalid_templates(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
    for templates in ([], [Template("blank", " ... ")]):
        with pytest.raises(ValueError, match="template"):
            scan_licenses(documents(spark, []), templates)
