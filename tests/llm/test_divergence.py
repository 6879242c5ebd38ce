import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tallybin.llm import queries
from tallybin.llm.divergence import audit_sources, source_distances, distinctive_terms
from tallybin.llm.term_counts import (
    SUMS_SCHEMA,
    TERMS_SCHEMA,
    SourceProfiles,
    profile_sources,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import finished_stages, make_df, count_shuffled_rows, collect_sorted

SCHEMA = "doc_id long, text string, lang string, source string"


def count_terms(rows, min_documents=3) -> dict[str, dict[str, Counter]]:
    """Count terms by language and source, keeping those in at least `min_documents` documents of the language."""
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))
    return {
        lang: {
            source: Counter(
                {
                    term: count
                    for term, count in term_counts.items()
                    if doc_freqs[lang][term] >= min_documents
                }
            )
            for source, term_counts in sources.items()
        }
        for lang, sources in counts.items()
    }


def reference_divergence_audit(counts, top=200):
    for lang, sources in counts.items():
        lang_counts = sum(sources.values(), Counter())

        def compute_smoothed_freqs(term_counts):
            denominator = term_counts.total() + len(lang_counts)
            return {
                term: 1 + 10**9 * (term_counts[term] + 1) // denominator
                for term in lang_counts
            }

        baseline, source_freqs = compute_smoothed_freqs(lang_counts), {
            source: compute_smoothed_freqs(term_counts)
            for source, term_counts in sources.items()
        }
        for source, p in source_freqs.items():
            other_freqs = {
                other: q for other, q in source_freqs.items() if other != source
            }
            parts = {
                "pair": {
                    other: sum((p[t] - q[t]) ** 2 // q[t] for t in q)
                    for other, q in other_freqs.items()
                },
                "term": {
                    t: (p[t] - baseline[t]) ** 2 // baseline[t]
                    for t in sources[source]
                    if p[t] > baseline[t]
                },
            }
            for part, values in parts.items():
                ranking = sorted(
                    values, key=lambda item: (-values[item], item.encode())
                )
                for rank, item in enumerate(
                    ranking[:top] if part == "term" else ranking, 1
                ):
                    yield lang, source, part, item, values[item], rank


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = ["a", "b", "B", "é", "𝒳", "￮", None, ""]
    records = [
        (
            doc_id,
            generate_text(doc_id, 25),
            rng.choice(["en", "d/e=", None]),
            rng.choice(sources),
        )
        for doc_id in range(90)
    ]
    records += [(*row, "en", "odd") for row in EDGE_CASE_ROWS * 3]
    records += [(1, "ÉTÉ été K K k9k x_y 𝒳 ￮", "en", "marks")] * 3 + [
        (2, generate_text(2, 60_000), "en", "long")
    ]
    # Edge cases: a source with no terms, and languages with only rare terms, no terms, or a single source.
    records += [
        (3, "12 34", "en", "mute"),
        (4, "seul", "fr", "a"),
        (5, "seul", "fr", "b"),
        (6, None, "it", "a"),
    ]
    return records + [(7, "", "it", "b")] + [(8, "uno dos", "es", "a")] * 3


def test_audit_matches_dense_brute_force(large_spark, rows):
    actual_df = audit_sources(documents(large_spark, rows, SCHEMA), top_terms=7)
    assert collect_sorted(actual_df) == sorted(
        reference_divergence_audit(count_terms(rows), top=7)
    )


def test_splitting_vocabulary_across_vectorizers_preserves_counts(spark, rows):
    english_rows = [row for row in rows if row[2] == "en"]
    actual_df = profile_sources(
        documents(spark, english_rows, SCHEMA), min_documents=2, terms_per_fit=900
    ).counts()
    sources = count_terms(english_rows, min_documents=2)["en"]
    assert collect_sorted(actual_df) == sorted(
        ("en", source, *entry)
        for source in sources
        for entry in sources[source].items()
    )


def test_multiple_vectorizers_do_not_shuffle_documents(spark):
    rng = random.Random(1)
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=6)) for _ in range(600)
    ]
    rows = [
        (doc_id, " ".join(rng.choices(words, k=8)), "en", "ab"[doc_id % 2])
        for doc_id in range(30_000)
    ]
    with finished_stages(spark) as stages:
        profiles = profile_sources(make_df(spark, SCHEMA, rows), terms_per_fit=300)
    sources = count_terms(rows)["en"]
    expected = sorted(
        ("en", source, *entry)
        for source in sources
        for entry in sources[source].items()
    )
    assert profiles.terms.select("block").distinct().count() > 1
    assert collect_sorted(profiles.counts()) == expected
    assert 0 < count_shuffled_rows(stages) < len(rows) / 2


def test_small_blocks_give_the_same_distances_and_terms(spark, rows):
    english_rows = [row for row in rows if row[2] == "en"]
    profiles = profile_sources(
        documents(spark, english_rows, SCHEMA).repartition(5), block_cells=200
    )
    expected = sorted(reference_divergence_audit(count_terms(english_rows), top=3))
    assert profiles.terms.select("block").distinct().count() > 3
    for part, actual_df in {
        "pair": source_distances(profiles),
        "term": distinctive_terms(profiles, top=3),
    }.items():
        assert collect_sorted(actual_df) == [
            (*row[:2], *row[3:]) for row in expected if row[2] == part
        ]


def test_divergence_is_exact_for_very_large_counts(spark):
    sources = {
        "a": Counter(x=7 * 10**12 + 1, y=3),
        "b": Counter(y=5 * 10**12, z=10**12 + 7),
    }
    groups = [
        ("en", source, term_counts.total(), 3)
        for source, term_counts in sources.items()
    ]
    terms = [("en", 0, *entry) for entry in enumerate("xyz")]
    lang_counts = sum(sources.values(), Counter())
    sums = [
        (
            "en",
            source,
            0,
            ["xyz".index(term) for term in term_counts],
            list(term_counts.values()),
            [lang_counts[term] for term in term_counts],
        )
        for source, term_counts in sources.items()
    ]
    groups = make_df(
        spark, "lang string, source string, total long, vocabulary long", groups
    )
    profiles = SourceProfiles(
        groups, make_df(spark, TERMS_SCHEMA, terms), make_df(spark, SUMS_SCHEMA, sums)
    )
    for part, actual_df in {
        "pair": source_distances(profiles),
        "term": distinctive_terms(profiles),
    }.items():
        expected = [
            (row[1], *row[3:])
            for row in reference_divergence_audit({"en": sources})
            if row[2] == part
        ]
        assert collect_sorted(actual_df, "source", "item", "value", "rank") == sorted(
            expected
        )


def test_empty_input_returns_no_rows(spark):
    assert audit_sources(documents(spark, [], SCHEMA)).isEmpty()


def test_report_matches_reference_on_sample_documents(spark, tiny_dir):
    table = pq.read_table(
        f"{tiny_dir}/documents.parquet", columns=["doc_id", "text", "lang", "source"]
    )
    report = queries.source_divergence(spark, tiny_dir)
    assert report.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]
    assert collect_sorted(report) == sorted(
        reference_divergence_audit(count_terms(zip(*table.to_pydict().values())))
    )
