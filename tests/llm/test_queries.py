"""Tests for the operators with production parameters and for the pipeline, run on Parquet directories."""

import hashlib
import math
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallybin.llm import queries
from tallybin.session import map_concurrently
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    EDGE_CASE_ROWS,
    generate_text,
    split_words,
)
from tests.support import make_arrow_table, assert_same_rows, collect_sorted

EXTRA_COLUMNS = [name for name in COLLIDING_COLUMNS if name.isidentifier()] + [
    "score",
    "spans",
    "size",
    "copies",
    "fingerprint",
]
DOCUMENTS_SCHEMA = (
    "doc_id long, text string, source string, n_chars long, "
    + ", ".join(f"`{name}` string" for name in EXTRA_COLUMNS)
)

# The email address is fictitious.
PII_TEXT = f"{generate_text(1000, 60)} ann@example.com {generate_text(1001, 5)}"
LOW_QUALITY_DOC_IDS = range(0, 300, 4)


def write_tables(folder, rows):
    docs = [
        (
            doc_id,
            text,
            "ab"[doc_id % 2] if doc_id else None,
            len(text or ""),
            *EXTRA_COLUMNS,
        )
        for doc_id, text in rows
    ]
    labels = [
        (doc_id, int(doc_id not in LOW_QUALITY_DOC_IDS), 0) for doc_id in range(200)
    ] + [(None, None, None)]
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, docs), folder / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table("doc_id long, quality int, toxic int", labels),
        folder / "labels.parquet",
    )
    return str(folder)


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 60).replace(
                " ", "### " if doc_id in LOW_QUALITY_DOC_IDS else " "
            ),
        )
        for doc_id in range(300)
    ]
    rows += [
        (400, PII_TEXT),
        (401, generate_text(1, 60).replace(" ", "\n")),
        (402, generate_text(1, 60)),
        (403, generate_text(999, 30_000)),
    ]
    return write_tables(
        tmp_path_factory.mktemp("corpus"), rows + [rows[2], *EDGE_CASE_ROWS]
    )


def test_pipeline_applies_every_stage(spark, corpus_dir, tmp_path):
    packed = corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).collect()
    tables = [pq.read_table(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]]
    assert all(
        table.schema.names == make_arrow_table(DOCUMENTS_SCHEMA, []).schema.names
        for table in tables
    )
    assert all(
        set(table[name].to_pylist()) == {name}
        for table in tables
        for name in EXTRA_COLUMNS
    )
    filtered, deduplicated, redacted, mixed = (
        Counter(table["doc_id"].to_pylist()) for table in tables
    )

    assert (
        set(range(300)) - set(filtered) == set(LOW_QUALITY_DOC_IDS) and filtered[2] == 2
    )
    assert set(filtered - deduplicated) - set(dict(EDGE_CASE_ROWS)) == {2, 401, 402}
    assert redacted == deduplicated
    redacted_row = next(row for row in tables[2].to_pylist() if row["doc_id"] == 400)
    assert redacted_row["text"] == PII_TEXT.replace("ann@example.com", "[EMAIL]")
    assert redacted_row["n_chars"] == len(redacted_row["text"])
    assert set(mixed) <= set(deduplicated) and mixed[400] == 2
    assert Counter(row.doc_id for row in packed if row.piece == 0) == mixed


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).isEmpty()


def test_reports_contain_digests_of_operator_output(spark, corpus_dir):
    reports = (
        queries.repeated_passages,
        queries.simhash_groups,
        queries.personal_data,
        queries.packed_sequences,
    )
    session = spark.newSession()
    repeats, groups, pii, packed = map_concurrently(
        session,
        lambda report: {
            row.doc_id: tuple(row)[1:] for row in report(session, corpus_dir).collect()
        },
        reports,
    )
    num_bytes = len(generate_text(1, 60).encode())
    assert repeats[402] == (num_bytes, num_bytes, 1, hashlib.sha256().hexdigest())
    assert repeats[9004] == (3, 0, 0, hashlib.sha256(b"One").hexdigest())
    assert groups[9002] == ("0" * 16, 9001)
    span = f"email:{PII_TEXT.index('ann@')}:{PII_TEXT.index('.com') + 4}"
    assert pii[400] == (1, 0, 0, 0, hashlib.sha256(span.encode()).hexdigest(), span)
    assert packed[9001][:4] == (0, 0, 1, zlib.crc32(bytes(4)))


def test_source_mix_allocates_150_percent_of_corpus_by_source_weight(spark, tmp_path):
    # Sources "a", "b" and null have 100, 200 and 300 words, weighted 3:1:2. Of the 900-word budget, "a" is capped at 200 and the rest is split 1:2.
    rows = [
        (doc_id, generate_text(doc_id, 10 * (1 + doc_id % 2)))
        for doc_id in range(1, 21)
    ] + [(0, generate_text(0, 300))]
    totals_df = (
        queries.source_mix(spark, write_tables(tmp_path, rows))
        .groupBy("source_size", "target")
        .sum("taken")
    )
    assert collect_sorted(totals_df) == [
        (100, 200, 200),
        (200, pytest.approx(700 / 3), 240),
        (300, pytest.approx(1400 / 3), 600),
    ]


def test_language_model_trains_on_80_percent_split(spark, tmp_path):
    rows = [
        (doc_id, f"{generate_text(doc_id, 30)} only{doc_id}") for doc_id in range(60)
    ]
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id, _ in rows}
    train_tokens = [
        word
        for doc_id, text in rows
        if not held_out[doc_id]
        for word in [*split_words(text), None]
    ]
    in_vocab_counts = [
        sum(word in train_tokens for word in [*split_words(text), None])
        for _, text in rows
    ]
    report_df = queries.language_model_scores(spark, write_tables(tmp_path, rows))
    expected = [
        (doc_id, held_out[doc_id], 32, in_vocab_counts[doc_id], len(train_tokens))
        for doc_id, _ in rows
    ]
    assert (
        collect_sorted(
            report_df, "doc_id", "held_out", "n_tokens", "n_known", "train_tokens"
        )
        == expected
    )


def test_embedding_groups_use_cosine_threshold_of_0_95(spark, tmp_path):
    angles = [0, math.acos(0.951), 2 * math.acos(0.951), -math.acos(0.949)]
    rows = [
        (vec_id, [math.cos(angle), math.sin(angle)])
        for vec_id, angle in enumerate(angles)
    ]
    pq.write_table(
        make_arrow_table("vec_id long, embedding array<float>", rows),
        tmp_path / "embeddings.parquet",
    )
    expected = [(0, 1, 0, True), (1, 2, 0, False), (2, 1, 0, False), (3, 0, 3, True)]
    assert collect_sorted(queries.embedding_groups(spark, str(tmp_path))) == expected


def test_training_labels_exclude_holdout(spark, corpus_dir):
    train_ids = {
        row.doc_id
        for row in queries.read_training_labels(spark, corpus_dir, "quality")
        .dropna()
        .collect()
    }
    assert train_ids == {
        doc_id for doc_id in range(200) if zlib.crc32(str(doc_id).encode()) % 3 != 1
    }


@pytest.mark.parametrize(
    "report, label",
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifier_accuracy_on_holdout_sample(spark, data_dir, report, label):
    scored_df = (
        report(spark, data_dir)
        .filter("held_out")
        .join(queries.read_table(spark, data_dir, "labels"), "doc_id")
    )
    assert scored_df.selectExpr(f"avg(int(predicted = {label}))").first()[0] > 0.95


def test_nearest_vectors_match_reference_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/embeddings.parquet").create_view("embeddings")
    expected = connection.sql(queries.NEAREST_VECTORS_SQL).to_arrow_table()
    assert_same_rows(queries.nearest_vectors(spark, data_dir).toArrow(), expected)
