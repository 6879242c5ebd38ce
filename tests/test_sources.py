"""Tests for file format round trips and table storage guarantees."""

import csv
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallybin.jobs.loading import load_extracts
from tallybin.operators.audit.checks import profile_columns
from tallybin.operators.warehouse.findings import get_all_findings
from tallybin.session import map_concurrently
from tallybin.sources import extracts, findings_json, quoted_lines, storage
from tallybin.sources.tables import SchemaMismatchError, check_schemas, read_table
from tallybin.sources.versioned import VersionedTable
from tests.support import parse_date, make_df, review_log, collect_sorted

# Synthetic strings that exercise CSV parsing edge cases.
EDGE_CASE_TEXTS = [
    'a "quoted", word',
    '3/8"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "return\ronly",
    "ends in return\r",
    "\n",
    "  padded\t",
    " ",
    "# not a comment",
    "null",
    "nul\x00inside",
    "\x00leading",
    "\ufeffmark",
    "Ø 株 \U0001f529",
    "long " * 40_000,
]


def test_csv_round_trip_preserves_text_and_converts_empty_strings_to_null(
    spark, tmp_path
):
    schema = "first string, amount double, flag boolean, made date, last string"
    rows = [
        (text, index / 3e9, index % 2 == 0, parse_date("2024-02-29"), text)
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    extracts.write_extract(
        make_df(spark, schema, [*rows, rows[0], ("", None, None, None, "")]),
        str(tmp_path),
        "notes",
    )
    loaded_df = extracts.read_extract(spark, str(tmp_path), "notes", schema)
    assert collect_sorted(loaded_df) == collect_sorted(
        make_df(spark, schema, [*rows, rows[0], ()])
    )
    assert any(
        b",True,2024-02-29," in part_file.read_bytes()
        for part_file in (tmp_path / "notes.csv").glob("*.csv")
    )


@pytest.fixture(scope="module")
def small_tasks(spark):
    """Return a session with 2 kB input partitions, so small files are treated as large."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    return session


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_multiline_csv_is_read_in_parallel(
    spark, small_tasks, tmp_path, monkeypatch, ending
):
    # One field spans several input partitions, and its lines look like separate CSV records.
    texts = [text for text in EDGE_CASE_TEXTS[:-1] if "\x00" not in text] * 20 + [
        "7,looks like a row,x\n" * 600
    ]
    texts += ['a"\n""\n"b', "\n\n", "plain"] * 30
    rows = [(index, text, texts[-index - 1][:40]) for index, text in enumerate(texts)]
    with open(tmp_path / "notes.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=ending, quoting=csv.QUOTE_NONNUMERIC).writerows(
            [("id", "a", "b"), *rows]
        )
    materialized_dfs = []
    schema = "id int, a string, b string"

    def spy_materialize(lines_df):
        materialized_dfs.append(storage.materialize(lines_df))
        return materialized_dfs[0]

    monkeypatch.setattr(quoted_lines, "materialize", spy_materialize)
    expected = [
        (index, *(text.replace(ending, "\n") for text in fields))
        for index, *fields in rows
    ]
    for session in (small_tasks, spark):
        assert (
            collect_sorted(
                extracts.read_extract(session, str(tmp_path), "notes", schema)
            )
            == expected
        )
    assert len(materialized_dfs[0].inputFiles()) > 10


@pytest.mark.parametrize(
    ("header", "last", "problem"),
    [
        ("id,b", "1,x", "wrong header"),
        ("id,a", '1,3/8" bolt', "stray quote"),
        ("id,a", "1,x,y", "MALFORMED"),
    ],
)
def test_large_malformed_csv_is_rejected(small_tasks, tmp_path, header, last, problem):
    (tmp_path / "notes.csv").write_text(
        "\n".join([header, *["1,some text"] * 400, last])
    )
    with pytest.raises(Exception, match=problem):
        extracts.read_extract(
            small_tasks, str(tmp_path), "notes", "id int, a string"
        ).collect()


def write_bom_csv(directory: Path, *lines: str, ending: str = "\n") -> None:
    header = "product_number,component_item,qty_per,uom,effective_date"
    (directory / "bill_of_materials.csv").write_bytes(
        ending.join([header, *lines, ""]).encode()
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_invalid_values_are_reported_and_previous_load_is_preserved(
    spark, tmp_path, ending
):
    def load():
        return load_extracts(spark, str(tmp_path), out_dir=str(tmp_path / "staging"))

    write_bom_csv(tmp_path, "P,X,2,EA,2025-01-01", ending=ending)
    load()

    write_bom_csv(
        tmp_path,
        "P1,X,two,EA,2025-02-30",
        "P2,X,NaN,EA,2025",
        "P3,X,3,,",
        ending=ending,
    )
    with pytest.raises(extracts.InvalidValuesError):
        load()
    invalid_df = spark.read.parquet(str(tmp_path / "staging/misfits"))
    assert collect_sorted(invalid_df, "row_key", "value") == [
        ("P1", "2025-02-30"),
        ("P1", "two"),
        ("P2", "2025"),
        ("P2", "NaN"),
    ]
    staged_df = spark.read.parquet(str(tmp_path / "staging/bill_of_materials"))
    assert collect_sorted(staged_df) == [("P", "X", 2, "EA", parse_date("2025-01-01"))]


def test_profile_counts_code_points_and_covers_empty_columns(spark):
    rows = [("a\U0001f529", 0.0, None), ("a\U0001f529", -0.0, None), (None, 1.5, None)]
    df = make_df(spark, "name string, qty double, unused string", rows)
    assert collect_sorted(profile_columns(df)) == [
        ("name", 3, 1, 1, 4),
        ("qty", 3, 0, 2, None),
        ("unused", 3, 3, 0, 0),
    ]
    assert collect_sorted(profile_columns(df.limit(0)), "row_count") == [(0,)] * 3


@pytest.mark.parametrize("table", ["buyer_spreadsheet", "review_log"])
def test_missing_table_raises(spark, tmp_path, table):
    with pytest.raises(FileNotFoundError, match=table):
        read_table(spark, str(tmp_path), table)


def test_schema_check_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    make_df(
        spark, "item_number string, demand_month string, qty bigint", []
    ).write.parquet(str(tmp_path / "true_demand.parquet"))
    with pytest.raises(
        SchemaMismatchError,
        match="demand_month is string, expected date.*channel is missing",
    ):
        check_schemas(spark, str(tmp_path), ["true_demand"])


def test_subject_with_many_findings_is_split_across_documents(spark, tmp_path):
    entry = {
        "kind": "UNRECORDED",
        "subject": "HOT",
        "decision_date": parse_date("2025-11-01"),
    }
    findings_df = get_all_findings(
        review_log(
            spark, entry, *[entry | {"line": n, "amount": n / 7} for n in range(9000)]
        )
    )
    findings_json.write_findings(findings_df, str(tmp_path), "nested")
    documents_df = spark.read.json(
        str(tmp_path / "nested"), findings_json.DOCUMENT_SCHEMA
    )
    assert documents_df.agg(F.max(F.size("subjects.HOT"))).first()[0] <= 4000
    flattened_df = findings_json.read_findings(spark, str(tmp_path), "nested")
    assert collect_sorted(flattened_df) == collect_sorted(
        findings_df, *flattened_df.columns
    )


class TestVersionedTable:
    SCHEMA = "id int, posted date, qty int"
    JANUARY, FEBRUARY = parse_date("2025-01-10"), parse_date("2025-02-10")

    @pytest.fixture
    def table(self, spark, tmp_path) -> VersionedTable:
        table = VersionedTable(spark, str(tmp_path), self.SCHEMA, ["id"], "posted")
        assert table.read().isEmpty()
        table.upsert(
            make_df(
                spark,
                self.SCHEMA,
                [(1, self.JANUARY, 1), (2, self.FEBRUARY, 1), (3, self.FEBRUARY, 1)],
            ),
            0,
        )
        return table

    def test_upsert_rewrites_only_affected_month_partitions(self, spark, table):
        table.upsert(
            make_df(spark, self.SCHEMA, [(2, self.FEBRUARY, 9), (4, self.FEBRUARY, 9)]),
            1,
        )
        assert collect_sorted(table.read(), "id", "qty") == [
            (1, 1),
            (2, 9),
            (3, 1),
            (4, 9),
        ]
        assert [
            partition.name for partition in Path(table.folder).glob("data-1-*/month=*")
        ] == ["month=2025-02-01"]

    def test_upsert_is_idempotent_per_version(self, spark, table):
        table.upsert(make_df(spark, self.SCHEMA, [(1, self.JANUARY, 9)]), 0)
        assert collect_sorted(table.read(), "qty") == [(1,)] * 3

    def test_upsert_rejects_stale_version(self, spark, table):
        updates_df = make_df(spark, self.SCHEMA, [(1, self.JANUARY, 9)])
        table.upsert(updates_df, 1)
        with pytest.raises(ValueError, match="lost its place"):
            table.upsert(updates_df, 0)

    def test_failed_upsert_preserves_previous_version_and_can_be_retried(
        self, spark, table
    ):
        updates_df = make_df(spark, self.SCHEMA, [(1, self.JANUARY, 9)]).repartition(2)
        with pytest.raises(PySparkException, match="disk full"):
            table.upsert(
                updates_df.withColumn("qty", F.raise_error("disk full").cast("int")), 1
            )
        assert (table.versions(), collect_sorted(table.read(), "qty")) == (
            [0],
            [(1,)] * 3,
        )
        table.upsert(updates_df, 1)
        assert collect_sorted(table.read(), "qty") == [(1,), (1,), (9,)]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = storage.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_scope_removes_only_its_own_tables_across_threads(spark):
    def create_scratch_file(num_rows: int) -> Path:
        return Path(
            urlparse(storage.materialize(spark.range(num_rows)).inputFiles()[0]).path
        )

    unscoped_file = create_scratch_file(1)
    with storage.scratch_scope(spark):
        scoped_files = map_concurrently(spark, create_scratch_file, [1, 2])
        assert all(path.exists() for path in scoped_files)
    assert unscoped_file.exists() and not any(path.exists() for path in scoped_files)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_marker_file_is_never_overwritten(spark, tmp_path):
    storage.write_json_atomic(
        spark, str(tmp_path), "done.json", {"on": parse_date("2025-01-01")}
    )
    with pytest.raises(FileExistsError):
        storage.write_json_atomic(spark, str(tmp_path), "done.json", {})
    assert storage.list_names(spark, str(tmp_path)) == ["done.json"]
    assert storage.read_json(spark, str(tmp_path), "done.json") == {"on": "2025-01-01"}
