"""Tests for persisted job outputs and rerun behavior."""

import json
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tallybin.jobs import monitoring, policy
from tallybin.operators.warehouse.corrections import get_latest_corrections
from tallybin.plans.base import Plan
from tallybin.settings import DEFAULTS
from tallybin.sources.extracts import OPERATIONAL_TABLES
from tests.support import JOBS, assert_same_rows, collect_sorted


def load_json(path) -> dict:
    return json.loads(path.read_text())


def test_staging_tables_and_column_profile_match_source_data(spark, data_dir, runs):
    profile = {
        (row.pop("table_name"), row.pop("column_name")): tuple(row.values())
        for row in runs["extract_load"].to_pylist()
    }
    for table in OPERATIONAL_TABLES:
        source_df = Plan(spark, data_dir).staged(table).replace("", None)
        expected = source_df.toArrow()
        loaded_df = runs.stored("extract_load", f"staging/{table}").select(
            source_df.columns
        )
        assert_same_rows(loaded_df.toArrow(), expected)
        for name, values in zip(expected.column_names, expected.columns):
            char_count = (
                pc.sum(pc.utf8_length(values), min_count=0).as_py()
                if values.type == pa.string()
                else None
            )
            assert profile.pop((table, name)) == (
                len(values),
                values.null_count,
                pc.count_distinct(values).as_py(),
                char_count,
            )
    assert not profile


@pytest.mark.parametrize("form", ["extracts", "staging"])
@pytest.mark.parametrize("job", ["order_consolidation", "count_reconciliation"])
def test_jobs_run_on_csv_extracts_and_staging_tables(spark, runs, sql, form, job):
    assert_same_rows(
        JOBS[job](spark, str(runs.output("extract_load") / form)).toArrow(), sql[job]
    )


def test_ingested_ledger_reads_as_source_table_of_accepted_postings(spark, runs, sql):
    expected = sql.query(
        """FROM inventory_transactions SEMI JOIN item_master USING (item_number)
        WHERE type IN ('ISSUE', 'BACKFLUSH', 'RECEIPT', 'ADJUST')"""
    )
    ingested_df = Plan(spark, str(runs.output("stream_ledger_ingest"))).source(
        "inventory_transactions"
    )
    assert_same_rows(ingested_df.toArrow(), expected)


def test_range_checks_record_passes_and_row_counts(runs, sql):
    summary = load_json(runs.output("extract_range_checks") / "summary.json")
    assert summary["passed"] == sql["extract_range_checks"]["status"].to_pylist().count(
        "PASS"
    )
    assert summary["row_counts"]["item_master"] == sql["item_resolution"].num_rows


def test_findings_are_partitioned_by_kind(runs):
    for kind, row_count in Counter(runs["findings_export"]["kind"].to_pylist()).items():
        assert (
            pq.read_table(
                runs.output("findings_export") / f"flat/kind_table={kind}"
            ).num_rows
            == row_count
        )


def test_stored_correction_log_round_trips_valid_corrections(runs, sql):
    reloaded_df = get_latest_corrections(
        runs.stored("correction_log", "valid_corrections")
    )
    expected_valid = sql.query("FROM correction_log WHERE is_valid", "correction_log")
    assert_same_rows(
        reloaded_df.withColumnRenamed("is_readable", "is_valid").toArrow(),
        expected_valid,
    )
    invalid_df = runs.stored("correction_log", "invalid_corrections")
    assert (
        invalid_df.count() == sql["correction_log"].num_rows - expected_valid.num_rows
    )


def test_corrected_ledger_is_partitioned_by_month(runs):
    assert (
        len(list(runs.output("corrected_ledger").glob("corrected_ledger/txn_month=*")))
        == 42
    )


def test_exported_series_are_sorted_within_each_file(runs):
    files = list(runs.output("mart_export").glob("consumption_*/*.parquet"))
    assert len(files) >= 5
    for table in map(pq.read_table, files):
        assert table == table.sort_by(
            [(name, "ascending") for name in table.column_names[:2]]
        )


def test_stored_error_register_includes_error_names(runs):
    assert (
        len(
            set(
                collect_sorted(
                    runs.stored("error_register", "error_register").dropna(),
                    "error_name",
                )
            )
        )
        == 16
    )


def test_stored_reason_counts_cover_all_current_uncertain_balances(runs):
    balances = runs["balance_reliability"].to_pylist()
    uncertain_balances = [
        row
        for row in balances
        if (row["as_of"], row["reliability"]) == (DEFAULTS.calendar.as_of, "uncertain")
    ]
    reason_counts = dict(
        collect_sorted(
            runs.stored("balance_reliability", "uncertain_today"),
            "group_name",
            "item_count",
        )
    )
    assert reason_counts.keys() == {"large variance", "no recent count"}
    assert sum(reason_counts.values()) == len(uncertain_balances)


def test_each_weekly_usage_load_records_its_cutoff_date(runs):
    version_files = sorted(
        runs.output("weekly_usage_merge").glob("weekly_usage/versions/*.json")
    )
    assert [load_json(path)["note"]["through"] for path in version_files] == [
        "2025-11-30",
        "2026-03-31",
        "2026-06-30",
    ]


def test_every_cost_metric_includes_its_basis(runs):
    costs = load_json(runs.output("cost_of_errors") / "cost_of_errors.json")
    assert {name: metric["value"] for name, metric in costs["totals"].items()} == runs[
        "cost_of_errors"
    ].to_pylist()[0]
    bases = [
        costs["totals"][name]["basis"]
        for name in ("measured_total", "working_capital_net", "labor_cost")
    ]
    assert bases == ["measured", "simulated", "estimated"]
    assert (
        len(costs["master_trust_scorecard"]["rows"])
        == len(costs["posting_trust_scorecard"]["rows"])
        == 7
    )
