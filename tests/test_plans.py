"""Tests for the physical plan properties that determine performance on a large ledger."""

import re
import shutil

import pytest

from tallybin.jobs import audit, loading, policy
from tallybin.operators.forecast import series
from tallybin.operators.warehouse import corrections
from tallybin.plans.forecast import ForecastPlan
from tests.support import make_large_data_session, assert_same_rows


@pytest.fixture
def explain(spark, large_spark, capsys):
    for session in (spark, large_spark):
        session.conf.set("spark.sql.maxMetadataStringLength", "2000")

    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def find_ledger_scans(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "inventory_transactions" in line
    ]


def test_usage_scans_ledger_once_with_column_pruning_and_predicate_pushdown(
    spark, tiny_dir, explain
):
    (scan,) = find_ledger_scans(explain(ForecastPlan(spark, tiny_dir).weekly_usage))
    assert (
        "ReadSchema: struct<item_number:string,txn_date:date,type:string,qty:double>"
        in scan
    )
    assert re.search(r"PushedFilters: \[[^\]]*In\(type, \[BACKFLUSH,ISSUE\]\)", scan)


@pytest.mark.parametrize(
    "dataset", ["weekly_usage", "monthly_usage", "inventory_position"]
)
def test_postings_are_partially_aggregated_before_shuffle(
    large_spark, tiny_dir, explain, dataset
):
    plan = explain(getattr(ForecastPlan(large_spark, tiny_dir), dataset))
    (scan,) = find_ledger_scans(plan)
    pre_shuffle_plan = plan[: plan.index(scan)].rsplit("Exchange", 1)[1]
    assert "partial_sum" in pre_shuffle_plan


def find_ancestor_operators(plan: str, scan: str) -> list[str]:
    """Return the plan lines for the ancestors of `scan`, from its parent up to the root."""
    lines, path = plan.splitlines(), [scan]
    for line in reversed(lines[: lines.index(scan)]):
        if len(line) - len(line.lstrip(" :+-")) < len(path[-1]) - len(
            path[-1].lstrip(" :+-")
        ):
            path.append(line)
    return path[1:]


def test_corrections_join_does_not_shuffle_or_broadcast_staged_ledger(
    spark, tiny_dir, tmp_path, explain
):
    session = make_large_data_session(spark)
    session.conf.set("spark.sql.shuffle.partitions", "7")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    tables_dir = tmp_path / "tables"
    tables_dir.mkdir()
    for name in ("inventory_transactions", "posting_corrections"):
        (tables_dir / f"{name}.parquet").symlink_to(f"{tiny_dir}/{name}.parquet")
    for _ in range(2):
        loading.warehouse_staging(
            session, str(tables_dir), out_dir=str(tmp_path / "staged")
        )
    source = ForecastPlan(spark, tiny_dir)
    expected = corrections.correct_postings(source.corrections, source.ledger).toArrow()

    # The copy is not registered in the catalog, which simulates reading the original from a later application.
    for staging_dir in (
        tmp_path / "staged",
        shutil.copytree(tmp_path / "staged", tmp_path / "copy"),
    ):
        staged = ForecastPlan(session, str(staging_dir))
        corrected_df = corrections.correct_postings(staged.corrections, staged.ledger)
        for joined_df in (
            corrected_df,
            corrections.logged_postings(staged.correction_entries, staged.ledger),
        ):
            plan = explain(joined_df)
            (scan,) = find_ledger_scans(plan)
            ancestors = "".join(find_ancestor_operators(plan, scan))
            assert (
                "Join" in ancestors
                and "Exchange" not in ancestors
                and "Broadcast" not in plan
            )
        assert_same_rows(corrected_df.toArrow(), expected)


def test_build_weekly_series_adds_no_shuffle(large_spark, tiny_dir, explain):
    plan = ForecastPlan(large_spark, tiny_dir)
    series_df = series.build_weekly_series(plan.weekly_usage, plan.calendar)
    assert explain(series_df).count("Exchange") == explain(plan.weekly_usage).count(
        "Exchange"
    )


def test_features_use_stored_series_without_shuffle_or_window(spark, tiny_dir, explain):
    plan = explain(ForecastPlan(spark, tiny_dir).weekly_features)
    assert not re.search("Exchange hashpartitioning|Window|lambdafunction|Python", plan)


@pytest.mark.parametrize("job", [audit.error_examples, policy.queue_summary])
def test_top_n_applies_partial_window_group_limit_before_shuffle(
    spark, tiny_dir, explain, job
):
    assert re.search("WindowGroupLimit.*Partial", explain(job(spark, tiny_dir)))
