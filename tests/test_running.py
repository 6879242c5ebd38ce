"""Tests for settings, plans and the CLI."""

import json
import time

import pytest

from tallybin import cli
from tallybin.jobs import policy
from tallybin.plans.base import Plan, dataset
from tallybin.settings import DEFAULTS
from tests.support import JOBS, parse_date, collect_sorted


def test_default_calendar_periods_and_origins():
    calendar = DEFAULTS.calendar
    assert (calendar.month_count, calendar.week_count, calendar.complete_weeks) == (
        42,
        184,
        183,
    )
    assert (calendar.validation_week, calendar.test_week, calendar.go_live_week) == (
        80,
        106,
        157,
    )
    assert calendar.forward_origins[:2] == [
        parse_date("2026-01-01"),
        parse_date("2026-01-05"),
    ]
    assert calendar.retrain_origins[:2] == [
        parse_date("2026-01-01"),
        parse_date("2026-02-02"),
    ]


@pytest.mark.parametrize(
    "changes",
    [{"polcy": {}}, {"policy": {"hold": 1}}, {"calendar": {"as_of": "2020-01-01"}}],
)
def test_invalid_settings_are_rejected(changes):
    with pytest.raises(ValueError):
        DEFAULTS.updated(changes)


def test_calendar_override_shifts_reorder_schedule(spark, tiny_dir):
    settings = DEFAULTS.updated(
        {"calendar": {"go_live": "2026-02-04", "as_of": "2026-02-22"}}
    )
    origins_df = (
        policy.reorder_schedule(spark, tiny_dir, settings).select("origin").distinct()
    )
    assert collect_sorted(origins_df) == [
        (parse_date("2026-02-04"),),
        (parse_date("2026-02-09"),),
        (parse_date("2026-02-16"),),
    ]


def test_dataset_is_built_once_under_concurrent_access(spark):
    class SlowPlan(Plan):
        @dataset
        def token(self) -> object:
            time.sleep(0.1)
            return object()

    assert len(set(SlowPlan(spark, "nowhere").gather(*["token"] * 5))) == 1
    assert SlowPlan(spark, "nowhere", token="given").token == "given"
    with pytest.raises(TypeError, match="no dataset tokn"):
        SlowPlan(spark, "nowhere", tokn="given")


def test_cli_lists_all_jobs(capsys):
    cli.main([])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_cli_runs_job_with_settings_overrides(spark, tiny_dir, tmp_path):
    settings_path = tmp_path / "settings.json"
    result_path = str(tmp_path / "result")
    settings_path.write_text(json.dumps({"policy": {"order_max_lines": 1}}))
    cli.main(
        [
            "order_consolidation",
            "--data",
            tiny_dir,
            "--settings",
            str(settings_path),
            "--result",
            result_path,
        ]
    )
    assert set(collect_sorted(spark.read.parquet(result_path), "new_line")) == {(1,)}


@pytest.mark.parametrize(
    "line",
    [
        "no_such_job --data x",
        "flat_bom",
        "score_week --data x",
        "flat_bom --data x --conf spark.master",
        "flat_bom --data x --out y",
        "flat_bom --data x --settings none.json",
    ],
)
def test_cli_reports_invalid_arguments_before_starting_spark(line, capsys):
    with pytest.raises(SystemExit):
        cli.main(line.split())
    assert "error:" in capsys.readouterr().err
