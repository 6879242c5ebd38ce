"""Check job results against equivalent reference SQL queries."""

import pytest

from tallybin.jobs import statements
from tests.support import JOBS

JOBS_WITH_SQL = [name for name in JOBS if statements.has_statement(name)]


def test_approximate_lead_time_quantiles_are_within_one_percent_rank_error(runs, sql):
    exact = sql.query(
        """SELECT canonical_supplier, coalesce(year(order_date)::TEXT, 'all'), list_sort(list(lead_days))
        FROM purchase_lines WHERE received_date IS NOT NULL AND supplier_id IS NOT NULL
        GROUP BY canonical_supplier, ROLLUP (year(order_date))""",
        "purchase_lines",
    )
    lead_times = {
        (supplier, year): lead_days
        for supplier, year, lead_days in zip(*exact.to_pydict().values())
    }
    estimates = runs["approx_supplier_leads"].to_pylist()
    assert len(estimates) == len(lead_times)
    for row in estimates:
        lead_days = lead_times[row["supplier_id"], row["order_year"]]
        line_count = len(lead_days)
        assert row["received_lines"] == line_count
        assert row["p50_days"] <= row["p80_days"] <= row["p90_days"]
        for percentile in (50, 80, 90):
            ranks = [
                rank
                for rank, days in enumerate(lead_days, 1)
                if days == row[f"p{percentile}_days"]
            ]
            assert any(
                abs(rank - line_count * percentile / 100) <= 0.01 * line_count + 1
                for rank in ranks
            )


def test_approximate_distinct_counts_are_within_five_percent(runs, sql):
    exact = sql.query(
        """SELECT period, count(*) AS postings, count(DISTINCT item_number) AS distinct_items,
            count(DISTINCT job_id) AS distinct_documents, count(DISTINCT user_id) AS distinct_users
        FROM inventory_transactions,
            unnest([strftime(txn_date, '%Y-%m'), strftime(txn_date, '%Y'), 'all']) periods(period)
        GROUP BY period ORDER BY period"""
    )
    estimates = runs["approx_ledger_profile"].sort_by("period")
    for estimate, expected in zip(
        estimates.to_pylist(), exact.to_pylist(), strict=True
    ):
        assert estimate.pop("period") == expected.pop("period")
        assert estimate["postings"] == expected["postings"]
        assert estimate == pytest.approx(expected, rel=0.05, abs=2)
