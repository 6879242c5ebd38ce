"""An in-memory plan and row builders for small synthetic datasets with hand-calculated expected results."""

from datetime import timedelta

from tallybin.plans.costs import CostPlan
from tallybin.plans.monitoring import MonitoringPlan
from tallybin.terms import CORRECTION_TEXTS
from tests.support import parse_date, staged


class InMemoryPlan(CostPlan, MonitoringPlan):
    """A plan that reads source tables from the given rows. Omitted tables are empty."""

    def __init__(self, spark, **tables):
        super().__init__(spark, data_dir="")
        self.tables = tables
        for review_id, entry in enumerate(tables.get("review_log", [])):
            entry["review_id"] = review_id

    def staged(self, table: str):
        return staged(self.spark, table, self.tables.get(table, []))


def item(number, cost=1.0, **fields):
    defaults = {"item_class": "X", "status": "ACTIVE", "master_lead_time_days": 10}
    return {"item_number": number, "standard_cost": cost} | defaults | fields


def make_posting(number, iso_date, kind, qty, **fields):
    defaults = {"txn_id": f"{number} {iso_date} {qty}", "txn_time": "08:00"}
    return (
        {
            "item_number": number,
            "txn_date": parse_date(iso_date),
            "type": kind,
            "qty": qty,
        }
        | defaults
        | fields
    )


def make_po_line(po_id, number, iso_date, qty=1, price=1.0, lead=None, **fields):
    dates = {
        "order_date": parse_date(iso_date),
        "received_date": (
            None if lead is None else parse_date(iso_date) + timedelta(lead)
        ),
    }
    defaults = {"line": 1, "status": "CLOSED", "rush": False, "freight": 0.0}
    return (
        {"po_id": po_id, "item_number": number, "qty_ordered": qty, "unit_price": price}
        | dates
        | defaults
        | fields
    )


def make_position(number, iso_date, physical=0.0, **fields):
    flags = dict.fromkeys(("is_short", "order_suppressed", "inbound_overdue"), False)
    defaults = {"scenario": "as_is", "book": 0.0, "demand": 0.0, "unmet": 0.0}
    return (
        {
            "item_number": number,
            "position_date": parse_date(iso_date),
            "physical": physical,
        }
        | flags
        | defaults
        | fields
    )


def job(
    order_id, product_number, release_date, completed_date=None, ordered=1, built=0
):
    dates = {
        "release_date": parse_date(release_date),
        "completed_date": completed_date and parse_date(completed_date),
    }
    return {
        "order_id": order_id,
        "product_number": product_number,
        "qty_ordered": ordered,
        "qty_completed": built,
    } | dates


def make_cycle_count(number, iso_date, counted_qty, book_qty=100, program="CYCLE"):
    return (
        f"{number} {iso_date}",
        number,
        parse_date(iso_date),
        book_qty,
        counted_qty,
        None,
        program,
    )


def make_correction(kind, txn_id, iso_date, detail=None):
    return {
        "correction": CORRECTION_TEXTS[kind],
        "txn_id": txn_id,
        "detail": detail,
        "corrected_date": parse_date(iso_date),
    }


def merge(retired_item, surviving_item):
    return {
        "kind": "DUPLICATE",
        "subject": retired_item,
        "target": surviving_item,
        "verdict": "MERGE",
    }


def make_finding(kind, subject, **fields):
    return {"kind": kind, "subject": subject} | fields
