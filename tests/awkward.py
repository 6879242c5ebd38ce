"""A copy of the small sample tables with edge cases that the schemas allow but clean data does not cover.

All added rows, names and malformed strings are synthetic test data.
"""

import random
from datetime import timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallybin.sources.schemas import SCHEMAS
from tallybin.terms import CORRECTION_TEXTS
from tests.support import parse_date

NULLABLE_COLUMNS = {
    "inventory_transactions": "uom job_id reason_code location user_id",
    "item_master": "description uom purchase_uom item_class standard_cost reorder_point safety_stock",
    "supplier_master": "supplier_name supplier_type",
    "purchase_orders": "description_text supplier_id promised_date received_date qty_received",
    "production_orders": "completed_date",
    "buyer_spreadsheet": "on_hand_note last_updated",
    "posting_corrections": "detail",
    "review_log": "line target amount verdict event_date",
}
KEYLESS_TABLES = (
    "bill_of_materials",
    "buyer_spreadsheet",
    "posting_corrections",
    "true_demand",
)

# Maps each added item number to its item master lead time in days.
NEW_ITEMS = {
    "CHAIN-1": 10,
    "CHAIN-2": 45,
    "CHAIN-3": 75,
    "INTO-DEAD": 7,
    "INTO-UNKNOWN": 7,
    "DEAD-MERGED": 7,
    "SELF": 0,
    "REVERSED": -5,
    "SLOW-1": 355,
    "SLOW-2": 400,
    "SLOW-3": 2000,
    "OUT-OF-RANGE": 14,
    "RM": 21,
    "ÉLE-\U0001d7d9": 21,
}


def write_edge_case_tables(source_dir: str, output_dir: Path) -> None:
    chance = random.Random(7)
    source_tables = {
        name: pq.read_table(path)
        for name in SCHEMAS
        if (path := Path(source_dir, f"{name}.parquet")).exists()
    }
    tables = {name: table.to_pylist() for name, table in source_tables.items()}
    for name, columns in NULLABLE_COLUMNS.items():
        for row in tables[name]:
            row.update(
                {column: None for column in columns.split() if chance.random() < 0.05}
            )
    for name in KEYLESS_TABLES:
        tables[name] += chance.sample(tables[name], len(tables[name]) // 5)
    for add_rows in (
        _add_items,
        _add_findings,
        _add_postings,
        _add_corrections,
        _add_bills,
        _add_documents,
    ):
        add_rows(tables, chance)
    for name, rows in tables.items():
        chance.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source_tables[name].schema),
            output_dir / f"{name}.parquet",
        )


def _add_items(tables: dict, chance: random.Random) -> None:
    descriptions = [
        'Hex Bolt 1/4" Zinc',
        "zinc BOLT hex .25",
        "Hex Bolt 0.250 Zinc Long",
        "***",
        "Hex Nut 2/8",
    ]
    for item_number, lead_time_days in NEW_ITEMS.items():
        tables["item_master"].append(
            {
                "item_number": item_number,
                "description": chance.choice(descriptions),
                "uom": "EA",
                "purchase_uom": chance.choice(["EA", "BX", "ea"]),
                "item_class": chance.choice([None, "MISC", ""]),
                "standard_cost": chance.choice([None, 0.0, -2.0, 3.5]),
                "reorder_point": chance.choice([None, 0.0, -3.0, 20.5]),
                "master_lead_time_days": lead_time_days,
                "primary_supplier_id": chance.choice([None, "", "ALIAS-1"]),
                "status": "ACTIVE",
                "created_date": parse_date("2020-01-01"),
            }
        )
        tables["true_demand"] += [
            {
                "item_number": item_number,
                "demand_month": parse_date(f"{year}-{month:02}-01"),
                "channel": "DIRECT",
                "qty": qty,
            }
            for year in (2022, 2024, 2025, 2026)
            for month in range(1, 13)
            if (qty := chance.randrange(-9, 12)) >= -1
        ]
    supplier_names = [
        "Vel Mora, Inc.",
        "VEL-MORA",
        "Co",
        "co.",
        "株式会社",
        "株式会社",
        "\u212aelvin\n",
        "elvin",
    ]
    tables["supplier_master"] += [
        {"supplier_id": f"ALIAS-{i}", "supplier_name": name}
        for i, name in enumerate(supplier_names)
    ]
    notes = ["1,200 left", "99999999999", "", "٣ or so", "007"]
    tables["buyer_spreadsheet"] += [
        {"item_ref": f"nick {i}", "on_hand_note": note} for i, note in enumerate(notes)
    ]


def _add_findings(tables: dict, chance: random.Random) -> None:
    review_ids = count(10**6)

    def add_finding(kind: str, subject: str, **fields) -> None:
        entry = {
            "review_id": next(review_ids),
            "kind": kind,
            "subject": subject,
            "decision_date": parse_date("2026-02-01"),
        }
        tables["review_log"].append(entry | fields)

    merges = {
        "CHAIN-1": "CHAIN-2",
        "CHAIN-2": "CHAIN-3",
        "INTO-DEAD": "DEAD-MERGED",
        "INTO-UNKNOWN": "UNKNOWN",
        "DEAD-MERGED": "CHAIN-3",
        "SELF": "SELF",
        "REVERSED": "CHAIN-3",
    }
    for retired, survivor in merges.items():
        add_finding("DUPLICATE", retired, target=survivor, verdict="MERGE")
    add_finding("DUPLICATE", "REVERSED", line=2, target="CHAIN-3", verdict="REJECT")
    add_finding("DEAD_ITEM", "DEAD-MERGED", verdict="DEACTIVATED")
    add_finding("DEAD_ITEM", "DEAD-MERGED")
    add_finding("SUPPLIER_ALIAS", "ALIAS-1", target="ALIAS-0")
    add_finding("SUPPLIER_ALIAS", "ALIAS-0", target="NO-SUCH-SUPPLIER")
    add_finding("SUPPLIER_ALIAS", "ALIAS-2")
    for kind in ("", "new/kind=1", "Ünknown kind"):
        add_finding(kind, 'a "subject"\n', line=-1)
    for i, item_number in enumerate([*NEW_ITEMS, "UNKNOWN"]):
        add_finding(
            "UNRECORDED",
            item_number,
            line=1,
            amount=chance.choice([-4.0, 0.0, 33.0]),
            event_date=parse_date("2025-05-05"),
        )
        add_finding("UOM_FACTOR", item_number, amount=chance.choice([None, 12.0]))
        add_finding("NICKNAME", f"nick {i}", target=item_number)
    add_finding("BOM_CHANGE", "LOOP-A", line=1, target="SLOW-1", amount=2.5)
    add_finding("BOM_CHANGE", "LOOP-A", line=2, target="SLOW-1", amount=1.0)
    add_finding("BOM_CHANGE", "SELF", line=1, target="RM", amount=4.0)


def _random_date(chance: random.Random):
    return parse_date("2022-11-01") + timedelta(chance.randrange(1400))


def _add_postings(tables: dict, chance: random.Random) -> None:
    txn_types = ["ISSUE"] * 5 + [
        "BACKFLUSH",
        "RECEIPT",
        "RECEIPT",
        "ADJUST",
        "ADJUST",
        "RETURN",
        "SCRAP",
        "move",
    ]
    item_numbers = [
        item_number
        for item_number in [*NEW_ITEMS, "UNKNOWN"]
        if item_number != "OUT-OF-RANGE"
    ]
    postings = [
        {
            "item_number": chance.choice(item_numbers),
            "txn_date": _random_date(chance),
            "type": (txn_type := chance.choice(txn_types)),
            "qty": chance.randrange(-20, 60) / 4 * (6 if txn_type == "RECEIPT" else 1),
            "uom": chance.choice(["EA", "BX", None]),
            "job_id": chance.choice(
                [None, "", "SO-1", "so-1", "LOOP-JOB-0", "LOOP-JOB-1"]
            ),
            "reason_code": chance.choice([None, "", "adj", "ADJ", "COUNT", "CYCLE"]),
        }
        for _ in range(1500)
    ]
    postings += [
        {
            **postings[0],
            "type": "ISSUE",
            "txn_date": parse_date("2025-03-31") + timedelta(i % 2),
        }
        for i in range(400)
    ]
    postings += [
        {
            **postings[-1],
            "item_number": "OUT-OF-RANGE",
            "txn_date": parse_date(f"{year}-01-04"),
        }
        for year in (2021, 2027)
    ]
    postings += [
        {**postings[-3], "job_id": None, field: "DOCK"}
        for field in ("job_id", "location", "user_id")
    ]
    tables["inventory_transactions"] += [
        {"txn_id": f"ODD-{i}", "txn_time": chance.choice(["08:00", "08:01"]), **posting}
        for i, posting in enumerate(postings)
    ]
    tables["cycle_counts"] += [
        {
            "count_id": f"ODD-{i}",
            "item_number": chance.choice(item_numbers),
            "count_date": chance.choice(
                [
                    _random_date(chance),
                    parse_date("2025-12-31"),
                    parse_date("2026-04-01"),
                ]
            ),
            "system_qty": chance.choice([-5.0, 0.0, 0.5, 40.0]),
            "counted_qty": chance.choice([0.0, 40.0, 41.0]),
            "program": chance.choice(["ANNUAL", "CYCLE", "SPOT"]),
        }
        for i in range(150)
    ]


def _add_corrections(tables: dict, chance: random.Random) -> None:
    details = [
        None,
        "",
        "->",
        "50 -> 5",
        " 5.5->0.25 ",
        "1 -> 2 -> 3",
        "5 -> -1",
        "5. -> 1",
        "5 -> 1\n",
        "A -> RM",
    ]
    tables["posting_corrections"] += [
        {
            "correction": chance.choice(
                [*CORRECTION_TEXTS.values(), "Quantity corrected"]
            ),
            "txn_id": f"ODD-{chance.randrange(-5, 150)}",
            "detail": chance.choice(details),
            "corrected_date": parse_date(
                chance.choice(["2025-11-30", "2026-01-15", "2026-05-01"])
            ),
        }
        for _ in range(600)
    ]


def _add_bills(tables: dict, chance: random.Random) -> None:
    edges = [
        ("LOOP-TOP", "LOOP-A"),
        ("LOOP-TOP", "LOOP-B"),
        ("LOOP-A", "LOOP-B"),
        ("LOOP-B", "LOOP-C"),
        ("LOOP-C", "LOOP-A"),
        ("LOOP-C", "LOOP-C"),
        ("LOOP-A", "CHAIN-2"),
        ("LOOP-B", "CHAIN-3"),
        ("LOOP-C", "SELF"),
        ("LOOP-C", "UNKNOWN"),
    ]
    tables["bill_of_materials"] += [
        {
            "product_number": parent,
            "component_item": child,
            "qty_per": chance.choice([0.5, 2.0, 3.0, -1.0]),
        }
        for parent, child in edges
    ]
    for i in range(40):
        booked_date = parse_date("2025-06-01") + timedelta(chance.randrange(400))
        tables["production_orders"].append(
            {
                "order_id": f"LOOP-JOB-{i}",
                "product_number": ["LOOP-TOP", "NO-BILL", "LOOP-B"][i % 3],
                "qty_ordered": chance.randrange(-1, 6),
                "qty_completed": chance.randrange(-1, 6),
                "booked_date": booked_date,
                "release_date": booked_date + timedelta(chance.randrange(-9, 20)),
                "due_date": booked_date + timedelta(chance.randrange(60)),
                "completed_date": chance.choice([None, booked_date + timedelta(40)]),
                "status": chance.choice(["OPEN", "open", "COMPLETED"]),
                "delay_days": chance.choice([-2, 0, 0, 9]),
            }
        )


def _add_documents(tables: dict, chance: random.Random) -> None:
    for i in range(400):
        order_date = chance.choice(
            [
                _random_date(chance),
                parse_date("2025-08-04") + timedelta(chance.randrange(9)),
            ]
        )
        tables["purchase_orders"].append(
            {
                "po_id": f"ODD-{i // 12}",
                "line": i % 12,
                "item_number": chance.choice(
                    ["CHAIN-1", "CHAIN-2", "CHAIN-3", "DEAD-MERGED", "UNKNOWN", "MISC"]
                ),
                "description_text": chance.choice(
                    [None, "", "?!", "hex bolt 1/4", "BOLT zinc hex 0.25 asap"]
                ),
                "supplier_id": chance.choice(
                    [None, "ALIAS-0", "ALIAS-1", "ALIAS-1", "ALIAS-1", "ALIAS-2"]
                ),
                "order_date": order_date,
                "received_date": chance.choice(
                    [None, order_date + timedelta(chance.randrange(-5, 60))]
                ),
                "qty_ordered": chance.choice([-2.0, 0.0, 7.5, 40.0]),
                "qty_received": chance.choice([None, 7.5, 50.0]),
                "unit_price": chance.choice([-1.0, 0.0, 2.25, 9.0]),
                "status": chance.choice(["OPEN", "CLOSED", "CANCELLED", "open"]),
                "rush": chance.random() < 0.2,
                "freight": chance.choice([0.0, 12.5]),
            }
        )
    item_scenarios = [
        ("CHAIN-2", "as_is"),
        ("CHAIN-3", "as_is"),
        ("UNKNOWN", "as_is"),
        ("RM", "corrected"),
        ("RM", "lean"),
    ]
    tables["daily_positions"] += [
        {
            "item_number": item_number,
            "scenario": scenario,
            "position_date": parse_date("2025-07-01") + timedelta(offset),
            **{
                amount: float(chance.randrange(-2, 9))
                for amount in ("physical", "book", "demand", "unmet")
            },
            **{
                flag: chance.random() < 0.4
                for flag in ("is_short", "order_suppressed", "inbound_overdue")
            },
        }
        for item_number, scenario in item_scenarios
        for offset in range(380)
        if chance.random() < 0.9
    ]
