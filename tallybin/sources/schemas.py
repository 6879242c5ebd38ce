"""Declared schemas of the source tables."""

SCHEMAS = {
    "inventory_transactions": """
        txn_id string, item_number string, txn_date date, txn_time string, type string, qty double,
        uom string, job_id string, reason_code string, location string, user_id string""",
    "item_master": """
        item_number string, description string, uom string, purchase_uom string, uom_conversion double,
        item_class string, standard_cost double, reorder_point double, safety_stock double,
        master_lead_time_days int, primary_supplier_id string, status string, created_by string,
        created_date date, last_updated date""",
    "supplier_master": """
        supplier_id string, supplier_name string, supplier_type string, payment_terms string,
        status string""",
    "purchase_orders": """
        po_id string, line int, item_number string, description_text string, supplier_id string,
        order_date date, promised_date date, received_date date, qty_ordered double, qty_received double,
        unit_price double, status string, rush boolean, freight double""",
    "production_orders": """
        order_id string, product_number string, configuration_code string, qty_ordered int,
        qty_completed int, customer_id string, booked_date date, release_date date, due_date date,
        completed_date date, status string, hold_reason string, delay_days int""",
    "service_orders": """
        order_id string, line int, item_number string, customer_id string, order_date date, ship_date date,
        qty double, unit_price double""",
    "bill_of_materials": """
        product_number string, component_item string, qty_per double, uom string, effective_date date""",
    "cycle_counts": """
        count_id string, item_number string, count_date date, system_qty double, counted_qty double,
        counter_id string, program string""",
    "buyer_spreadsheet": """
        item_ref string, on_hand_note string, lead_time_note string, reorder_note string,
        preferred_supplier_note string, last_updated date""",
    "posting_corrections": """
        correction string, txn_id string, detail string, reviewed_by string, corrected_date date""",
    "review_log": """
        review_id bigint, kind string, subject string, line int, target string, amount double,
        verdict string, event_date date, decision_date date""",
    "shortages": """
        shortage_id bigint, item_number string, report_date date, job_ids array<string>, reported_by string""",
    "true_demand": "item_number string, demand_month date, channel string, qty bigint",
    "daily_positions": """
        item_number string, scenario string, position_date date, physical double, book double,
        demand double, unmet double, is_short boolean, order_suppressed boolean, inbound_overdue boolean""",
}

# Columns renamed for clarity during staging. Downstream steps use the new names.
STAGING_COLUMN_RENAMES = {
    "inventory_transactions": {"type": "txn_type"},
    "item_master": {"uom": "stock_uom"},
    "purchase_orders": {"rush": "is_rush"},
}
