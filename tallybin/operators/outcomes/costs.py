"""Financial impact of data quality errors in the report year, and the remaining exposure.

`costs` is the output of `item_costs`; `costs_with_cause` adds each record's primary error cause.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybin.functions import erp
from tallybin.functions.columns import (
    clip_lower,
    first_match,
    fill_null,
    tally,
    texts,
    total,
)
from tallybin.functions.dates import in_period
from tallybin.operators.frames import sum_by, summarise, union_all, with_total_row
from tallybin.operators.joins import (
    join_with_preaggregation,
    lookup_join,
    with_membership_flag,
)
from tallybin.operators.outcomes.valuation import NO_CAUSE
from tallybin.operators.warehouse.balances import (
    get_balance_changes,
    compute_balances,
    with_balance_as_of,
)
from tallybin.operators.warehouse.corrections import is_kind
from tallybin.operators.warehouse.findings import get_findings
from tallybin.operators.warehouse.resolution import filter_live_records, with_article
from tallybin.settings import Calendar, CostAssumptions
from tallybin.sources.storage import materialize
from tallybin.terms import (
    ACTUAL_SCENARIO,
    ARTICLE_KEY,
    CORRECTED_SCENARIO,
    TRACED_CAUSES,
)


def expedite_costs(
    rush_orders: DataFrame, positions: DataFrame, records: DataFrame, calendar: Calendar
) -> DataFrame:
    """Sum report-year rush freight and premiums by the article's shortage cause on the order date."""
    amount_cols = ("rush_lines", "freight", "premium")
    lines = rush_orders.filter(
        in_period("order_date", calendar.report_period)
    ).withColumn("rush_lines", F.lit(1))
    actual_positions = positions.filter(
        (F.col("scenario") == ACTUAL_SCENARIO)
        & in_period("position_date", calendar.report_period)
    )
    shortage_causes = actual_positions.select(
        F.col("item_number").alias(ARTICLE_KEY),
        F.col("position_date").alias("order_date"),
        erp.shortage_cause().alias("cause"),
    )
    attributed_costs = (
        with_article(
            sum_by(lines, ["item_number", "order_date"], *amount_cols), records
        )
        .join(shortage_causes, [ARTICLE_KEY, "order_date"], "left")
        .fillna("untracked", ["cause"])
    )
    return with_total_row(
        attributed_costs, "cause", {name: F.col(name) for name in amount_cols}
    )


def working_capital_gap(
    positions: DataFrame, costs_with_cause: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute the report year's excess and shortfall in mean stock value versus the corrected scenario, by cause."""

    def mean_stock(scenario: str) -> Column:
        return F.avg(F.when(F.col("scenario") == scenario, clip_lower("physical", 0.0)))

    items = (
        positions.filter(in_period("position_date", calendar.report_period))
        .groupBy("item_number")
        .agg(
            (
                mean_stock(ACTUAL_SCENARIO)
                - fill_null(mean_stock(CORRECTED_SCENARIO), 0.0)
            ).alias("extra_units")
        )
        .dropna()
        .join(costs_with_cause, "item_number", "left")
        .fillna({"unit_cost": 0.0, "cause": NO_CAUSE})
    )
    gap = F.col("extra_units") * F.col("unit_cost")
    measures = {
        "item_count": F.lit(1),
        "excess": clip_lower(gap, 0.0),
        "shortfall": clip_lower(0 - gap, 0.0),
    }
    return with_total_row(items, "cause", measures).withColumn(
        "net", F.col("excess") - F.col("shortfall")
    )


def adjustment_value(
    ledger: DataFrame,
    costs_with_cause: DataFrame,
    records: DataFrame,
    calendar: Calendar,
) -> DataFrame:
    """Sum the value of report-year write-downs and write-ups on live records, by cause."""
    qty = F.col("qty")
    item_adjustments = (
        ledger.filter(
            erp.is_adjustment() & in_period("txn_date", calendar.report_period)
        )
        .groupBy("item_number")
        .agg(
            F.count("*").alias("postings"),
            total(-qty, qty < 0).alias("down"),
            total(qty, qty > 0).alias("up"),
            F.count_if(erp.has_vague_reason()).alias("vague_postings"),
            total(F.abs(qty), erp.has_vague_reason()).alias("vague"),
        )
        .join(filter_live_records(records), "item_number", "left_semi")
        .join(costs_with_cause, "item_number")
    )
    measures = {
        "postings": F.col("postings"),
        "written_down": F.col("down") * F.col("unit_cost"),
        "written_up": F.col("up") * F.col("unit_cost"),
        "vague_postings": F.col("vague_postings"),
        "vague_value": F.col("vague") * F.col("unit_cost"),
    }
    return with_total_row(item_adjustments, "cause", measures)


def redundant_purchases(
    purchases: DataFrame,
    ledger: DataFrame,
    merged_records: DataFrame,
    calendar: Calendar,
) -> DataFrame:
    """Return report-year non-rush PO lines that stock under the article's other item numbers could have covered.

    Sibling stock is the article balance minus the record's own balance, which avoids a self-join of records.
    """
    item_to_article = materialize(merged_records.select("item_number", ARTICLE_KEY))
    ledger_changes = get_balance_changes(
        ledger.filter(F.col("txn_date") <= calendar.report_period[1])
    )
    mapped_changes = join_with_preaggregation(
        ledger_changes, item_to_article, "item_number", ["change"]
    )
    daily_changes = materialize(
        sum_by(mapped_changes, [*item_to_article.columns, "txn_date"], "change")
    )

    line_cols = ("po_id", "line", "item_number", "order_date", "qty_ordered")
    regular_lines = purchases.filter(
        ~F.col("is_rush") & in_period("order_date", calendar.report_period)
    )
    lines = lookup_join(
        regular_lines.select(*line_cols, erp.ordered_value().alias("line_value")),
        item_to_article,
        "item_number",
        "inner",
    )
    lines = with_balance_as_of(
        lines, daily_changes, ARTICLE_KEY, "order_date", "article_stock"
    )
    lines = with_balance_as_of(
        lines, daily_changes, "item_number", "order_date", "own_stock"
    )
    sibling_stock = (F.col("article_stock") - F.col("own_stock")).alias("sibling_stock")
    return lines.select(*line_cols, sibling_stock, "line_value").filter(
        F.col("sibling_stock") >= F.col("qty_ordered")
    )


def misattributed_spend(
    purchases: DataFrame,
    free_text_lines: DataFrame,
    findings_log: DataFrame,
    calendar: Calendar,
) -> DataFrame:
    """Summarise report-year spend booked to generic item codes and to suppliers with duplicate records."""
    schema = "measure string, line_count bigint, spend double"
    in_report_year = in_period("order_date", calendar.report_period)

    def spend_aggs(condition: Column | None = None) -> tuple[Column, Column]:
        return tally("lines", condition), total("value", condition)

    generic_lines = free_text_lines.filter(in_report_year).withColumns(
        {"lines": F.lit(1), "value": erp.ordered_value()}
    )
    suppliers = (
        purchases.filter(in_report_year & erp.is_received())
        .groupBy("supplier_id")
        .agg(F.count("*").alias("lines"), F.sum(erp.received_value()).alias("value"))
    )
    aliases = get_findings(findings_log, "SUPPLIER_ALIAS", "supplier_id").filter(
        F.isnotnull("target")
    )
    suppliers = with_membership_flag(
        suppliers, aliases.select("supplier_id"), "is_alias"
    )
    suppliers = with_membership_flag(
        suppliers, aliases.select(F.col("target").alias("supplier_id")), "has_alias"
    )
    item_measures = {
        "generic": spend_aggs(),
        "generic_confirmed": spend_aggs(F.col("confirmation") == "confirmed"),
    }
    supplier_measures = {
        "received": spend_aggs(),
        "alias": spend_aggs(F.col("is_alias")),
        "fragmented": spend_aggs(F.col("is_alias") | F.col("has_alias")),
    }
    return summarise(generic_lines, schema, item_measures).union(
        summarise(suppliers, schema, supplier_measures)
    )


def master_exposure(
    records: DataFrame,
    costs: DataFrame,
    ledger: DataFrame,
    purchases: DataFrame,
    open_lines: DataFrame,
) -> DataFrame:
    """Count and, where possible, value latent data errors that only incur a cost once acted on."""
    schema = "measure string, row_count bigint, amount double"

    def exposure_aggs(condition: Column, amount: Column | None = None) -> tuple:
        return F.count_if(condition), (
            None if amount is None else total(amount, condition)
        )

    purchase_totals = purchases.groupBy("item_number").agg(
        F.count("*").alias("lines"), F.sum(erp.ordered_value()).alias("spend")
    )
    items = (
        records.join(costs, "item_number")
        .join(compute_balances(ledger), "item_number", "left")
        .join(purchase_totals, "item_number", "left")
    )
    is_dead = F.col("is_dead")
    cost = F.col("unit_cost")
    stock = clip_lower("balance", 0.0)
    item_measures = {
        "dead_with_point": exposure_aggs(
            is_dead & F.isnotnull("reorder_point"), F.col("reorder_point") * cost
        ),
        "dead_purchases": (tally("lines", is_dead), total("spend", is_dead)),
        "blank_cost": exposure_aggs(~is_dead & F.isnull("standard_cost"), stock * cost),
        "blank_point": exposure_aggs(~is_dead & F.isnull("reorder_point")),
        "blank_supplier": exposure_aggs(~is_dead & F.isnull("primary_supplier_id")),
        "uom_empty": exposure_aggs(~is_dead & erp.has_uom_mismatch() & (stock == 0)),
    }
    line_measures = {
        "open_lines": (F.count("*"), total("open_value")),
        "phantom_lines": exposure_aggs(F.col("should_close"), F.col("open_value")),
    }
    return summarise(items, schema, item_measures).union(
        summarise(open_lines, schema, line_measures)
    )


def posting_error_value(
    errors: DataFrame,
    late_receipts: DataFrame,
    findings_log: DataFrame,
    costs: DataFrame,
    calendar: Calendar,
) -> DataFrame:
    """Value the report year's wrong-item, overstated, duplicate and missing postings, and measure receipt lag."""
    report_period = calendar.report_period
    unrecorded_kind = first_match(
        {"unrecorded_backflush": F.col("verdict") == "BACKFLUSH"}, "unrecorded_other"
    )
    events = union_all(
        [
            errors.filter(in_period("txn_date", report_period)).select(
                "kind",
                "item_number",
                (F.abs("qty") - fill_null("correct_qty", 0.0)).alias("units"),
            ),
            get_findings(findings_log, "UNRECORDED", "item_number")
            .filter((F.col("amount") > 0) & in_period("event_date", report_period))
            .select(
                unrecorded_kind.alias("kind"),
                "item_number",
                F.col("amount").alias("units"),
            ),
            late_receipts.filter(
                in_period("arrived_date", report_period) & F.isnotnull("lag_days")
            ).select(F.lit("late_receipt").alias("kind"), "item_number", "lag_days"),
        ]
    )
    stats_by_kind = (
        events.groupBy("kind", "item_number")
        .agg(
            F.count("*").alias("rows"),
            F.sum("units").alias("units"),
            F.sum("lag_days").alias("lag_days"),
            F.max("lag_days").alias("max_lag_days"),
        )
        .join(costs, "item_number", "left")
        .groupBy("kind")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("item_count"),
            F.sum(F.col("units") * F.col("unit_cost")).alias("amount"),
            (F.sum("lag_days") / F.sum("rows")).alias("mean_lag_days"),
            F.max("max_lag_days").alias("max_lag_days"),
        )
    )
    error_kinds = [
        "wrong_item",
        "duplicate",
        "quantity",
        "unrecorded_backflush",
        "unrecorded_other",
        "late_receipt",
    ]
    return (
        events.sparkSession.tvf.explode(texts(error_kinds))
        .toDF("kind")
        .join(stats_by_kind, "kind", "left")
        .fillna(0, ["row_count", "item_count", "amount"])
        .withColumn("amount", F.when(~is_kind("late_receipt"), F.col("amount")))
    )


def compute_excess_stock_value(
    ledger: DataFrame,
    recommendations: DataFrame,
    costs: DataFrame,
    calendar: Calendar,
    assumptions: CostAssumptions,
) -> DataFrame:
    """Return one row with the value of stock above the new reorder point plus normal supply at cleanup start."""
    lookback_period = calendar.before_cleanup(365)
    items = (
        ledger.filter(F.col("txn_date") < calendar.cleanup_start)
        .groupBy("item_number")
        .agg(
            total(erp.balance_change()).alias("balance"),
            (
                total(
                    F.abs("qty"),
                    erp.is_usage() & in_period("txn_date", lookback_period),
                )
                / 365
            ).alias("daily_usage"),
        )
    )
    units_above_supply = fill_null(
        F.col("balance") - assumptions.normal_supply_days * F.col("daily_usage"), 0.0
    )
    excess_value = clip_lower(
        units_above_supply - F.col("new_reorder_point"), 0.0
    ) * F.col("unit_cost")
    costed_items = recommendations.join(items, "item_number", "left").join(
        costs, "item_number"
    )
    return costed_items.agg(total(excess_value).alias("excess_stock"))


def summarise_count_corrections(counts: DataFrame, costs: DataFrame) -> DataFrame:
    """Return one row with the write-down and write-up values from cycle count variances."""
    variance = F.col("count_variance")
    items = sum_by(
        counts.filter(F.col("program") == "CYCLE"),
        ["item_number", variance < 0],
        "count_variance",
    )
    value = variance * F.col("unit_cost")
    return items.join(costs, "item_number").agg(
        total(-value, value < 0).alias("count_write_down"),
        total(value, value > 0).alias("count_write_up"),
    )


def cost_of_errors(
    expedites: DataFrame,
    redundant_lines: DataFrame,
    adjustments: DataFrame,
    capital_gap: DataFrame,
    excess_stock: DataFrame,
    count_corrections: DataFrame,
    assumptions: CostAssumptions,
) -> DataFrame:
    """Return a one-row cost summary with separate totals for measured and estimated costs."""
    cause = F.col("cause")
    traced_cost = total(F.col("freight") + F.col("premium"), cause.isin(*TRACED_CAUSES))
    net_loss = total(F.col("written_down") - F.col("written_up"), cause == "unrecorded")
    cost_components = union_all(
        [
            expedites.agg(traced_cost.alias("traced_expedites")),
            redundant_lines.agg(total("line_value").alias("duplicate_purchases")),
            adjustments.agg(clip_lower(net_loss, 0.0).alias("unrecorded_loss")),
            capital_gap.agg(total("net", cause == "all").alias("working_capital_net")),
            excess_stock,
            count_corrections,
        ]
    )
    measured_cols = ("traced_expedites", "duplicate_purchases", "unrecorded_loss")
    carrying_cost = F.col("excess_stock") * assumptions.carrying_rate
    labor_cost = F.lit(float(assumptions.labor_hours * assumptions.labor_rate))
    return sum_by(cost_components, [], *cost_components.columns).select(
        *measured_cols,
        sum(map(F.col, measured_cols)).alias("measured_total"),
        "excess_stock",
        carrying_cost.alias("carrying_cost"),
        labor_cost.alias("labor_cost"),
        (carrying_cost + labor_cost).alias("estimated_total"),
        "working_capital_net",
        *count_corrections.columns,
    )
