"""Data quality checks for newly loaded or built tables: declared constraints, expected ranges and profiling."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybin.functions import erp
from tallybin.functions.columns import share, tally, texts, weighted_share
from tallybin.functions.dates import month_of
from tallybin.operators.audit.register import adjusted_to_moved, receipt_weekday_shares
from tallybin.operators.frames import create_literal_frame, summarise, union_all
from tallybin.operators.joins import lookup_join, with_membership_flag
from tallybin.operators.warehouse.classification import with_pareto_rank
from tallybin.operators.warehouse.resolution import filter_live_records
from tallybin.settings import AuditRules, Calendar
from tallybin.terms import ABC_CLASSES, ARTICLE_KEY, REGULAR_TYPES, SEGMENTS

TableLoader = Callable[[str], DataFrame]

# A HyperLogLog sketch with 2 ** 14 registers estimates a distinct count to within about 0.8%.
SKETCH_BITS = 14


@dataclass(frozen=True)
class Constraint:
    """Base class for single-column constraints. Subclasses define `name` and `violations`."""

    name: ClassVar[str]
    table: str
    column: str

    def violations(self, load_table: TableLoader) -> DataFrame:
        """Return a DataFrame of any schema with one row per violating row or value."""
        raise NotImplementedError


@dataclass(frozen=True)
class NotNull(Constraint):
    name = "not_null"

    def violations(self, load_table: TableLoader) -> DataFrame:
        return load_table(self.table).filter(F.isnull(self.column))


@dataclass(frozen=True)
class Unique(Constraint):
    name = "unique"

    def violations(self, load_table: TableLoader) -> DataFrame:
        grouped = (
            load_table(self.table).filter(F.isnotnull(self.column)).groupBy(self.column)
        )
        return grouped.agg(F.count("*").alias("occurrences")).filter(
            F.col("occurrences") > 1
        )


@dataclass(frozen=True)
class AcceptedValues(Constraint):
    name = "accepted"
    values: tuple[str, ...]

    def violations(self, load_table: TableLoader) -> DataFrame:
        return load_table(self.table).filter(~F.col(self.column).isin(*self.values))


@dataclass(frozen=True)
class ForeignKey(Constraint):
    """Every non-null value must exist in the `parent` table's `parent_column`, which defaults to `column`."""

    name = "references"
    parent: str
    parent_column: str | None = None

    def violations(self, load_table: TableLoader) -> DataFrame:
        parent_keys = load_table(self.parent).select(
            F.col(self.parent_column or self.column).alias(self.column)
        )
        child_rows = load_table(self.table).filter(F.isnotnull(self.column))
        return lookup_join(child_rows, parent_keys.distinct(), self.column, "left_anti")


def primary_key(table: str, column: str) -> tuple[Constraint, Constraint]:
    return Unique(table, column), NotNull(table, column)


CONSTRAINTS = (
    *primary_key("item_master", "item_number"),
    *primary_key("supplier_master", "supplier_id"),
    *primary_key("inventory_transactions", "txn_id"),
    *primary_key("production_orders", "order_id"),
    *primary_key("cycle_counts", "count_id"),
    *primary_key("item_attributes", ARTICLE_KEY),
    *primary_key("inventory_position", ARTICLE_KEY),
    *primary_key("supplier_performance", "supplier_id"),
    NotNull("item_master", "master_lead_time_days"),
    NotNull("purchase_orders", "po_id"),
    NotNull("weekly_usage", ARTICLE_KEY),
    NotNull("weekly_usage", "units"),
    NotNull("monthly_usage", ARTICLE_KEY),
    AcceptedValues("inventory_transactions", "type", REGULAR_TYPES),
    AcceptedValues("purchase_orders", "status", ("OPEN", "CLOSED")),
    AcceptedValues("item_attributes", "abc", ABC_CLASSES),
    AcceptedValues("item_attributes", "segment", SEGMENTS),
    ForeignKey("weekly_usage", ARTICLE_KEY, "item_attributes"),
)


def check_constraints(
    constraints: Iterable[Constraint], load_table: TableLoader
) -> DataFrame:
    """Return one row per constraint with its violation count. `load_table` loads a table by name."""
    results = union_all(
        constraint.violations(load_table).agg(
            F.lit(constraint.table).alias("table_name"),
            F.lit(constraint.column).alias("column_name"),
            F.lit(constraint.name).alias("test_name"),
            F.count("*").alias("violations"),
        )
        for constraint in constraints
    )
    return results.withColumn("passed", F.col("violations") == 0)


# Expected percentages for a typical extract of this ERP, as inclusive (low, high) bounds; None means unbounded.
EXPECTED_RANGES = {
    "live_items": (55, 65),
    "blank_fields": (10, 15),
    "misc_class": (10, 14),
    "lead_gap": (55, 75),
    "spend_top_fifth": (70, 85),
    "free_text": (10, 14),
    "old_open_lines": (5, 8),
    "jobs_left_open": (6, 10),
    "peak_weekday": (35, 50),
    "shared_logins": (60, 85),
    "adjusted_qty": (15, 25),
    "vague_reasons": (60, 75),
}

# Expected percentages for audit and cleanup findings. A value far out of range suggests that a step went wrong.
EXPECTED_FINDINGS = {
    "dead_items": (35, 45),
    "dead_with_point": (25, 35),
    "lead_gap_over_7": (20, 30),
    "duplicated_articles": (5, 8),
    "products_with_omission": (4, 12),
    "free_text_stocked": (50, 60),
    "usage_top_fifth": (70, 80),
}


def _aggregate_shares(df: DataFrame, **shares: Column) -> DataFrame:
    return summarise(df, "metric string, share double", shares)


def compute_extract_metrics(
    records: DataFrame,
    lead_times: DataFrame,
    ledger: DataFrame,
    purchases: DataFrame,
    jobs: DataFrame,
    calendar: Calendar,
    rules: AuditRules,
) -> DataFrame:
    """Compute the concentration and defect rates listed in `EXPECTED_RANGES`, as `metric` and `share`."""

    def filter_to_live_items(df: DataFrame) -> DataFrame:
        return df.join(filter_live_records(records), "item_number", "left_semi")

    is_live = ~F.col("is_dead")
    is_old = F.col("order_date") < calendar.as_of - timedelta(rules.phantom_age_days)
    spend = purchases.groupBy("item_number").agg(
        F.sum(erp.received_value()).alias("spend")
    )
    return union_all(
        [
            _aggregate_shares(
                records,
                live_items=share(is_live),
                blank_fields=share(erp.has_blank_field(), among=is_live),
                misc_class=share(F.col("item_class") == "MISC", among=is_live),
            ),
            _aggregate_shares(
                filter_to_live_items(lead_times), lead_gap=share(F.col("is_stale"))
            ),
            _aggregate_shares(
                with_pareto_rank(filter_to_live_items(spend), "item_number", "spend"),
                spend_top_fifth=weighted_share("spend", F.col("in_top_fifth")),
            ),
            _aggregate_shares(
                purchases,
                free_text=share(F.col("is_generic_item")),
                old_open_lines=share(erp.is_open(), among=is_old),
            ),
            _aggregate_shares(
                jobs,
                jobs_left_open=share(erp.is_open(), among=F.col("qty_completed") > 0),
            ),
            _aggregate_shares(
                ledger,
                peak_weekday=F.greatest(*receipt_weekday_shares()),
                shared_logins=share(erp.has_shared_login(), among=erp.is_movement()),
            ),
            _aggregate_shares(
                ledger.filter(F.col("txn_date") < calendar.cleanup_start),
                adjusted_qty=adjusted_to_moved(),
                vague_reasons=share(
                    erp.has_catch_all_reason(), among=erp.is_adjustment()
                ),
            ),
        ]
    )


def compute_finding_metrics(
    records: DataFrame,
    lead_times: DataFrame,
    boms: DataFrame,
    omissions: DataFrame,
    free_text: DataFrame,
    classified_items: DataFrame,
) -> DataFrame:
    """Compute the rates listed in `EXPECTED_FINDINGS`, as `metric` and `share`."""
    is_dead = F.col("is_dead")
    live_lead_times = lead_times.join(
        filter_live_records(records), "item_number", "left_semi"
    )
    products = with_membership_flag(
        boms.select("product_number").distinct(),
        omissions.select("product_number"),
        "omits",
    )
    stocked_share = share(
        F.isnotnull("probable_item_number"), among=F.isnotnull("confirmation")
    )
    return union_all(
        [
            _aggregate_shares(
                records,
                dead_items=share(is_dead),
                dead_with_point=share(F.isnotnull("reorder_point"), among=is_dead),
            ),
            _aggregate_shares(
                live_lead_times, lead_gap_over_7=share(F.abs("gap_days") > 7)
            ),
            _aggregate_shares(
                filter_live_records(records).groupBy(ARTICLE_KEY).count(),
                duplicated_articles=share(F.col("count") > 1),
            ),
            _aggregate_shares(products, products_with_omission=share(F.col("omits"))),
            _aggregate_shares(free_text, free_text_stocked=stocked_share),
            _aggregate_shares(
                classified_items,
                usage_top_fifth=weighted_share("usage_value", F.col("in_top_fifth")),
            ),
        ]
    )


def check_ranges(metrics: DataFrame, ranges: Mapping[str, tuple]) -> DataFrame:
    """Return PASS or FAIL for each metric that has an expected range. A null metric fails."""
    bounds = create_literal_frame(
        metrics.sparkSession, "metric string, low double, high double", ranges
    )
    percent = F.round("percent_value", 9)
    is_in_range = percent.between(
        F.coalesce("low", percent), F.coalesce("high", percent)
    )
    return (
        metrics.select("metric", (100 * F.col("share")).alias("percent_value"))
        .join(F.broadcast(bounds), "metric")
        .withColumn("status", F.when(is_in_range, "PASS").otherwise("FAIL"))
    )


def check_volumes(row_counts: DataFrame, ranges: Mapping[str, tuple]) -> DataFrame:
    """Return PASS or FAIL for the `row_count` of each `table_name`. Bounds are inclusive; None means unbounded."""
    bounds_by_table = {table: tuple(bounds) for table, bounds in ranges.items()}
    bounds = create_literal_frame(
        row_counts.sparkSession,
        "table_name string, low bigint, high bigint",
        bounds_by_table,
    )
    is_in_range = F.col("row_count").between(
        F.coalesce("low", "row_count"), F.coalesce("high", "row_count")
    )
    counts_with_bounds = row_counts.join(F.broadcast(bounds), "table_name")
    return counts_with_bounds.withColumn(
        "status", F.when(is_in_range, "PASS").otherwise("FAIL")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Count rows, nulls, exact distinct values and (for strings) characters per column, shuffling the data once."""

    def build_cell_expr(column: str, dtype: str) -> str:
        if dtype == "string":
            return f"struct({column} AS text, null AS number)"
        numeric_expr = f"unix_date({column})" if dtype == "date" else column
        return f"struct(null AS text, double({numeric_expr}) AS number)"

    cells = F.expr(
        f"array({', '.join(build_cell_expr(*field) for field in df.dtypes)})"
    )
    column_stats = (
        df.select(
            F.posexplode(
                cells.cast("array<struct<text: string, number: double>>")
            ).alias("id", "cell")
        )
        .select("id", "cell.*")
        .groupBy("id", "text", "number")
        .count()
        .withColumn("is_null", F.isnull("text") & F.isnull("number"))
        .groupBy("id")
        .agg(
            F.sum("count").alias("row_count"),
            tally("count", F.col("is_null")).alias("null_count"),
            F.count_if(~F.col("is_null")).alias("distinct_count"),
            F.sum(F.length("text") * F.col("count")).alias("total_chars"),
        )
    )
    column_index = F.col("id").cast("int")
    is_string = F.get(texts(dtype for _, dtype in df.dtypes), column_index) == "string"
    return (
        df.sparkSession.range(len(df.columns), numPartitions=1)
        .join(column_stats, "id", "left")
        .fillna(0)
        .withColumn("total_chars", F.when(is_string, F.col("total_chars")))
        .select(
            F.get(texts(df.columns), column_index).alias("column_name"),
            *column_stats.columns[1:],
        )
    )


def approximate_ledger_profile(ledger: DataFrame) -> DataFrame:
    """Count postings and estimate distinct items, documents and users per month, per year and overall.

    The yearly and overall estimates merge the monthly HyperLogLog sketches.
    """
    distinct_columns = {
        "distinct_items": "item_number",
        "distinct_documents": "job_id",
        "distinct_users": "user_id",
    }
    # Hash each value first, because the sketches ignore empty strings.
    hashes = {
        name: F.when(F.isnotnull(column), F.xxhash64(column))
        for name, column in distinct_columns.items()
    }
    monthly_sketches = ledger.groupBy(month_of("txn_date").alias("month")).agg(
        F.count("*").alias("postings"),
        *[
            F.hll_sketch_agg(hashes[name], SKETCH_BITS).alias(name)
            for name in distinct_columns
        ],
    )
    periods = F.array(
        F.date_format("month", "yyyy-MM"), F.date_format("month", "yyyy"), F.lit("all")
    )
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("postings").alias("postings"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in distinct_columns
            ],
        )
    )
