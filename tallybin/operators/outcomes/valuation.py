"""Assign each item record a unit cost and one primary error cause, so amounts are not double counted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybin.functions.columns import first_match, fill_null, index_of, texts
from tallybin.operators.frames import union_all, with_totals
from tallybin.operators.joins import lookup_join
from tallybin.operators.ordering import compute_quantiles
from tallybin.operators.warehouse.corrections import is_kind
from tallybin.operators.warehouse.findings import get_subjects
from tallybin.sources.storage import materialize

# In priority order: a record with multiple errors is attributed to the first matching cause.
CAUSES = (
    "duplicate_record",
    "uom",
    "unrecorded",
    "stale_point",
    "stale_lead",
    "quantity",
    "wrong_item",
    "duplicate_posting",
)
NO_CAUSE = "none"


def item_costs(items: DataFrame) -> DataFrame:
    """Return `unit_cost` and `cost_source`, imputing missing costs from the class median, then the overall median."""
    # Also include every cost under a null class, which yields the overall median.
    class_rollup = F.explode(F.array_distinct(F.array("item_class", F.lit(None))))
    medians = materialize(
        compute_quantiles(
            items.withColumn("item_class", class_rollup),
            ["item_class"],
            "standard_cost",
            {"class_cost": 0.5},
        )
    )
    overall_median = medians.filter(F.isnull("item_class")).agg(
        F.max("class_cost").alias("overall_cost")
    )
    source_conditions = {
        "own": F.isnotnull("standard_cost"),
        "class": F.isnotnull("class_cost"),
    }
    items_with_median = lookup_join(
        items.select("item_number", "item_class", "standard_cost"),
        medians,
        "item_class",
    )
    return with_totals(items_with_median, overall_median).select(
        "item_number",
        F.coalesce("standard_cost", "class_cost", "overall_cost").alias("unit_cost"),
        first_match(source_conditions, "overall").alias("cost_source"),
    )


def with_primary_cause(
    costs: DataFrame,
    merged_records: DataFrame,
    incomplete_records: DataFrame,
    recommendations: DataFrame,
    lead_times: DataFrame,
    posting_errors: DataFrame,
    findings_log: DataFrame,
) -> DataFrame:
    """Add each record's highest-priority `cause`. A wrong-item posting is attributed to both items."""
    records_by_cause = {
        "duplicate_record": merged_records,
        "uom": incomplete_records.filter("uom_mismatch"),
        "unrecorded": get_subjects(findings_log, "UNRECORDED"),
        "stale_point": recommendations.filter("is_stale"),
        "stale_lead": lead_times.filter("is_stale"),
    }
    posting_causes = posting_errors.select(
        F.explode(F.array_compact(F.array("item_number", "correct_item_number"))).alias(
            "item_number"
        ),
        F.when(is_kind("duplicate"), "duplicate_posting")
        .otherwise(F.col("kind"))
        .alias("cause"),
    )
    record_causes = [
        df.select("item_number", F.lit(cause).alias("cause"))
        for cause, df in records_by_cause.items()
    ]
    primary_causes = (
        union_all([*record_causes, posting_causes])
        .groupBy("item_number")
        .agg(F.min(index_of("cause", CAUSES)).alias("first"))
    )
    cause = fill_null(F.get(texts(CAUSES), "first"), NO_CAUSE)
    return costs.join(primary_causes, "item_number", "left").select(
        *costs.columns, cause.alias("cause")
    )
