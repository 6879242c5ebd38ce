"""Orchestration jobs: the warehouse build, and the refresh from sources to the reorder queue and monitoring."""

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybin.functions.columns import map_lookup
from tallybin.operators.audit import checks
from tallybin.operators.frames import row_counts, union_all
from tallybin.operators.warehouse.resolution import RESOLUTION_COLUMNS
from tallybin.plans.audit import AuditPlan
from tallybin.plans.monitoring import MonitoringPlan
from tallybin.settings import DEFAULTS, Settings
from tallybin.sources import storage
from tallybin.sources.tables import check_schemas

CORE_SOURCES = (
    "inventory_transactions",
    "item_master",
    "supplier_master",
    "purchase_orders",
    "production_orders",
    "bill_of_materials",
    "posting_corrections",
    "review_log",
    "true_demand",
)

LAYERS = {
    "intermediate": ("item_resolution", "correction_log", "corrected_ledger"),
    "audit": (
        "dead_records",
        "lead_time_stats",
        "parameter_recommendations",
        "duplicate_items",
        "incomplete_items",
        "bom_omissions",
        "fragmented_suppliers",
        "suspect_adjustments",
        "posting_errors",
        "duplicate_postings",
        "free_text_purchases",
        "batched_receipts",
        "open_documents",
    ),
    "mart": (
        "monthly_usage",
        "weekly_usage",
        "item_attributes",
        "inventory_position",
        "supplier_performance",
        "error_register",
    ),
}

STAGES = {
    "remediate": ("lead_time_stats", "parameter_recommendations"),
    "warehouse": (
        "error_register",
        "weekly_usage",
        "item_attributes",
        "inventory_position",
    ),
    "forecast": ("weekly_forecasts",),
    "policy": ("reorder_schedule",),
    "publish": ("reorder_queue", "model_monitoring"),
}


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Build, test and publish the warehouse, and return the row count and failed test count of each model.

    Staged sources (`stg_<table>`) and intermediate models are registered as temporary views. Audit models, marts
    and `constraint_tests` are saved as tables in the current database, with their files in `out_dir`.
    """
    plan = AuditPlan(spark, data_dir, settings)
    folder = storage.resolve_output_folder(spark, out_dir, "warehouse")
    sources = (*CORE_SOURCES, "cycle_counts")
    check_schemas(spark, data_dir, sources)

    def save_table(name: str, df: DataFrame) -> DataFrame:
        table = f"`{spark.catalog.currentDatabase()}`.{name}"
        df.write.saveAsTable(
            table, format="parquet", mode="overwrite", path=f"{folder}/{name}"
        )
        return spark.table(table)

    views = {f"stg_{table}": plan.staged(table) for table in sources} | {
        "item_resolution": plan.records.select(*RESOLUTION_COLUMNS),
        "correction_log": plan.correction_log,
        "corrected_ledger": plan.corrected_ledger,
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    for layer in ("audit", "mart"):
        plan.store(LAYERS[layer], save_table)
    test_results = save_table(
        "constraint_tests", checks.check_constraints(checks.CONSTRAINTS, plan.table)
    )

    layer_by_model = {
        model: layer for layer, models in LAYERS.items() for model in models
    }
    failure_counts = (
        test_results.filter(~F.col("passed"))
        .groupBy("table_name")
        .count()
        .toDF("model", "failed_tests")
    )
    return (
        row_counts({model: spark.table(model) for model in layer_by_model}, "model")
        .join(failure_counts, "model", "left")
        .select(
            "model",
            map_lookup("model", layer_by_model).alias("layer"),
            "row_count",
            "failed_tests",
        )
        .fillna(0)
    )


class RefreshPlan(AuditPlan, MonitoringPlan):
    """Combined plan providing every dataset written by a refresh."""


@storage.releases_scratch
def refresh(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """Run the `STAGES` not yet completed in `out_dir`, and list each stored dataset with its attempt number.

    A stage is complete once its marker file exists. The marker is written last, so a partially written stage is
    rerun. Use a new `out_dir` whenever the source data changes.
    """
    if stop_after not in (None, *STAGES):
        raise ValueError(f"stop_after must be one of {', '.join(STAGES)}")
    check_schemas(spark, data_dir, (*CORE_SOURCES, "daily_positions"))
    plan = RefreshPlan(spark, data_dir, settings)
    folder = storage.resolve_output_folder(spark, out_dir, "refresh")
    marker_dir = f"{folder}/finished"
    completed_stages = {
        name.removesuffix(".json"): storage.read_json(spark, marker_dir, name)
        for name in storage.list_names(spark, marker_dir)
    }
    inputs = json.loads(
        json.dumps({"data_dir": data_dir, "settings": asdict(settings)}, default=str)
    )
    if any(marker["inputs"] != inputs for marker in completed_stages.values()):
        raise ValueError(
            f"{folder} holds a refresh of other sources or with other settings"
        )
    attempt = 1 + max(
        (marker["attempt"] for marker in completed_stages.values()), default=0
    )

    summaries = []
    for stage_no, (stage, datasets) in enumerate(STAGES.items(), start=1):
        if stage in completed_stages:
            plan.use(
                **{name: spark.read.parquet(f"{folder}/{name}") for name in datasets}
            )
        else:
            plan.publish(folder, *datasets)
            completed_stages[stage] = {
                "attempt": attempt,
                "datasets": datasets,
                "inputs": inputs,
            }
            storage.write_json_atomic(
                spark, marker_dir, f"{stage}.json", completed_stages[stage]
            )
        metadata = {
            "stage_no": F.lit(stage_no),
            "stage": F.lit(stage),
            "attempt": F.lit(completed_stages[stage]["attempt"]),
        }
        summaries.append(
            row_counts(
                {name: plan.table(name) for name in datasets}, "dataset"
            ).withColumns(metadata)
        )
        if stage == stop_after:
            break
    return union_all(summaries).select(
        "dataset", "stage_no", "stage", "row_count", "attempt"
    )


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Refresh all stages in two runs: stop after the warehouse stage, then resume from the stored output."""
    folder = storage.resolve_output_folder(spark, out_dir, "full_refresh")
    refresh(spark, data_dir, settings, folder, stop_after="warehouse")
    return refresh(spark, data_dir, settings, folder)
