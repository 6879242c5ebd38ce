"""Getting data in and out: CSV extracts, nested findings and the exported marts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybin.functions.columns import total
from tallybin.operators.audit import checks
from tallybin.operators.frames import row_counts, union_all, with_totals
from tallybin.operators.warehouse import corrections, findings, resolution, staging
from tallybin.plans.warehouse import WarehousePlan
from tallybin.session import map_concurrently
from tallybin.settings import DEFAULTS, Settings
from tallybin.sources import bucketed, extracts, findings_json, storage
from tallybin.sources.schemas import SCHEMAS
from tallybin.sources.tables import has_table, read_table
from tallybin.terms import ARTICLE_KEY


def load_extracts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Load a folder of CSV extracts into typed staging tables, the ledger by month, and profile every column.

    If any value does not fit its type, all such values are listed in `misfits` and nothing is replaced.
    Other jobs accept the staging folder as their data folder; see `warehouse_staging` for what they gain by it.
    """
    tables = [
        table for table in SCHEMAS if storage.exists(spark, f"{data_dir}/{table}.csv")
    ]
    if not tables:
        raise FileNotFoundError(f"{data_dir} holds no <table>.csv of a known table")
    folder = storage.resolve_output_folder(spark, out_dir, "staging")

    def parse(table: str) -> DataFrame:
        """Parsing is slow, so it is done once for both the check and the load."""
        return storage.materialize(
            extracts.read_text(spark, data_dir, table, SCHEMAS[table])
        )

    def load(table: str) -> DataFrame:
        staged = _write_staged(
            extracts.cast_to_schema(parsed[table], table, SCHEMAS[table]), folder, table
        )
        return checks.profile_columns(staged).select(
            F.lit(table).alias("table_name"), "*"
        )

    with storage.scratch_scope(spark):
        parsed = dict(zip(tables, map_concurrently(spark, parse, tables)))
        misfits = union_all(
            extracts.find_invalid_values(parsed[table], table, SCHEMAS[table])
            for table in tables
        )
        if example := storage.write_table(misfits, folder, "misfits").first():
            raise extracts.InvalidValuesError(
                f"see {folder}/misfits, for example {example.asDict()}"
            )
        return union_all(map_concurrently(spark, load, tables))


def _write_staged(rows: DataFrame, folder: str, table: str) -> DataFrame:
    write = (
        bucketed.write_ledger
        if table == "inventory_transactions"
        else storage.write_table
    )
    return write(staging.stage(table, rows), folder, table)


@storage.releases_scratch
def warehouse_staging(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Stage all source tables for the daily jobs, and count per month the postings that corrections change.

    The ledger is stored by month and in buckets by `txn_id`. Jobs that take the staging folder as their data folder
    apply the corrections without shuffling it, however long their log has grown.
    """
    folder = storage.resolve_output_folder(spark, out_dir, "warehouse_staging")
    if storage.qualify_path(spark, folder) == storage.qualify_path(spark, data_dir):
        raise ValueError("the staging folder must not be the data folder")
    tables = [table for table in SCHEMAS if has_table(spark, data_dir, table)]
    map_concurrently(
        spark,
        lambda table: _write_staged(read_table(spark, data_dir, table), folder, table),
        tables,
    )
    staged = WarehousePlan(spark, folder, settings)
    return corrections.summarise_monthly_corrections(staged.corrections, staged.ledger)


def extract_load(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the operational tables as CSV extracts, load those into staging, and profile every column."""
    folder = storage.resolve_output_folder(spark, out_dir, "extract_load")

    def export(table: str) -> None:
        extracts.write_extract(
            read_table(spark, data_dir, table), f"{folder}/extracts", table
        )

    map_concurrently(spark, export, extracts.OPERATIONAL_TABLES)
    return load_extracts(spark, f"{folder}/extracts", settings, f"{folder}/staging")


@storage.releases_scratch
def extract_range_checks(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
    ranges: Mapping[str, tuple] = checks.EXPECTED_RANGES,
) -> DataFrame:
    """Compare the extracts' concentration and defect rates with their usual ranges. Failures do not raise."""
    plan = WarehousePlan(spark, data_dir, settings)
    folder = storage.resolve_output_folder(spark, out_dir, "extract_range_checks")
    inputs = plan.gather("records", "lead_time_stats", "ledger", "purchases", "jobs")
    shares = checks.compute_extract_metrics(*inputs, plan.calendar, settings.audit)
    results = storage.write_table(
        checks.check_ranges(shares, ranges), folder, "range_checks"
    )
    tables = (
        "inventory_transactions",
        "item_master",
        "production_orders",
        "purchase_orders",
        "review_log",
    )
    sizes = row_counts({table: plan.source(table) for table in tables}, "table_name")
    passed = results.filter(F.col("status") == "PASS").count()
    summary = {
        "checks": len(ranges),
        "passed": passed,
        "row_counts": dict(sizes.collect()),
    }
    storage.write_json(spark, folder, "summary.json", summary)
    return results


def extract_volume_checks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each extract's number of rows with the plant's usual range, which a truncated one falls short of."""
    ranges = settings.audit.expected_rows
    sizes = row_counts(
        {table: read_table(spark, data_dir, table) for table in ranges}, "table_name"
    )
    return checks.check_volumes(sizes, ranges)


def approx_ledger_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """A one-pass volume check of the ledger: postings, and estimated distinct items, documents and users."""
    return checks.approximate_ledger_profile(
        WarehousePlan(spark, data_dir, settings).ledger
    )


@storage.releases_scratch
def findings_export(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the findings that stand as nested JSON, then flatten those documents into one table per kind."""
    folder = storage.resolve_output_folder(spark, out_dir, "findings_export")
    standing = findings.get_all_findings(read_table(spark, data_dir, "review_log"))
    findings_json.write_findings(standing, folder, "nested")
    flat = findings.with_entry_number(
        findings_json.read_findings(spark, folder, "nested")
    )
    # The kind stays a column of its own, since not every text survives as a folder name.
    named = flat.withColumn("kind_table", F.url_encode("kind"))
    return storage.write_partitioned(named, folder, "flat", "kind_table").drop(
        "kind_table"
    )


@storage.releases_scratch
def mart_export(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the series and attributes that forecasting reads, with the share of true demand in each."""
    plan = WarehousePlan(spark, data_dir, settings)
    folder = storage.resolve_output_folder(spark, out_dir, "mart_export")
    plan.keep("monthly_usage", "weekly_usage", "item_attributes")

    def tier(name: str) -> DataFrame:
        units = F.col(f"{name}_units").alias("units")
        return plan.monthly_usage.select(ARTICLE_KEY, "month_start", units).dropna()

    marts = {
        f"consumption_{name}": tier(name) for name in ("raw", "merged", "clean", "true")
    } | {
        "consumption_weekly": plan.weekly_usage,
        "item_attributes": plan.item_attributes,
        "item_crosswalk": resolution.build_crosswalk(plan.records),
    }

    def export(name: str) -> DataFrame:
        mart = marts[name]
        if name == "item_crosswalk":
            extracts.write_extract(mart, folder, name)
            stored = extracts.read_extract(spark, folder, name, mart.schema.toDDL())
        else:
            stored = storage.write_table(
                mart.sortWithinPartitions(mart.columns[:2]), folder, name
            )
        return stored.agg(
            F.lit(name).alias("dataset"),
            F.count("*").alias("row_count"),
            F.count_distinct(ARTICLE_KEY).alias("item_count"),
            (total("units") if "units" in stored.columns else F.lit(None)).alias(
                "total_units"
            ),
        )

    manifest = storage.write_table(
        union_all(map_concurrently(spark, export, marts)), folder, "manifest"
    )
    truth = manifest.agg(
        total("total_units", F.col("dataset") == "consumption_true").alias("true_units")
    )
    coverage = F.try_divide("total_units", "true_units").alias("share_of_true")
    return with_totals(manifest, truth).select(*manifest.columns, coverage)
