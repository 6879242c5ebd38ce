"""Flatten bills of materials (BOMs) and explode jobs into component requirements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybin.functions import erp
from tallybin.functions.columns import clip_lower, fill_null
from tallybin.functions.dates import explode_dates, month_of
from tallybin.operators.frames import sum_by, union_all
from tallybin.operators.joins import (
    lookup_join,
    join_many_to_many,
    with_membership_flag,
)
from tallybin.operators.warehouse.resolution import with_article
from tallybin.settings import Calendar
from tallybin.sources.storage import materialize
from tallybin.terms import ARTICLE_KEY


def flatten_boms(boms: DataFrame) -> DataFrame:
    """Return the quantity of each purchased part, at any depth, per unit of every product and subassembly.

    Quantities multiply along a path and sum across paths; a path may not revisit a node. Only the edges between
    assemblies are traversed, breadth-first, and the purchased parts are joined once at the end.
    """
    edges = boms.groupBy(
        F.col("product_number").alias("node"), F.col("component_item").alias("child")
    ).agg(F.sum("qty_per").alias("edge_qty"), F.count("*").alias("edge_paths"))
    edges = materialize(
        with_membership_flag(
            edges, boms.select(F.col("product_number").alias("child")), "is_assembly"
        )
    )
    links = edges.filter(F.col("is_assembly") & (F.col("node") != F.col("child")))
    leaf_edges = edges.filter(~F.col("is_assembly"))

    levels = _traverse_levels(
        links.withColumn("on_loop", F.lit(False)), expect_loops=False
    )
    if levels is None:
        levels = _traverse_levels(_mark_cycles(links), expect_loops=True)
    paths = [_init_paths(leaf_edges)]
    if levels:
        paths.append(lookup_join(union_all(levels), leaf_edges, "node", "inner"))
    return (
        union_all(paths)
        .groupBy(
            F.col("root").alias("product_number"),
            F.col("child").alias("component_item"),
        )
        .agg(
            F.sum(F.col("qty") * F.col("edge_qty")).alias("qty_per_unit"),
            F.sum(F.col("paths") * F.col("edge_paths")).alias("path_count"),
            (F.max("depth") + 1).alias("max_depth"),
        )
    )


def _init_paths(edges: DataFrame) -> DataFrame:
    """Start a path from each edge, rooted at its `node`."""
    return edges.withColumns(
        {"root": F.col("node"), "qty": F.lit(1.0), "paths": F.lit(1), "depth": F.lit(0)}
    )


def _traverse_levels(links: DataFrame, expect_loops: bool) -> list[DataFrame] | None:
    """Return the assemblies (`node`) below each `root`, one DataFrame per depth, or None on an unexpected cycle.

    Paths that reach an assembly at the same depth are merged into one row, so shared subassemblies do not
    multiply the work. Visited nodes are tracked, and prevent merging, only while a path follows `on_loop` edges.
    """
    levels = []
    frontier = _init_paths(links).withColumn("seen", F.array().cast("array<string>"))
    visited = F.when(
        F.col("on_loop"), F.sort_array(F.array_append("seen", F.col("node")))
    )
    while True:
        if expect_loops:
            frontier = frontier.filter(
                (F.col("child") != F.col("root"))
                & ~F.array_contains("seen", F.col("child"))
            )
        extended_paths = frontier.select(
            "root",
            F.col("child").alias("node"),
            visited.otherwise(F.array()).alias("seen"),
            (F.col("depth") + 1).alias("depth"),
            (F.col("qty") * F.col("edge_qty")).alias("qty"),
            (F.col("paths") * F.col("edge_paths")).alias("paths"),
        )
        if extended_paths.isEmpty():
            return levels
        level = materialize(
            sum_by(extended_paths, ["root", "node", "seen", "depth"], "qty", "paths")
        )
        if (
            levels
            and not expect_loops
            and not level.filter(F.col("root") == F.col("node")).isEmpty()
        ):
            return None
        levels.append(level)
        frontier = lookup_join(level, links, "node", "inner")


def _mark_cycles(links: DataFrame) -> DataFrame:
    """Add `on_loop`, which flags edges on a cycle: those whose `node` is reachable from their `child`.

    The transitive closure is computed only over the edges left after iteratively pruning source and sink nodes.
    """
    core_edges = links.select("node", "child")
    edge_count = None
    while edge_count != (edge_count := core_edges.count()):
        non_source_edges = lookup_join(
            core_edges,
            core_edges.select(F.col("child").alias("node")).distinct(),
            "node",
            "left_semi",
        )
        parents = core_edges.select(F.col("node").alias("child")).distinct()
        core_edges = materialize(
            lookup_join(non_source_edges, parents, "child", "left_semi")
        )
    paths = [
        core_edges.select(F.col("node").alias("start"), F.col("child").alias("node"))
    ]
    while not paths[-1].isEmpty():
        extended_paths = lookup_join(paths[-1], core_edges, "node", "inner").select(
            "start", F.col("child").alias("node")
        )
        paths.append(materialize(extended_paths.subtract(union_all(paths))))
    return materialize(
        with_membership_flag(
            links, union_all(paths).withColumnRenamed("start", "child"), "on_loop"
        )
    )


def article_bills(flat_boms: DataFrame, records: DataFrame) -> DataFrame:
    """Aggregate flattened BOMs to one row per product and article, summing over the article's item numbers."""
    item_boms = flat_boms.select(
        "product_number", F.col("component_item").alias("item_number"), "qty_per_unit"
    )
    return sum_by(
        with_article(item_boms, records, skewed=True),
        ["product_number", ARTICLE_KEY],
        "qty_per_unit",
    )


def with_omitted_edges(boms: DataFrame, omissions: DataFrame) -> DataFrame:
    """Append the omitted components whose quantity is known to the BOMs."""
    columns = ("product_number", "component_item", "qty_per")
    return boms.select(*columns).union(
        omissions.filter(F.isnotnull("qty_per")).select(*columns)
    )


def _explode_job_boms(
    jobs: DataFrame, boms: DataFrame, period: Column | str, qty: str, output_col: str
) -> DataFrame:
    """Sum the component requirements of jobs per article and period.

    Jobs are pre-aggregated by product before the BOM join. Each job has one product, so job counts are additive.
    """
    product_totals = jobs.groupBy(period, "product_number").agg(
        F.sum(qty).alias("builds"), F.count("*").alias("job_count")
    )
    requirements = lookup_join(
        boms, product_totals, "product_number", "inner"
    ).withColumn(output_col, F.col("builds") * F.col("qty_per_unit"))
    return sum_by(
        requirements, [ARTICLE_KEY, product_totals.columns[0]], output_col, "job_count"
    )


def compute_component_demand(jobs: DataFrame, boms: DataFrame) -> DataFrame:
    """Return the `units` of each article required by completed builds, per completion month."""
    month = month_of("completed_date").alias("month_start")
    return _explode_job_boms(
        jobs.filter(erp.has_completed_units()), boms, month, "qty_completed", "units"
    )


def job_allocations(jobs: DataFrame, boms: DataFrame, dates: list) -> DataFrame:
    """Return the units of each article `allocated` to unfinished jobs on each of `dates`, output as `origin`."""
    wip_jobs = jobs.withColumn("origin", explode_dates(dates, erp.is_on_floor))
    return _explode_job_boms(wip_jobs, boms, "origin", "qty_ordered", "allocated")


def compute_visible_requirements(
    jobs: DataFrame, boms: DataFrame, lead_times: DataFrame, calendar: Calendar
) -> DataFrame:
    """Sum requirements per article and origin for jobs known by that date and due within the article's lead time."""

    def is_known_and_not_yet_due(origin: Column) -> Column:
        return (F.least("booked_date", "release_date") <= origin) & (
            F.col("due_date") > origin
        )

    released_qty = F.when(
        F.col("release_date") <= F.col("origin"), F.col("qty_ordered")
    ).otherwise(0)
    upcoming_demand = (
        jobs.withColumn(
            "origin", explode_dates(calendar.forward_origins, is_known_and_not_yet_due)
        )
        .groupBy(
            "product_number",
            "origin",
            F.datediff("due_date", "origin").alias("days_ahead"),
        )
        .agg(
            F.sum("qty_ordered").alias("booked"),
            F.sum(released_qty).alias("released"),
            F.count("*").alias("jobs"),
        )
    )
    components = lookup_join(
        boms,
        lead_times.select(ARTICLE_KEY, "corrected_lead_days"),
        ARTICLE_KEY,
        "inner",
    )
    return (
        join_many_to_many(upcoming_demand, components, "product_number")
        .filter(F.col("days_ahead") <= F.col("corrected_lead_days"))
        .groupBy(ARTICLE_KEY, "origin")
        .agg(
            F.sum(F.col("booked") * F.col("qty_per_unit")).alias("booked_units"),
            F.sum(F.col("released") * F.col("qty_per_unit")).alias("released_units"),
            F.sum("jobs").alias("job_count"),
        )
    )


def backflush_gap(
    jobs: DataFrame, full_boms: DataFrame, recorded_boms: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compare the required quantity with that backflushed from the recorded BOM, per completed job and article."""
    recorded_quantities = recorded_boms.withColumnRenamed(
        "qty_per_unit", "recorded_per_unit"
    )
    joined_boms = full_boms.join(
        recorded_quantities, ["product_number", ARTICLE_KEY], "left"
    )
    completed_jobs = jobs.filter(erp.has_completed_units()).select(
        "order_id", "product_number", "qty_completed", "completed_date"
    )
    required_qty = F.col("qty_completed") * F.col("qty_per_unit")
    recorded_bom_qty = F.col("qty_completed") * fill_null("recorded_per_unit", 0.0)
    posted_qty = F.when(
        F.col("completed_date") > calendar.cleanup_end, required_qty
    ).otherwise(recorded_bom_qty)
    return lookup_join(completed_jobs, joined_boms, "product_number", "inner").select(
        "order_id",
        ARTICLE_KEY,
        required_qty.alias("required_qty"),
        posted_qty.alias("recorded_qty"),
        clip_lower(required_qty - posted_qty, 0.0).alias("unrecorded_qty"),
    )


def find_off_bom_issues(
    ledger: DataFrame, jobs: DataFrame, boms: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the usage postings charged to a job whose product's BOM does not include the article."""
    usage = ledger.filter(erp.is_usage() & F.isnotnull("job_id")).select(
        "txn_id", "item_number", "job_id", "txn_date", "qty"
    )
    products = jobs.select(F.col("order_id").alias("job_id"), "product_number")
    job_usage = materialize(lookup_join(usage, products, "job_id", "inner"))
    join_keys = ["item_number", "product_number"]
    usage_pairs = with_article(
        job_usage.select(join_keys).distinct(), records, skewed=True
    )
    off_bom_pairs = usage_pairs.join(
        boms, ["product_number", ARTICLE_KEY], "left_anti"
    ).select(join_keys)
    return lookup_join(job_usage, off_bom_pairs, join_keys, "left_semi").select(
        "txn_id", "item_number", "job_id", "product_number", "txn_date", "qty"
    )
