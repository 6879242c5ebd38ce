"""Entity resolution: map item records and supplier aliases to canonical keys, and flag dead records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybin.functions.columns import fill_null
from tallybin.operators.joins import lookup_join
from tallybin.operators.warehouse.findings import get_latest_decisions
from tallybin.terms import ARTICLE_KEY, DEFAULT_CLASS

RESOLUTION_COLUMNS = (
    "item_number",
    ARTICLE_KEY,
    "is_survivor",
    "is_dead",
    "item_class",
)


def resolve_items(items: DataFrame, review_log: DataFrame) -> DataFrame:
    """Apply review decisions to the item master. Other operators take the result as `records`.

    Merges are resolved one level deep, not transitively, and dead records are never merged.
    """

    def get_latest(field: str, kind: str) -> Column:
        return F.max_by(field, F.when(F.col("kind") == kind, F.col("review_id")))

    merge_into = F.when(
        get_latest("verdict", "DUPLICATE") == "MERGE", get_latest("target", "DUPLICATE")
    )
    decisions = (
        review_log.filter(F.col("kind").isin("DEAD_ITEM", "DUPLICATE", "UOM_FACTOR"))
        .groupBy(F.col("subject").alias("item_number"))
        .agg(
            F.bool_or(F.col("kind") == "DEAD_ITEM").alias("is_dead"),
            get_latest("verdict", "DEAD_ITEM").alias("dead_verdict"),
            merge_into.alias("merge_into"),
            get_latest("amount", "UOM_FACTOR").alias("pack_factor"),
        )
    )
    return (
        items.join(decisions, "item_number", "left")
        .fillna(False, ["is_dead"])
        .withColumn(
            ARTICLE_KEY,
            F.coalesce(F.when(~F.col("is_dead"), F.col("merge_into")), "item_number"),
        )
        .withColumn("is_survivor", F.col(ARTICLE_KEY) == F.col("item_number"))
        .drop("merge_into")
    )


def filter_live_records(records: DataFrame) -> DataFrame:
    return records.filter(~F.col("is_dead"))


def build_crosswalk(records: DataFrame) -> DataFrame:
    """Map each live record's item number to its article key."""
    return filter_live_records(records).select("item_number", ARTICLE_KEY)


def filter_survivors(records: DataFrame) -> DataFrame:
    """Return the live records that are the canonical record of their article."""
    return filter_live_records(records).filter("is_survivor")


def articles(records: DataFrame) -> DataFrame:
    """Return one row per article, filling missing cost and class with the planning defaults."""
    return filter_survivors(records).select(
        ARTICLE_KEY,
        fill_null("standard_cost", 1.0).alias("standard_cost"),
        fill_null("item_class", DEFAULT_CLASS).alias("item_class"),
        "master_lead_time_days",
    )


def with_article(
    df: DataFrame,
    records: DataFrame,
    skewed: bool = False,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Add the article key for `item_number`; dead and unknown item numbers map to themselves.

    Set `skewed` unless `df` is already reduced to a few rows per item number. See `lookup_join` for `skewed_like`.
    """
    merged_items = records.filter(~F.col("is_survivor")).select(
        "item_number", ARTICLE_KEY
    )
    if skewed:
        joined = lookup_join(df, merged_items, "item_number", skewed_like=skewed_like)
    else:
        joined = df.join(merged_items, "item_number", "left")
    return joined.select(
        *df.columns, F.coalesce(ARTICLE_KEY, "item_number").alias(ARTICLE_KEY)
    )


def supplier_aliases(review_log: DataFrame) -> DataFrame:
    """Map each alias `supplier_id` to its canonical ID in `target`."""
    aliases = get_latest_decisions(review_log, "SUPPLIER_ALIAS", "supplier_id")
    return aliases.filter(F.isnotnull("target")).select("supplier_id", "target")


def with_canonical_supplier(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace aliases in `supplier_id` with their canonical IDs."""
    joined = lookup_join(df, aliases, "supplier_id")
    return joined.withColumn("supplier_id", F.coalesce("target", "supplier_id")).drop(
        "target"
    )
