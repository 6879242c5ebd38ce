"""Stock balance reliability at cleanup start, cleanup end and the current as-of date."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybin.functions import erp
from tallybin.functions.columns import clip_lower, first_match, fill_null, total
from tallybin.functions.dates import explode_dates, in_period
from tallybin.operators.frames import explode_dimensions, summarise
from tallybin.operators.joins import lookup_join
from tallybin.operators.warehouse.balances import last_count
from tallybin.operators.warehouse.findings import get_findings
from tallybin.operators.warehouse.resolution import filter_live_records
from tallybin.settings import AuditRules, Calendar
from tallybin.sources.storage import materialize
from tallybin.terms import ARTICLE_KEY


def summarise_duplicate_findings(review_log: DataFrame) -> DataFrame:
    """Aggregate duplicate findings per item number, flagging whether any and whether all have a MERGE verdict."""
    is_merge = F.col("verdict").eqNullSafe("MERGE")
    item_findings = get_findings(review_log, "DUPLICATE").withColumn(
        "item_number", F.explode(F.array("subject", "target"))
    )
    return item_findings.groupBy("item_number").agg(
        F.bool_or(is_merge).alias("any_merged"),
        F.bool_and(is_merge).alias("all_merged"),
    )


def _aggregate_postings_as_of(
    as_of_dates: Sequence[date],
    ledger: DataFrame,
    calendar: Calendar,
    rules: AuditRules,
) -> DataFrame:
    """Compute `balance` and recent `write_offs` per item and as-of date. The write-off count resets at cleanup end."""

    def build_aggregates(as_of: date) -> tuple[Column, Column]:
        start_date = (
            calendar.cleanup_end
            if as_of >= calendar.cleanup_end
            else as_of - timedelta(rules.chronic_days)
        )
        write_offs = F.count_if(
            erp.is_write_off() & in_period("txn_date", (start_date, as_of))
        )
        return total(erp.balance_change(), F.col("txn_date") <= as_of), write_offs

    schema = "as_of date, balance double, write_offs bigint"
    return summarise(
        ledger,
        schema,
        {as_of: build_aggregates(as_of) for as_of in as_of_dates},
        by=["item_number"],
    )


def _get_latest_counts_as_of(
    as_of_dates: Sequence[date], counts: DataFrame
) -> DataFrame:
    """Return the `count_date` and `error` of the latest stock count per item and as-of date."""
    error = erp.count_error().alias("error")
    latest_counts = {
        as_of: last_count(error, where=F.col("count_date") <= as_of)
        for as_of in as_of_dates
    }
    aggregates = {
        as_of: (count["count_date"], count["error"])
        for as_of, count in latest_counts.items()
    }
    return summarise(
        counts,
        "as_of date, count_date date, error double",
        aggregates,
        by=["item_number"],
    )


def balance_reliability(
    records: DataFrame,
    ledger: DataFrame,
    counts: DataFrame,
    review_log: DataFrame,
    costs: DataFrame,
    abc: DataFrame,
    calendar: Calendar,
    rules: AuditRules,
) -> DataFrame:
    """Compute each live record's `reliability` and `stock_value` at three dates, with a `doubt` reason if uncertain.

    A balance with a known defect is unreliable. Otherwise it is reliable only if a recent count was within tolerance.
    After the cleanup, retired duplicates are excluded and their stock is rolled up to the surviving record.
    """
    as_of_dates = (calendar.cleanup_start, calendar.cleanup_end, calendar.as_of)
    is_post_cleanup = F.col("as_of") > calendar.cleanup_start
    uom_findings = get_findings(review_log, "UOM_FACTOR", "item_number")
    conversions = uom_findings.groupBy("item_number").agg(
        F.min("decision_date").alias("converted_on")
    )

    is_unmerged_duplicate = F.isnotnull("any_merged") & ~(
        is_post_cleanup & F.col("any_merged")
    )
    is_converted = is_post_cleanup & fill_null(
        F.col("converted_on") <= F.col("as_of"), False
    )
    is_chronic = F.col("write_offs") >= rules.chronic_write_offs
    has_recent_count = F.datediff("as_of", "count_date") <= rules.recent_count_days
    reliability_conditions = {
        "unreliable": is_unmerged_duplicate
        | (erp.has_uom_mismatch() & ~is_converted)
        | is_chronic,
        "reliable": has_recent_count & (F.col("error") < rules.count_tolerance),
    }
    classified_balances = materialize(
        filter_live_records(records)
        .join(summarise_duplicate_findings(review_log), "item_number", "left")
        .join(conversions, "item_number", "left")
        .join(costs, "item_number", "left")
        .withColumn("as_of", explode_dates(as_of_dates))
        .join(
            _aggregate_postings_as_of(as_of_dates, ledger, calendar, rules),
            ["item_number", "as_of"],
            "left",
        )
        .join(
            _get_latest_counts_as_of(as_of_dates, counts),
            ["item_number", "as_of"],
            "left",
        )
        .select(
            "item_number",
            ARTICLE_KEY,
            "as_of",
            "balance",
            "unit_cost",
            F.when(is_post_cleanup, F.col(ARTICLE_KEY))
            .otherwise(F.col("item_number"))
            .alias("owner"),
            first_match(reliability_conditions, "uncertain").alias("reliability"),
            first_match({"large variance": has_recent_count}, "no recent count").alias(
                "doubt"
            ),
        )
    )

    stock = classified_balances.groupBy("owner", "as_of").agg(
        clip_lower(F.sum("balance"), 0.0).alias("stock")
    )
    owner_records = classified_balances.filter(
        F.col("owner") == F.col("item_number")
    ).join(stock, ["owner", "as_of"])
    return lookup_join(
        owner_records, abc.select(ARTICLE_KEY, "abc"), ARTICLE_KEY
    ).select(
        "item_number",
        "as_of",
        "reliability",
        (F.col("stock") * F.col("unit_cost")).alias("stock_value"),
        fill_null("abc", "C").alias("abc"),
        F.when(F.col("reliability") == "uncertain", F.col("doubt")).alias("doubt"),
    )


def reliability_summary(classified_balances: DataFrame) -> DataFrame:
    """Aggregate item count and value per date and reliability, with totals: overall, by ABC class and by `doubt`."""
    return (
        explode_dimensions(classified_balances, "abc", "doubt")
        .withColumn("reliability", F.explode(F.array("reliability", F.lit("all"))))
        .filter((F.col("dimension") != "doubt") | (F.col("reliability") != "all"))
        .groupBy("as_of", "dimension", "group_name", "reliability")
        .agg(
            F.count("*").alias("item_count"), total("stock_value").alias("stock_value")
        )
    )
