"""Weekly review of inbound orders to identify lines that can be deferred."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybin.functions import erp
from tallybin.functions.columns import first_match, fill_null, fast_round
from tallybin.operators.allotment import allocate_budget
from tallybin.operators.joins import lookup_join, with_membership_flag
from tallybin.operators.ordering import with_running_totals
from tallybin.operators.policy.queue import lot_size
from tallybin.operators.warehouse.resolution import with_article
from tallybin.settings import Calendar, PolicyRules
from tallybin.sources.storage import materialize
from tallybin.terms import ARTICLE_KEY

DECIMALS = 6


def compute_surplus_stock(
    queue: DataFrame, schedule_entries: DataFrame, criticality: DataFrame
) -> DataFrame:
    """Return each queued article's `criticality` and `surplus` (available stock minus `level` and one lot)."""
    stock = queue.join(
        schedule_entries.select(ARTICLE_KEY, lot_size().alias("lot")), ARTICLE_KEY
    ).join(criticality, ARTICLE_KEY, "left")
    return stock.select(
        ARTICLE_KEY, "criticality", F.expr("available - level - lot AS surplus")
    )


def reschedule_inbound(
    purchases: DataFrame,
    item_records: DataFrame,
    surplus: DataFrame,
    calendar: Calendar,
    rules: PolicyRules,
) -> DataFrame:
    """Return a deferral `decision` and a proposed delivery date for each recent open purchase line.

    Lines are deferred in descending order of promised date, up to the article's surplus. Production-critical,
    rush and imminent lines are never deferred.
    """
    is_recent = F.col("order_date") >= calendar.as_of - timedelta(rules.on_order_days)
    open_lines = purchases.filter(
        erp.is_open() & is_recent & ~erp.is_received() & (erp.outstanding_qty() > 0)
    )
    days_until_due = F.datediff("promised_date", F.lit(calendar.as_of))
    sort_key = F.struct(
        days_until_due.isNull().alias("is_undated"),
        (-days_until_due).alias("nearness"),
        "po_id",
        "line",
    )
    lines = open_lines.select(
        "item_number",
        sort_key.alias("place"),
        "promised_date",
        "is_rush",
        erp.outstanding_qty().alias("amount"),
    )
    exemptions = {
        "critical": F.col("criticality") == "line",
        "rush": F.col("is_rush"),
        "imminent": fill_null(days_until_due <= rules.imminent_days, True),
    }
    lines = lookup_join(
        with_article(lines, item_records, skewed=True), surplus, ARTICLE_KEY, "inner"
    )
    lines = materialize(
        lines.withColumn("protection", first_match(exemptions)).withColumnRenamed(
            ARTICLE_KEY, "group"
        )
    )
    deferred_lines = allocate_budget(
        lines.filter(F.isnull("protection")).withColumnRenamed("surplus", "left"),
        DECIMALS,
    )

    is_deferred = F.col("is_deferred")
    deferred_amounts = {"put_off": F.when(is_deferred, F.col("amount")).otherwise(0.0)}
    return with_running_totals(
        with_membership_flag(lines, deferred_lines, "is_deferred"),
        ["group"],
        ["place"],
        deferred_amounts,
    ).select(
        "place.po_id",
        "place.line",
        F.col("group").alias(ARTICLE_KEY),
        F.col("amount").alias("open_qty"),
        F.coalesce("protection", first_match({"defer": is_deferred}, "needed")).alias(
            "decision"
        ),
        fast_round(F.col("surplus") - F.col("put_off"), DECIMALS).alias(
            "surplus_after"
        ),
        F.date_add(
            "promised_date", F.when(is_deferred, rules.deferral_days).otherwise(0)
        ).alias("new_promised_date"),
    )
