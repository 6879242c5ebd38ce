"""Greedy budget allocation for groups of any size: grant claims in order, skipping those that no longer fit.

The rule is sequential, but does not require row-by-row processing. A claim is small if it is at most half of the
remaining budget. All small claims are granted, and all large ones rejected, up to the first small one that does not
fit or large one that does, and a running total finds that cutoff. Less than half of the budget remains after it, so
the number of passes is logarithmic in the ratio of the budget to the smallest claim.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybin.functions.columns import fill_null, fast_round
from tallybin.operators.frames import union_all
from tallybin.operators.joins import lookup_join
from tallybin.operators.ordering import with_running_totals
from tallybin.sources.storage import materialize


def allocate_budget(claims: DataFrame, decimals: int) -> DataFrame:
    """Return the `group` and `place` of each granted claim.

    Each claim has a positive `amount`, a sort key (`place`) within its `group`, and the group's budget in `left`.
    Amounts are compared to `decimals` decimal places.
    """
    amount = F.col("amount")
    budget = F.col("left")
    is_small = F.col("amount") <= F.col("left") / 2
    columns = ["group", "place", "amount", "left"]

    def filter_within_budget(df: DataFrame) -> DataFrame:
        return materialize(
            df.select(columns).filter(fast_round(amount - budget, decimals) <= 0)
        )

    pending = filter_within_budget(claims)
    granted = [pending.select("group", "place").limit(0)]
    while not pending.isEmpty():
        small_amounts = {"small_so_far": F.when(is_small, amount).otherwise(0.0)}
        budget_if_granted = (
            budget - F.col("small_so_far") - F.when(is_small, 0.0).otherwise(amount)
        )
        candidates = with_running_totals(
            pending, ["group"], ["place"], small_amounts
        ).select(*columns, budget_if_granted.alias("after"))
        candidates = materialize(
            candidates.withColumn("fits", fast_round("after", decimals) >= 0)
        )
        remaining_budget = F.when(F.col("fits"), F.col("after")).otherwise(
            F.col("after") + amount
        )
        cutoffs = candidates.filter(F.col("fits") != is_small).groupBy("group")
        cutoffs = cutoffs.agg(
            F.min("place").alias("turn"),
            F.min_by(remaining_budget, "place").alias("left_then"),
        )
        candidates = lookup_join(candidates, cutoffs, "group")
        is_after_cutoff = fill_null(F.col("place") > F.col("turn"), False)
        granted.append(
            candidates.filter(F.col("fits") & ~is_after_cutoff).select("group", "place")
        )
        pending = filter_within_budget(
            candidates.filter(is_after_cutoff).withColumn("left", F.col("left_then"))
        )
    return union_all(granted)
