"""Feature binning for tree models, with bin edges computed from all rows.

By default, Spark ML derives split thresholds from a sample of about 10,000 rows, which misses rare values.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybin.operators.frames import sum_by
from tallybin.operators.ordering import compute_quantiles_from_counts, value_counts
from tallybin.sources.storage import materialize, scratch_scope

NUM_BINS = 32

# Bins are narrowest in the tails, because a few high-volume articles account for most of the usage.
EDGE_QUANTILES = {
    f"edge_{i}": (1 - math.cos(math.pi * i / (NUM_BINS - 1))) / 2
    for i in range(NUM_BINS - 1)
}


def fit_bins(
    rows: DataFrame, features: Sequence[str], parts: Sequence[Column]
) -> list[Bucketizer]:
    """Fit one Bucketizer per filter in `parts`, each adding a `<feature>_bin` column for every feature.

    Feature values must be finite. A feature with at most `NUM_BINS` distinct values gets one bin per value.
    Otherwise the minimum, often 0, gets its own bin and the rest are split at exact quantiles. Each Bucketizer
    depends only on the rows matching its filter.
    """
    keys = ["part", "feature"]
    with scratch_scope(rows.sparkSession):
        counts = materialize(_counts_by_part(rows, features, parts))
        stats = counts.groupBy(keys).agg(
            (F.count("*") <= NUM_BINS).alias("has_few"), F.min("value").alias("lowest")
        )
        counts = counts.join(F.broadcast(stats), keys)
        distinct_values = (
            counts.filter("has_few").groupBy(keys).agg(F.collect_list("value"))
        )
        quantiles = compute_quantiles_from_counts(
            counts.filter("NOT has_few AND value > lowest"), keys, EDGE_QUANTILES
        )
        edge_rows = distinct_values.union(
            quantiles.select(*keys, F.array(*EDGE_QUANTILES))
        ).collect()
    edges = {
        (part, feature): sorted(set(values)) for part, feature, values in edge_rows
    }
    return [
        Bucketizer(
            splitsArray=[
                [-math.inf, *edges.get((part, name), [0.0]), math.inf]
                for name in features
            ],
            inputCols=list(features),
            outputCols=[f"{name}_bin" for name in features],
        )
        for part in range(len(parts))
    ]


def _counts_by_part(
    rows: DataFrame, features: Sequence[str], parts: Sequence[Column]
) -> DataFrame:
    """Compute `value_counts` per `part` and `feature` in a single pass, even when the parts overlap.

    The `cohort` bitmask groups rows that match the same filters, such as targets that closed between two retrains.
    Each row is counted once in its cohort, and cohort counts are then summed per part. Rows matching no filter are
    dropped before the unpivot.
    """
    cohort_mask = sum(
        F.when(where, 1 << part).otherwise(0).cast("long")
        for part, where in enumerate(parts)
    )
    matched_rows = rows.withColumn("cohort", cohort_mask).filter("cohort != 0")
    unpivoted = matched_rows.unpivot("cohort", list(features), "feature", "amount")
    counts = value_counts(unpivoted, ["cohort", "feature"], "amount")
    exploded = counts.withColumn("part", F.explode(F.lit(list(range(len(parts))))))
    return sum_by(
        exploded.filter(F.getbit("cohort", "part") == 1),
        ["part", "feature", "value"],
        "rows",
    )


def max_bins_for_full_scan(size: int) -> int:
    """Return the `maxBins` that makes Spark ML scan all `size` rows for split thresholds.

    Spark ML samples `maxBins` squared rows, computed as a 32-bit integer, and keeps statistics only for the bins
    it finds.
    """
    return min(max(NUM_BINS, math.isqrt(size) + 1), math.isqrt(2**31 - 1))
