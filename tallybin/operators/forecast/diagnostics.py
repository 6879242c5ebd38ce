"""Diagnostic statistics for the weekly training table and the resulting forecasts."""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybin.functions.columns import clip_lower, fast_round, share
from tallybin.operators.forecast.features import (
    CODE_FEATURES,
    SEASON_FEATURES,
    WEEKLY_FEATURES,
    in_split,
)
from tallybin.operators.frames import sum_by, with_totals
from tallybin.operators.ordering import (
    compute_quantiles,
    compute_quantiles_from_counts,
    value_counts,
    with_rank,
    with_running_totals,
)
from tallybin.sources.shipping import distribute_package
from tallybin.sources.storage import materialize
from tallybin.terms import ARTICLE_KEY

# Values are rounded to this many decimal places before comparison.
DECIMALS = 6

# Cap the block size so that dictionary indices always fit in a uint16.
CODE, BLOCK_ROWS = "<u2", 2**16
ENCODED_BLOCKS_SCHEMA = (
    "block long, position long, value array<double>, rows array<long>, codes binary"
)

NUMERIC_FEATURES = sorted(set(WEEKLY_FEATURES) - {*SEASON_FEATURES, *CODE_FEATURES})


def summarise_splits(features: DataFrame) -> DataFrame:
    """Summarise the date range, size and target distribution of the train, validation and test splits."""
    split_rows = features.filter(F.isnotnull("split"))
    summary = split_rows.groupBy("split").agg(
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
        F.count("*").alias("row_count"),
        F.count_distinct(ARTICLE_KEY).alias("item_count"),
        F.avg("target").alias("target_mean"),
        share(F.col("target") < 1e-9).alias("zero_share"),
    )
    medians = compute_quantiles(split_rows, ["split"], "target", {"target_median": 0.5})
    return summary.join(medians, "split").select(
        *summary.columns[:-1], "target_median", "zero_share"
    )


def spearman(df: DataFrame, key: list[str], pairs: list[tuple[str, str]]) -> DataFrame:
    """Compute the Spearman correlation of each column pair, using average ranks for ties.

    `key` must uniquely identify a row. Rows are dictionary-encoded in blocks, so only each block's
    distinct values are shuffled for ranking and joined back.
    """
    names = sorted({name for pair in pairs for name in pair})
    left, right = ([names.index(name) for name in side] for side in zip(*pairs))

    def sum_rank_products(encoded_columns: pa.Table, rank_lookup: pa.Table) -> pa.Table:
        position, code, rank = (
            rank_lookup[name].to_numpy() for name in ("position", "code", "rank")
        )
        codes = np.stack(
            [
                np.frombuffer(buffer, CODE)
                for buffer in encoded_columns.sort_by("own_position")[
                    "codes"
                ].to_pylist()
            ]
        )
        rank_by_code = np.zeros(codes.shape)
        rank_by_code[position, code] = rank
        ranks = np.take_along_axis(rank_by_code, codes, axis=1)
        sums = ranks @ ranks.T
        pair_sums = {
            "ab": sums[left, right],
            "aa": sums[left, left],
            "bb": sums[right, right],
        }
        return pa.table(
            {
                "column_a": [a for a, _ in pairs],
                "column_b": [b for _, b in pairs],
                **pair_sums,
            }
        )

    distribute_package(df.sparkSession)
    values = [
        fast_round(name, DECIMALS).cast("double").alias(f"value_{index}")
        for index, name in enumerate(names)
    ]
    blocks = materialize(
        df.select(F.xxhash64(*key).alias("row"), *values).mapInArrow(
            _dictionary_encode_blocks, ENCODED_BLOCKS_SCHEMA
        )
    )
    entries = blocks.select(
        "block",
        "position",
        F.posexplode(F.arrays_zip("value", "rows")).alias("code", "cell"),
    )
    entries = entries.select("block", "position", "code", "cell.*")

    # Only distinct values are sorted. Ranks are mean-centred, so sums of products are unnormalised covariances.
    counts = with_running_totals(
        sum_by(entries, ["position", "value"], "rows"),
        ["position"],
        ["value"],
        {"n": F.col("rows")},
    )
    centred_rank = F.col("n") - (F.col("rows") + F.col("n_total")) / 2
    ranks = counts.select("position", "value", centred_rank.alias("rank"))
    rank_lookup = (
        entries.drop("rows")
        .join(ranks.hint("merge"), ["value", "position"])
        .drop("value")
    )
    encoded_columns = blocks.selectExpr(
        "block AS own_block", "position AS own_position", "codes"
    )
    cogrouped = encoded_columns.groupBy("own_block").cogroup(
        rank_lookup.toDF(*rank_lookup.columns).groupBy("block")
    )
    sums = cogrouped.applyInArrow(
        sum_rank_products,
        "column_a string, column_b string, ab double, aa double, bb double",
    )
    correlation = F.try_divide(F.sum("ab"), F.sqrt(F.sum("aa") * F.sum("bb")))
    return sums.groupBy("column_a", "column_b").agg(correlation.alias("spearman"))


def _dictionary_encode_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode the input in blocks, yielding one row per block and column.

    `value` holds the distinct values, `rows` their counts, and `codes` each input row's dictionary index.
    The first input column is the row ID, and each block uses its first row's ID as the block ID.
    """

    def encode_block(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for position, column in enumerate(block.columns[1:]):
            encoded = column.dictionary_encode("encode")
            codes = encoded.indices.to_numpy()
            values = pa.ListArray.from_arrays(
                [0, len(encoded.dictionary)], encoded.dictionary
            )
            fields = {
                "value": values,
                "rows": [np.bincount(codes)],
                "codes": [codes.astype(CODE).tobytes()],
            }
            yield pa.record_batch(
                {"block": block[0][:1], "position": [position], **fields}
            )

    buffer = []
    for chunk in (
        batch.slice(start, BLOCK_ROWS)
        for batch in batches
        for start in range(0, len(batch), BLOCK_ROWS)
    ):
        if sum(map(len, buffer)) + len(chunk) > BLOCK_ROWS:
            yield from encode_block(pa.concat_batches(buffer))
            buffer = []
        buffer.append(chunk)
    if buffer:
        yield from encode_block(pa.concat_batches(buffer))


def rank_correlations(features: DataFrame) -> DataFrame:
    """Correlate each feature with the target, and numeric features with each other, on the train split."""
    pairs = [(name, "target") for name in WEEKLY_FEATURES] + list(
        combinations(NUMERIC_FEATURES, 2)
    )
    return spearman(features.filter(in_split("train")), [ARTICLE_KEY, "t"], pairs)


def target_histogram(
    features: DataFrame, bins: int = 39, coverage: float = 0.995
) -> DataFrame:
    """Compute the density of ln(1 + target) per split, in equal-width bins up to the pooled `coverage` quantile."""
    targets = features.filter(F.isnotnull("split")).withColumn(
        "target", fast_round("target", DECIMALS)
    )
    counts = materialize(value_counts(targets, ["split"], "target"))
    upper_bound = materialize(
        compute_quantiles_from_counts(
            sum_by(counts, ["value"], "rows"), [], {"limit": coverage}
        )
    )
    width = F.log1p("limit") / bins

    bin_no = F.least(
        F.floor(fast_round(F.try_divide(F.log1p("value"), width), 9)) + 1, F.lit(bins)
    ).cast("int")
    in_range_counts = with_totals(counts, upper_bound).filter(
        F.col("value") <= F.col("limit")
    )
    bin_counts = in_range_counts.groupBy("split", bin_no.alias("bin_no")).agg(
        F.sum("rows").alias("row_count")
    )
    all_bins = (
        counts.select("split")
        .distinct()
        .withColumn("bin_no", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    )
    split_total = F.sum("row_count").over(Window.partitionBy("split"))
    return (
        with_totals(
            all_bins.join(bin_counts, all_bins.columns, "left").fillna(0), upper_bound
        )
        .filter(F.col("limit") > 0)
        .select(
            "split",
            "bin_no",
            ((F.col("bin_no") - 1) * width).alias("bin_low"),
            (F.col("bin_no") * width).alias("bin_high"),
            "row_count",
            F.try_divide("row_count", split_total * width).alias("density"),
        )
    )


def calibration(forecasts: DataFrame) -> DataFrame:
    """Compare mean forecast and mean actual by phase and forecast decile, for positive forecasts with actuals."""
    scored_forecasts = forecasts.select(
        "phase",
        ARTICLE_KEY,
        "origin",
        "forecast",
        "actual",
        fast_round("forecast", DECIMALS).alias("size"),
    ).filter(F.isnotnull("actual") & (F.col("size") > 0))
    decile = clip_lower(
        F.ceil(F.try_divide(10 * (F.col("place") - 1), F.col("place_total") - 1)), 1
    )
    return (
        with_rank(scored_forecasts, ["phase"], ["size", ARTICLE_KEY, "origin"], "place")
        .groupBy("phase", decile.cast("int").alias("decile"))
        .agg(
            F.count("*").alias("row_count"),
            F.avg("forecast").alias("mean_forecast"),
            F.avg("actual").alias("mean_actual"),
        )
    )
