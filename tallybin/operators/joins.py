"""Join operators that keep partitions balanced when join keys are skewed."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybin.operators.frames import sum_by
from tallybin.sources.storage import materialize

# Number of hash buckets used to detect skew, and the minimum fraction of rows that makes a bucket hot.
BUCKETS = 2**16
HOT_KEY_THRESHOLD = 0.001

# Salts hash to arbitrary partitions, so each salt should hold far fewer rows than an average partition.
SALTS_PER_PARTITION = 16
SALT_COLUMN = "_salt"

# In a many-to-many join, a key is split into tiles if it would produce more output rows than this.
PAIRS_PER_TILE = 250_000

# Bitmap size in 64-bit words. With a million members, the false positive rate is about 1 in 67.
BITMAP_WORDS = 2**20


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    identity: str | None = None,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join `facts`, whose keys may be skewed, to a `lookup` table with few rows per key.

    `how` is left, inner, left_semi or left_anti. A lookup table within the session's broadcast threshold is
    broadcast. A larger one is shuffled, with the fact rows of each hot key salted evenly and the matching lookup
    rows replicated for each salt. The salt is a hash of the `identity` column if given, or of all non-double
    fact columns otherwise. Hot keys are detected from `facts`, or from `skewed_like`, an optional DataFrame that
    is cheaper to scan and has a similar key distribution.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not _fits_broadcast(lookup):
        # Spark greatly overestimates the size of derived tables; materializing gives the actual size.
        lookup = materialize(lookup)
        if not _fits_broadcast(lookup):
            return _salted_join(
                facts,
                lookup,
                keys,
                how,
                identity,
                facts if skewed_like is None else skewed_like,
            )
    return facts.join(F.broadcast(lookup), keys, how)


def join_with_preaggregation(
    facts: DataFrame, lookup: DataFrame, on: str, measures: Sequence[str]
) -> DataFrame:
    """Inner join `facts` to `lookup`, for callers that sum `measures` afterwards.

    If `lookup` is too large to broadcast, the facts are pre-aggregated by their other columns. This reduces
    the shuffle and limits each join key to one row per distinct combination of those columns.
    """
    if _fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), on)
    return sum_by(
        facts, [name for name in facts.columns if name not in measures], *measures
    ).join(lookup, on)


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    pairs_per_tile: int = PAIRS_PER_TILE,
) -> DataFrame:
    """Inner join two DataFrames that may both have many rows per key.

    Adaptive query execution splits a join by input size, but a few thousand rows per side can produce millions
    of output rows. This join computes each key's output row count first. Hot keys are salted on both sides, and
    each pair of left and right salts is joined as a separate tile (Okcan and Riedewald, 2011). Both inputs are
    read twice, and their join keys must have the same types. Salts are hashes of each row's non-double columns.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.xxhash64(*keys).alias("_digest")
    num_partitions = _sql_conf(left).numShufflePartitions()
    left_keys = left.select(
        key_hash, F.lit(1.0).alias("_left"), F.lit(0.0).alias("_right")
    )
    key_counts = sum_by(
        left_keys.union(right.select(key_hash, F.lit(0.0), F.lit(1.0))),
        ["_digest"],
        "_left",
        "_right",
    )
    pair_count = F.col("_left") * F.col("_right")
    # Limit the tile count: once all partitions are evenly filled, extra tiles only increase replication.
    tile_size = F.greatest(
        F.lit(pairs_per_tile), pair_count / (SALTS_PER_PARTITION * num_partitions)
    )

    def count_salts(side: str, other_side: str) -> Column:
        return (
            F.ceil(
                F.col(side)
                / F.greatest(F.sqrt(tile_size), tile_size / F.col(other_side))
            )
            .cast("int")
            .alias(side)
        )

    salt_counts = key_counts.filter(pair_count > pairs_per_tile).select(
        "_digest", count_salts("_left", "_right"), count_salts("_right", "_left")
    )
    if (salt_counts := materialize(salt_counts)).isEmpty():
        return left.join(right.hint("merge"), keys)
    tile_key = [*keys, "_left", "_right"]

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        with_counts = (
            lookup_join(df.select("*", key_hash), salt_counts, "_digest")
            .drop("_digest")
            .fillna(1, [side, other_side])
        )
        salted = with_counts.withColumn(
            side, F.pmod(F.xxhash64(*_get_deterministic_columns(df)), side).cast("int")
        )
        replicated = salted.withColumn(
            other_side, F.explode(F.sequence(F.lit(0), F.col(other_side) - 1))
        )
        # An explicit partition count stops AQE from coalescing these partitions based on their small input size.
        return replicated.repartition(num_partitions, *tile_key)

    joined = assign_tiles(left, "_left", "_right").join(
        assign_tiles(right, "_right", "_left").hint("merge"), tile_key
    )
    return joined.drop("_left", "_right")


def with_membership_flag(facts: DataFrame, members: DataFrame, name: str) -> DataFrame:
    """Add the boolean `name`, true if the row's key is in `members`, which must contain only key columns."""
    flagged = members.distinct().withColumn(name, F.lit(True))
    return lookup_join(facts, flagged, members.columns).fillna(False, [name])


def prefilter_by_bitmap(
    facts: DataFrame, members: DataFrame, hash_col: str
) -> DataFrame:
    """Keep fact rows whose 64-bit `hash_col` value appears in `members`, allowing some false positives.

    The members are broadcast as a bitmap of bounded size, so the facts are never shuffled. Rows with the same
    hash are kept or dropped together.
    """
    word_index = F.pmod(F.shiftright(hash_col, 6), BITMAP_WORDS)
    bit_mask = F.expr(f"shiftleft(1L, int({hash_col} & 63))")
    bitmap = members.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    return facts.join(
        F.broadcast(bitmap),
        (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0),
        "semi",
    )


def split_hot_keys(facts: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Split `facts` into non-hot and hot rows by the hash bucket of `key`. The latter is None if no bucket is hot."""
    bucket = f"pmod(xxhash64({key}), {BUCKETS})"
    if not (hot_buckets := _compute_salt_counts(facts, F.expr(bucket))):
        return facts, None
    is_hot = F.expr(f"{bucket} IN ({', '.join(map(str, hot_buckets))})")
    return facts.filter(~is_hot), facts.filter(is_hot)


def _sql_conf(df: DataFrame):
    """Return the session's parsed SQLConf, with sizes in bytes and fallbacks applied."""
    return df.sparkSession._jsparkSession.sessionState().conf()


def _fits_broadcast(df: DataFrame) -> bool:
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= _sql_conf(df).autoBroadcastJoinThreshold()


def _get_deterministic_columns(df: DataFrame) -> list[str]:
    """Return the non-double columns, which are safe to hash for salting.

    A retried task must give each row the same salt, and floating-point sums can differ between attempts.
    """
    return [name for name, dtype in df.dtypes if "double" not in dtype]


def _salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    identity: str | None,
    skew_source: DataFrame,
) -> DataFrame:
    bucket = F.pmod(
        F.xxhash64(*[F.col(key).cast(facts.schema[key].dataType) for key in keys]),
        BUCKETS,
    )
    salt_counts = _compute_salt_counts(skew_source, bucket)
    if not salt_counts:
        return facts.join(lookup, keys, how)
    map_entries = ", ".join(
        f"{bucket_id}L, {count}" for bucket_id, count in salt_counts.items()
    )
    num_salts = F.coalesce(
        F.try_element_at(F.expr(f"map({map_entries})"), bucket), F.lit(1)
    )
    hash_cols = [identity] if identity else _get_deterministic_columns(facts)
    salted = facts.withColumn(
        SALT_COLUMN,
        F.when(num_salts > 1, F.pmod(F.hash(*hash_cols), num_salts)).otherwise(0),
    )
    replicated = lookup.withColumn(
        SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)


def _compute_salt_counts(facts: DataFrame, bucket: Column) -> dict[int, int]:
    """Return the number of salts per hot bucket, chosen so that no individual salt is hot.

    At most 1 / `HOT_KEY_THRESHOLD` buckets can be hot.
    """
    total_rows, hot_buckets = (
        facts.groupBy(bucket.alias("bucket"))
        .count()
        .agg(
            F.sum("count").alias("rows"),
            F.collect_list(F.struct("bucket", "count")).alias("buckets"),
        )
        .select(
            "rows",
            F.filter(
                "buckets",
                lambda entry: entry["count"] >= HOT_KEY_THRESHOLD * F.col("rows"),
            ),
        )
        .first()
    )
    total_salts = max(
        SALTS_PER_PARTITION * _sql_conf(facts).numShufflePartitions(),
        1 / HOT_KEY_THRESHOLD,
    )
    salt_counts = {
        bucket_id: math.ceil(total_salts * row_count / total_rows)
        for bucket_id, row_count in hot_buckets
    }
    return {
        bucket_id: count
        for bucket_id, count in sorted(salt_counts.items())
        if count > 1
    }
