"""Exact Jaccard similarity joins between token sets, without a cross join.

Inputs have a unique `id` and `tokens`, a sorted array of distinct words. Callers deduplicate identical sets first.

Item descriptions are short and drawn from a small vocabulary, so nearly every token appears in a fixed fraction
of the catalog and is a poor join key. Short sets are therefore joined on whole subsets: two sets match exactly
when they share a large enough subset, so every joined pair is a true match. Long sets have too many subsets to
enumerate. Candidate pairs involving a long set are generated from their rarest tokens (the prefix filter of
Chaudhuri, Ganti and Kaushik, 2006) and then verified.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybin.operators.frames import union_all
from tallybin.operators.joins import lookup_join, join_many_to_many
from tallybin.operators.ordering import with_rank
from tallybin.session import map_concurrently
from tallybin.sources.storage import materialize

# Performance tuning: the maximum set size for subset enumeration, the ratio between consecutive size bands, and
# the maximum document frequency of a rare token. None of them affects the result.
MAX_SHORT_SET_SIZE = 10
BAND_RATIO = 1.02
MAX_RARE_TOKEN_FREQUENCY = 8

# Tolerance on computed bounds, so that floating-point error cannot exclude a pair exactly at the threshold.
EPSILON = 1e-6


def find_similar_pairs(
    sets: DataFrame, threshold: float, block: Sequence[str] = ()
) -> DataFrame:
    """Return `id`, `match` and `similarity` for all pairs within a block that meet `threshold`, with id < match."""
    return _deduplicate_pairs(
        _find_matches(
            sets, sets, threshold, block, lambda members, family, scope: members
        )
    )


def find_spanning_pairs(
    sets: DataFrame, threshold: float, block: Sequence[str], conflicts: DataFrame
) -> DataFrame:
    """Return a subset of `find_similar_pairs` with the same connected components, even if any `conflicts` are removed.

    `conflicts` holds distinct (`id`, `other`) pairs in both directions. Within a family of similar sets, each set
    is paired with a few representatives, so the output is linear, not quadratic, in the number of sets and conflicts.
    """
    choose = (
        _select_min_id_representatives
        if conflicts.isEmpty()
        else partial(_select_conflict_aware_representatives, conflicts=conflicts)
    )
    return _deduplicate_pairs(_find_matches(sets, sets, threshold, block, choose))


def _find_matches(
    probes: DataFrame,
    catalog: DataFrame,
    threshold: float,
    block: Sequence[str],
    choose: Callable,
) -> DataFrame:
    """Return the union of short-set and long-set matches, which may contain duplicate pairs.

    Catalog entries that are equally similar to a probe form a family, and only its representatives are joined.
    `choose` selects them, given the members, the family key columns, and the scope columns on which two families
    must agree in order to match.
    """

    def find_short_matches() -> DataFrame:
        catalog_subsets = choose(
            _explode_subsets(catalog, threshold, block),
            [*block, "subset", "size"],
            [*block, "subset"],
        )
        return _match_short_sets(probes, catalog_subsets, threshold, block)

    matchers = [
        find_short_matches,
        partial(_match_long_sets, probes, catalog, threshold, block, choose),
    ]
    return union_all(
        map_concurrently(probes.sparkSession, lambda matcher: matcher(), matchers)
    )


def _select_min_id_representatives(
    members: DataFrame, family: list[str], scope: list[str]
) -> DataFrame:
    return materialize(members.groupBy(family).agg(F.min("id").alias("id")))


def _select_conflict_aware_representatives(
    members: DataFrame, family: list[str], scope: list[str], conflicts: DataFrame
) -> DataFrame:
    """Select each family's hub nodes, plus the members that conflict with a hub and so cannot connect through it.

    If the family's minimum conflict count is n, the n + 1 members with the fewest conflicts are hubs. This guarantees
    a conflict-free pair between the hubs of any two families, which connects all members attached to those hubs.
    """
    conflict_counts = members.select(*family, "id").join(
        conflicts.groupBy("id").count(), "id", "left"
    )
    conflict_counts = materialize(conflict_counts.fillna(0, ["count"]))
    min_conflicts = materialize(
        conflict_counts.groupBy(family).agg(
            F.min(F.struct("count", "id")).alias("calmest")
        )
    )
    hub_candidates = lookup_join(
        conflict_counts, min_conflicts.filter("calmest.count > 0"), family, "inner"
    )
    ranked = with_rank(hub_candidates, family, ["count", "id"], "place")
    hubs = materialize(
        ranked.filter("place <= calmest.count + 1").select(*family, "id")
    )
    hub_conflicts = (
        lookup_join(conflicts, hubs, "id", "inner")
        .select(*scope, F.col("other").alias("id"))
        .distinct()
    )
    conflicting_members = conflict_counts.join(
        hub_conflicts, hub_conflicts.columns, "left_semi"
    ).select(hubs.columns)
    return materialize(
        union_all(
            [
                min_conflicts.filter("calmest.count = 0").select(*family, "calmest.id"),
                hubs,
                conflicting_members,
            ]
        )
    )


def _deduplicate_pairs(matches: DataFrame) -> DataFrame:
    pair_key = F.least("id", "match").alias("id"), F.greatest("id", "match").alias(
        "match"
    )
    return (
        matches.filter(F.col("id") != F.col("match"))
        .groupBy(*pair_key)
        .agg(F.max("similarity").alias("similarity"))
    )


def find_best_matches(
    probes: DataFrame, catalog: DataFrame, threshold: float
) -> DataFrame:
    """Return each probe's most similar catalog entry that meets `threshold`, breaking ties by smallest id."""
    # Ties go to the smallest id, so one representative per family is enough.
    matches = _find_matches(
        probes, catalog, threshold, (), _select_min_id_representatives
    )
    return matches.groupBy("id").agg(
        F.min_by("match", F.struct(-F.col("similarity"), "match")).alias("match"),
        F.max("similarity").alias("similarity"),
    )


def _jaccard(shared: Column, size: Column, other_size: Column) -> Column:
    return shared / (size + other_size - shared)


def _explode_subsets(
    sets: DataFrame, threshold: float, block: Sequence[str]
) -> DataFrame:
    """Explode each short set into the subsets large enough to be its intersection with a match."""
    size = F.size("tokens")
    subset_tokens = F.filter(
        "tokens", lambda _, position: F.getbit("mask", position) == 1
    )
    return (
        sets.filter(size.between(1, MAX_SHORT_SET_SIZE))
        .withColumn(
            "mask", F.explode(F.sequence(F.lit(1), F.pow(2, size).cast("int") - 1))
        )
        .withColumns({"size": size, "shared": F.bit_count("mask")})
        .filter(F.col("shared") / F.col("size") >= threshold)
        .select(
            *block,
            "id",
            "size",
            "shared",
            F.array_join(subset_tokens, " ").alias("subset")
        )
    )


def _match_short_sets(
    probes: DataFrame,
    catalog_subsets: DataFrame,
    threshold: float,
    block: Sequence[str],
) -> DataFrame:
    """Return one row per pair and shared subset. A pair's true `similarity` is the maximum over its rows."""
    probe_side = (
        _explode_subsets(probes, threshold, block)
        .withColumn(
            "match_size", F.explode(F.sequence("shared", F.lit(MAX_SHORT_SET_SIZE)))
        )
        .withColumn(
            "similarity", _jaccard(F.col("shared"), F.col("size"), F.col("match_size"))
        )
        .filter(F.col("similarity") >= threshold)
    )
    catalog_side = catalog_subsets.select(
        *block, "subset", F.col("size").alias("match_size"), F.col("id").alias("match")
    )
    return join_many_to_many(
        probe_side, catalog_side, ["subset", "match_size", *block]
    ).select("id", "match", "similarity")


def _match_long_sets(
    probes: DataFrame,
    catalog: DataFrame,
    threshold: float,
    block: Sequence[str],
    choose: Callable,
) -> DataFrame:
    """Return the matches in which at least one set is long.

    Catalog entries with the same size and frequent tokens are equally similar to any probe that shares none of
    their rare tokens. They form a family, and only the representatives selected by `choose` are joined to such probes.
    """
    may_match_long = F.size("tokens") / (MAX_SHORT_SET_SIZE + 1) >= threshold
    probes = probes.filter(may_match_long)
    catalog = catalog.filter(may_match_long).withColumnRenamed("id", "match")
    tokens = _rank_tokens_by_frequency(probes, catalog, block)
    is_frequent = F.col("frequency") > MAX_RARE_TOKEN_FREQUENCY
    members = (
        tokens.filter(F.isnotnull("match"))
        .groupBy(*block, "size", F.col("match").alias("id"))
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.when(is_frequent, F.col("token")))), " "
            ).alias("common")
        )
    )
    representatives = choose(members, [*block, "size", "common"], list(block)).select(
        F.col("id").alias("match")
    )
    # Prefix filter: a token can be the rarest one shared with a match only if enough tokens remain after it.
    prefix_tokens = tokens.filter(F.col("tokens_left") / F.col("size") >= threshold)
    is_frequent_catalog_token = F.isnotnull("match") & is_frequent
    join_tokens = prefix_tokens.filter(~is_frequent_catalog_token).unionByName(
        prefix_tokens.filter(is_frequent_catalog_token).join(
            representatives, "match", "left_semi"
        )
    )
    candidates = _generate_candidate_pairs(materialize(join_tokens), threshold, block)
    shared = F.size(F.array_intersect("tokens", "match_tokens"))
    return (
        lookup_join(
            materialize(candidates),
            catalog.select("match", F.col("tokens").alias("match_tokens")),
            "match",
        )
        .join(probes.select("id", "tokens"), "id")
        .select(
            "id",
            "match",
            _jaccard(shared, F.size("tokens"), F.size("match_tokens")).alias(
                "similarity"
            ),
        )
        .filter(F.col("similarity") >= threshold)
    )


def _generate_candidate_pairs(
    rare: DataFrame, threshold: float, block: Sequence[str]
) -> DataFrame:
    """Return the pairs that share a prefix token and would match if all their remaining tokens overlapped.

    The fewer tokens remain, the smaller a match must be. The size band is part of the join key, so that texts
    are not joined on shared boilerplate when their other tokens already rule out a match.
    """

    def size_band(size: Column) -> Column:
        # The offset puts a band boundary between the largest short size and the smallest long size.
        return F.floor(F.log(BAND_RATIO, size / (MAX_SHORT_SET_SIZE + 0.5)))

    size = F.col("size")
    tokens_left = F.col("tokens_left")
    min_match_size = F.when(
        size > MAX_SHORT_SET_SIZE, size * threshold - EPSILON
    ).otherwise(MAX_SHORT_SET_SIZE + 1)
    max_match_size = tokens_left / threshold + tokens_left - size + EPSILON
    probe_side = rare.filter(
        F.isnotnull("id") & (min_match_size <= max_match_size)
    ).select(
        *block,
        "id",
        "token",
        size,
        tokens_left,
        F.explode(
            F.sequence(size_band(min_match_size), size_band(max_match_size))
        ).alias("band")
    )
    catalog_side = rare.filter(F.isnotnull("match")).select(
        *block,
        "match",
        "token",
        size.alias("match_size"),
        tokens_left.alias("match_left"),
        size_band(size).alias("band")
    )
    max_similarity = _jaccard(
        F.least(tokens_left, "match_left"), size, F.col("match_size")
    )
    pairs = join_many_to_many(
        probe_side, catalog_side, ["token", "band", *block]
    ).filter(max_similarity >= threshold)
    return pairs.select("id", "match").distinct()


def _rank_tokens_by_frequency(
    probes: DataFrame, catalog: DataFrame, block: Sequence[str]
) -> DataFrame:
    """Explode each set into tokens and rank them by their `frequency` in the catalog.

    `tokens_left` counts the token and the more frequent ones: the maximum overlap if it is the rarest shared token.
    """
    tokens = union_all([probes, catalog]).select(
        *block,
        "id",
        "match",
        F.size("tokens").alias("size"),
        F.explode("tokens").alias("token")
    )
    frequency = materialize(
        tokens.groupBy(*block, "token").agg(F.count("match").alias("frequency"))
    )
    frequency_window = Window.partitionBy("id", "match").orderBy(
        F.desc("frequency"), "token"
    )
    ranked = lookup_join(tokens, frequency, [*block, "token"]).withColumn(
        "tokens_left", F.row_number().over(frequency_window)
    )
    return materialize(ranked)
