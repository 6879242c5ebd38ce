"""Measure vocabulary divergence between sources of the same language and find each source's distinctive terms.

A `CountVectorizer` per language converts the documents to exact sparse vectors, which are summed per source (see
`term_counts`). The metric is a chi-squared distance in integer arithmetic, so it does not depend on row order.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybin.llm.common.sparse import sum_by_index, from_list_array, positions_by_value
from tallybin.llm.term_counts import GROUP_KEYS, SourceProfiles, profile_sources
from tallybin.operators.frames import sum_by, union_all
from tallybin.operators.joins import lookup_join, join_many_to_many
from tallybin.session import map_concurrently
from tallybin.sources import storage
from tallybin.sources.shipping import distribute_package

DIVERGENCE_SCHEMA = "lang string, source string, item string, value long"

# Fixed-point scale: term shares (relative frequencies) are stored in parts per billion.
SCALE = 10**9


def audit_sources(
    docs: DataFrame, min_documents: int = 3, top_terms: int = 200, smoothing: int = 1
) -> DataFrame:
    """Return ranked `source_distances` (`part` 'pair') and `distinctive_terms` ('term') per `lang` and `source`.

    Each row has an `item`, its `value` and a 1-based `rank`, with ties broken by item in ascending byte order. See
    `profile_sources` for which terms are counted. Empty input returns no rows.
    """
    profiles = profile_sources(docs, min_documents)
    parts = {
        "pair": source_distances(profiles, smoothing),
        "term": distinctive_terms(profiles, top_terms, smoothing),
    }
    return union_all(
        df.select(*GROUP_KEYS, F.lit(part).alias("part"), "item", "value", "rank")
        for part, df in parts.items()
    )


def source_distances(profiles: SourceProfiles, smoothing: int = 1) -> DataFrame:
    """Compute the chi-squared distance from each source to every other source (`item`) in its language.

    The distance sums `_chi_square_term` over the retained vocabulary, but only shared terms are paired explicitly.
    It starts from a baseline where both sources lack every term, then adds corrections for each source's terms
    (grouped by count, since equal counts contribute equally) and for the shared terms.
    """
    groups = profiles.groups.withColumn(
        "p_absent", F.expr(_smoothed_share_sql("0", smoothing))
    )
    share_sql = _smoothed_share_sql("count", smoothing)
    counts = profiles.sums.select(*GROUP_KEYS, F.explode("counts").alias("count"))
    count_histogram = counts.groupBy(*GROUP_KEYS, "count").agg(
        F.count("*").alias("terms")
    )
    share_histogram = lookup_join(
        count_histogram, groups, GROUP_KEYS, "inner"
    ).withColumn("p", F.expr(share_sql))
    share_histogram = storage.materialize(
        share_histogram.select(*GROUP_KEYS, "p", "p_absent", "terms")
    )
    absent_shares = groups.select(*GROUP_KEYS, "p_absent")
    right_renames = {"source": "item", "p": "q", "p_absent": "q_absent"}

    def join_on_language(sides: tuple[DataFrame, DataFrame]) -> DataFrame:
        return join_many_to_many(
            sides[0], sides[1].withColumnsRenamed(right_renames), "lang"
        )

    join_inputs = [
        (groups.drop("total"), absent_shares),
        (share_histogram, absent_shares),
        (absent_shares, share_histogram),
    ]
    source_pairs, left_terms, right_terms = map_concurrently(
        groups.sparkSession, join_on_language, join_inputs
    )
    shares = lookup_join(
        profiles.sums, groups, GROUP_KEYS, "inner", identity="block"
    ).selectExpr(
        *GROUP_KEYS,
        "block",
        "p_absent",
        "places",
        f"transform(counts, count -> {share_sql}) AS shares",
    )
    distribute_package(groups.sparkSession)
    shared_corrections = shares.groupBy("lang", "block").applyInArrow(
        _shared_term_corrections, DIVERGENCE_SCHEMA
    )

    baseline = _chi_square_term("p_absent", "q_absent")
    contributions = [
        (source_pairs, F.col("vocabulary") * baseline),
        (left_terms, F.col("terms") * (_chi_square_term("p", "q_absent") - baseline)),
        (right_terms, F.col("terms") * (_chi_square_term("p_absent", "q") - baseline)),
        (shared_corrections, F.col("value")),
    ]
    parts = [
        df.filter("source != item").select(*GROUP_KEYS, "item", value.alias("value"))
        for df, value in contributions
    ]
    return _with_rank(sum_by(union_all(parts), [*GROUP_KEYS, "item"], "value"))


def _shared_term_corrections(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield pairwise distance corrections for one block's shared terms, otherwise counted as unique to each source."""

    def chi_square(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return np.square(p - q) // q

    block = pa.concat_batches(list(batches))
    term_indices = from_list_array(block["places"])
    shares = from_list_array(block["shares"])
    absent_shares = block["p_absent"].to_numpy()
    inverted_index = positions_by_value(term_indices.values)
    row_indices = term_indices.owners
    for row, p_absent in enumerate(absent_shares):
        postings = inverted_index.take(term_indices[row])
        p, q, other_rows = (
            np.repeat(shares[row], postings.lengths),
            shares.values[postings.values],
            row_indices[postings.values],
        )
        already_counted = (
            chi_square(p, absent_shares[other_rows])
            + chi_square(p_absent, q)
            - chi_square(p_absent, absent_shares)[other_rows]
        )
        item_rows, corrections = sum_by_index(
            other_rows, chi_square(p, q) - already_counted
        )
        key_columns = [
            pa.repeat(block[name][row], len(item_rows)) for name in GROUP_KEYS
        ]
        yield pa.record_batch(
            [*key_columns, block["source"].take(item_rows), corrections],
            [*GROUP_KEYS, "item", "value"],
        )


def distinctive_terms(
    profiles: SourceProfiles, top: int = 200, smoothing: int = 1
) -> DataFrame:
    """Return each source's `top` terms (`item`) that are overrepresented relative to its language, by chi-squared score.

    Only the top terms of each block, including ties, are joined to the vocabulary and ranked.
    """
    lang_totals = profiles.groups.groupBy("lang").agg(
        F.sum("total").alias("lang_total")
    )
    groups = lookup_join(profiles.groups, lang_totals, "lang", "inner")
    source_shares_sql = (
        f"transform(counts, count -> {_smoothed_share_sql('count', smoothing)})"
    )
    lang_shares_sql = f"transform(overall, count -> {_smoothed_share_sql('count', smoothing, 'lang_total')})"
    scores = F.expr(
        f"zip_with({source_shares_sql}, {lang_shares_sql}, (p, q) -> if(p > q, (p - q) * (p - q) div q, -1))"
    )
    scored = lookup_join(
        profiles.sums, groups, GROUP_KEYS, "inner", identity="block"
    ).withColumn("gaps", scores)
    cutoff = F.greatest(F.get(F.sort_array("gaps"), F.size("gaps") - top), F.lit(0))
    entries = F.inline(F.arrays_zip("places", "gaps")).alias("place", "value")
    candidates = (
        scored.withColumn("bar", cutoff)
        .select(*GROUP_KEYS, "block", "bar", entries)
        .filter("value >= bar")
    )
    candidate_terms = candidates.join(
        profiles.terms.hint("shuffle_hash"), ["lang", "block", "place"]
    )
    return _with_rank(
        candidate_terms.select(*GROUP_KEYS, F.col("term").alias("item"), "value")
    ).filter(F.col("rank") <= top)


def _smoothed_share_sql(count: str, smoothing: int, total: str = "total") -> str:
    """Build SQL for a term's smoothed share of `total` in integer parts per billion, plus one.

    Decimal arithmetic is slow, so it is used only when the scaled count would overflow 64 bits.
    """
    numerator = f"bigint({count} + {smoothing:d})"
    denominator = f"greatest({total} + {smoothing:d} * vocabulary, 1)"
    bigint_sql = f"{numerator} * {SCALE} div {denominator}"
    decimal_sql = f"cast({numerator} AS decimal(20, 0)) * {SCALE} div {denominator}"
    return f"1 + if({numerator} < {2**63 // SCALE}, {bigint_sql}, {decimal_sql})"


def _chi_square_term(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div {q}")


def _with_rank(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy(*GROUP_KEYS).orderBy(F.desc("value"), "item")
        ),
    )
