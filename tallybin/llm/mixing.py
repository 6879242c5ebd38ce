"""Mix data sources to target weights with capped water-filling, using only DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybin.functions.columns import clip_lower, is_finite, fill_null, total
from tallybin.llm.common.rows import (
    join_results,
    document_text,
    unused_column_name,
    with_struct_fields,
)
from tallybin.operators.joins import lookup_join
from tallybin.operators.ordering import with_rank, with_running_totals
from tallybin.sources.storage import materialize, materialize_with_cleanup

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count() -> Column:
    return F.regexp_count(document_text(), F.lit(WORD_PATTERN)).cast("long")


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in code point order with nulls last."""
    ranked = with_rank(
        docs.select("source").distinct(),
        [],
        [F.col("source").asc_nulls_last()],
        "place",
    )
    weight = F.lit([float(value) for value in cycle])[(F.col("place") - 1) % len(cycle)]
    return ranked.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Adds `size`, `source_size`, the source's `target` size, the number of `copies`, and their total size, `taken`.

    A total of `budget` times the corpus size is allocated to sources by `weights` (`source`, `weight`), with each
    source capped at `max_epochs` times its own size. Every document is included once per full epoch. For the
    fractional epoch, documents are sampled in seeded order while doing so moves the source closer to its target.
    `size` defaults to the word count, which is 0 for null text.

    A null source is treated as a regular source. Sources with size 0 or without a positive, finite weight get no
    allocation. If every source is capped, the mix falls short of the budget. Rows with the same source, id
    (including null) and size are sampled together. Long texts are not truncated, other columns are preserved, and
    empty input returns no rows.
    """
    if not (budget >= 0 and max_epochs >= 0):
        raise ValueError("budget and max_epochs must not be negative")
    size = word_count() if size is None else clip_lower(size, 0).cast("long")
    source_key = F.struct("source")
    sized_docs = docs.withColumn("size", size)
    sample_hash = F.xxhash64("doc_id", "size", F.lit(seed))

    def build_sampling_plan() -> DataFrame:
        groups = sized_docs.groupBy(
            source_key.alias("key"), sample_hash.alias("draw")
        ).agg(F.sum("size").alias("size"))
        groups = materialize(groups)
        finite_weights = weights.filter(is_finite("weight")).groupBy(
            source_key.alias("key")
        )
        sources = groups.groupBy("key").agg(F.sum("size").alias("source_size"))
        sources = sources.join(
            finite_weights.agg(F.sum("weight").alias("weight")), "key", "left"
        )
        sources = materialize(sources.withColumn("weight", clip_lower("weight", 0.0)))
        return _with_sampling_cutoffs(water_fill(sources, budget, max_epochs), groups)

    plan_col = unused_column_name(docs, "_plan")
    plans = materialize_with_cleanup(docs.sparkSession, build_sampling_plan)
    joined = join_results(
        sized_docs,
        source_key,
        plans.select("key", F.struct("*").alias(plan_col)),
        spread_by="doc_id",
    )
    source_plan = F.col(plan_col)
    copies = source_plan["epochs"] + fill_null(
        sample_hash <= source_plan["last_draw"], False
    ).cast("int")
    result = F.struct(
        source_plan["source_size"].alias("source_size"),
        source_plan["target"].alias("target"),
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )
    return with_struct_fields(joined, result).drop(plan_col)


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """Explode each row from `mix_sources` into `copies` rows, with a zero-based `epoch` index."""
    return mixed.withColumn(
        "epoch", F.explode(F.slice(F.sequence(F.lit(0), "copies"), 1, F.col("copies")))
    )


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's `target` size, computed from its `weight` and `source_size`.

    Each iteration caps the sources that exceed their limit at the current level (allocation per unit of weight),
    then raises the level to redistribute the excess. Only one aggregate row is collected per iteration.
    """
    cap = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = F.col("weight") * level > cap
        corpus_size, capped_size, uncapped_weight = sources.agg(
            total("source_size"), total(cap, is_capped), total("weight", ~is_capped)
        ).first()
        next_level = (
            (budget * corpus_size - capped_size) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", F.least(F.col("weight") * level, cap))
        level = next_level


def _with_sampling_cutoffs(sources: DataFrame, groups: DataFrame) -> DataFrame:
    """Add the number of full `epochs` and `last_draw`, the hash cutoff for the fractional epoch (null if none)."""
    epochs = fill_null(F.floor(F.try_divide("target", "source_size")), 0).cast("int")
    sources = sources.withColumn("epochs", epochs)
    quotas = sources.select(
        "key", (F.col("target") - F.col("epochs") * F.col("source_size")).alias("quota")
    )
    cumulative = with_running_totals(
        lookup_join(groups, quotas, "key"),
        ["key"],
        ["draw"],
        {"reached": F.col("size")},
    )
    sampled = cumulative.filter(F.col("reached") - F.col("size") / 2 < F.col("quota"))
    return sources.join(
        sampled.groupBy("key").agg(F.max("draw").alias("last_draw")), "key", "left"
    )
