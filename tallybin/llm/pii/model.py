"""A gradient-boosted tree classifier for candidate PII spans, compiled to a SQL expression."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybin.functions.columns import fill_null
from tallybin.llm.common.rows import document_text, let
from tallybin.llm.pii.boosting import Split, boost
from tallybin.llm.pii.candidates import KINDS, candidates
from tallybin.sources.storage import materialize, scratch_scope

# Texts are split into this many folds. One is held out from training to calibrate the thresholds.
CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class PiiModel:
    """A trained span classifier.

    `probability` is a SQL expression over `candidate.features`. A candidate is redacted if it scores at or above
    the threshold for its kind.
    """

    probability: str
    thresholds: dict[str, float]


def train_pii_model(
    annotated: DataFrame,
    max_candidates: int = 200_000,
    num_trees: int = 12,
    max_depth: int = 7,
    false_negative_cost: float = 1.0,
    seed: int = 0,
) -> PiiModel:
    """Train on at most `max_candidates` candidate spans from fully annotated texts.

    `annotated` has `text` and `spans`, an array of (`kind`, `start`, exclusive `end`); null means no PII.
    Calibration counts each false negative as `false_negative_cost` false positives. If there are no candidates
    to train on, the model detects nothing beyond the strict rules.
    """
    with scratch_scope(annotated.sparkSession):
        examples = labelled_candidates(annotated, seed)
        examples = materialize(
            examples.orderBy(*examples.columns).limit(max_candidates)
        )
        is_holdout = F.pmod("draw", CALIBRATION_FOLDS) == 0
        train_rows = (
            examples.filter(~is_holdout)
            .groupBy("features")
            .agg(F.count("*"), F.sum("label"))
            .collect()
        )
        if not train_rows:
            return PiiModel("0D", dict.fromkeys(KINDS, 0.5))
        trees = boost(*map(np.array, zip(*sorted(train_rows))), num_trees, max_depth)
        probability = f"1 / (1 + exp(-({' + '.join(map(as_sql, trees))})))"
        holdout = examples.filter(is_holdout & ~F.col("confirmed")).withColumn(
            "candidate", F.struct("features")
        )
        return PiiModel(
            probability,
            calibrate(
                holdout.withColumn("score", F.expr(probability)), false_negative_cost
            ),
        )


def labelled_candidates(annotated: DataFrame, seed: int = 0) -> DataFrame:
    """Return one row per candidate, with `label` 1 if it exactly matches an annotated span.

    `draw` is a seeded hash of the text, used for sampling.
    """
    candidates_df = annotated.select(
        F.xxhash64("text", F.lit(seed)).alias("draw"),
        "spans",
        F.inline(let(document_text(), candidates)),
    )
    is_annotated = F.exists(
        "spans",
        lambda span: (span["kind"] == F.col("kind"))
        & (span["start"] == F.col("start"))
        & (span["end"] == F.col("end")),
    )
    return candidates_df.withColumn(
        "label", fill_null(is_annotated, False).cast("int")
    ).drop("spans")


def calibrate(scored: DataFrame, false_negative_cost: float) -> dict[str, float]:
    """Return the lowest-cost threshold for each kind, given rows of `kind`, `score` and `label`.

    Each threshold is the midpoint of two adjacent scores. Kinds with no rows default to 0.5.
    """
    # Zero-cost sentinel rows at scores 0 and 1 allow thresholds that accept all candidates or none.
    costs = F.array(
        F.struct(
            "score", (1 - F.col("label") * (1.0 + false_negative_cost)).alias("cost")
        ),
        *[
            F.struct(F.lit(bound).alias("score"), F.lit(0.0).alias("cost"))
            for bound in (0.0, 1.0)
        ],
    )
    cost_by_score = (
        scored.select("kind", F.inline(costs))
        .groupBy("kind", "score")
        .agg(F.sum("cost").alias("cost"))
    )
    score_window = Window.partitionBy("kind").orderBy(F.desc("score"))
    threshold_costs = cost_by_score.select(
        "kind",
        F.sum("cost").over(score_window).alias("cost"),
        ((F.col("score") + F.lead("score").over(score_window)) / 2).alias("threshold"),
    )
    best_thresholds = (
        threshold_costs.dropna()
        .groupBy("kind")
        .agg(F.min(F.struct("cost", "threshold"))["threshold"])
    )
    return dict.fromkeys(KINDS, 0.5) | dict(best_thresholds.collect())


def as_sql(tree: Split | float) -> str:
    """Compile a tree to nested SQL `if` expressions over `candidate.features`."""
    if not isinstance(tree, Split):
        return f"{tree:.6f}D"
    return f"if(candidate.features[{tree.feature}] <= {tree.bound}D, {as_sql(tree.below)}, {as_sql(tree.above)})"
