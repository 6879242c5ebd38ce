"""Tests that tree models compute bins and splits from all rows, regardless of partitioning."""

import pytest
from pyspark.sql import functions as F

from tallybin.learning import models
from tallybin.learning.models import Candidate, TrainingTable
from tallybin.settings import TuningConfig
from tallybin.terms import ARTICLE_KEY
from tests.support import collect_sorted


def make_training_table(
    spark, num_rows: int, feature_exprs: dict[str, str], target_expr: str
) -> TrainingTable:
    """Build a table of `num_rows` rows in eight partitions. Features and target are SQL expressions over `id`."""
    columns = [
        f"{expr} AS {name}"
        for name, expr in (feature_exprs | {"target": target_expr}).items()
    ]
    df = spark.range(num_rows).selectExpr(
        f"string(id) AS {ARTICLE_KEY}", "0 AS t", "1 AS h", "'train' AS split", *columns
    )
    return TrainingTable(
        df, dict.fromkeys(feature_exprs, 0.0), TuningConfig(rows_per_task=num_rows // 8)
    )


def assert_learns_every_target(table: TrainingTable, candidate: Candidate) -> None:
    forecasts = table.fit(candidate, F.lit(True)).transform(table.rows)
    for target, forecast in collect_sorted(
        forecasts.select("target", "model_forecast").distinct()
    ):
        assert forecast == pytest.approx(target, rel=1e-4)


@pytest.mark.parametrize(
    ("kind", "size"), [("forest", {"numTrees": 3}), ("boosted", {"maxIter": 3})]
)
def test_category_rare_in_every_partition_gets_its_own_leaf(spark, kind, size):
    table = make_training_table(
        spark, 2000, {"is_rare": "int(id < 40)"}, "if(id < 40, 500d, 2d)"
    )
    assert_learns_every_target(
        table, Candidate(kind, size | {"minInstancesPerNode": 15})
    )


def test_splits_on_feature_value_occurring_once_in_large_table(spark):
    table = make_training_table(
        spark,
        80_000,
        {f"is_{i}": f"int(id = {i})" for i in range(4)},
        "if(id < 4, 500d, 2d)",
    )
    assert_learns_every_target(table, Candidate("boosted", {"maxIter": 1}))


def test_forest_disables_node_id_cache_on_large_dataset_without_changing_trees(
    spark, monkeypatch
):
    table = make_training_table(
        spark, 2000, {"a": "id % 17", "b": "id % 5"}, "double(id % 17 * (id % 5))"
    )
    training_set = table.training_set(F.lit(True))
    forest = Candidate("forest", {"numTrees": 4, "maxDepth": 4})
    cached_model = training_set.regressor(forest)
    monkeypatch.setattr(models, "MAX_NODE_IDS", 4 * 2000 - 1, raising=False)
    uncached_model = training_set.regressor(forest)
    assert cached_model.getCacheNodeIds() and not uncached_model.getCacheNodeIds()
    assert (
        uncached_model.toDebugString.splitlines()[1:]
        == cached_model.toDebugString.splitlines()[1:]
    )


@pytest.mark.parametrize(
    ("rows_per_task", "tasks", "tasks_per_article"), [(250, 16, 1), (50_000, 2, 2)]
)
def test_article_rows_are_colocated_when_partition_count_is_high(
    spark, rows_per_task, tasks, tasks_per_article
):
    df = spark.range(8000).selectExpr(
        f"string(id % 100) AS {ARTICLE_KEY}",
        "int(id div 100) AS t",
        "1 AS h",
        "if(id < 4000, 'train', 'validation') AS split",
        "double(id) AS target",
    )
    table = TrainingTable(df, {"t": 0.0}, TuningConfig(rows_per_task=rows_per_task))
    training_set = table.training_set(
        F.col("split") == "train", validation=F.col("split") == "validation"
    )
    validation_df = training_set.validation_vectors(Candidate("forest", {})).withColumn(
        "task", F.spark_partition_id()
    )
    assert collect_sorted(validation_df, "target") == [
        (row_id,) for row_id in range(4000, 8000)
    ]
    assert validation_df.select("task").distinct().count() == tasks
    partition_counts = validation_df.groupBy(F.col("target") % 100).agg(
        F.count_distinct("task").alias("tasks")
    )
    assert collect_sorted(partition_counts, "tasks") == [(tasks_per_article,)] * 100


@pytest.mark.parametrize(("large_set", "deep_tasks"), [(4000, 16), (2000, 8), (250, 4)])
def test_deep_forest_uses_fewer_partitions_on_large_dataset(
    spark, monkeypatch, large_set, deep_tasks
):
    monkeypatch.setattr(models, "LARGE_SET", large_set, raising=False)
    df = spark.range(8000).selectExpr(
        f"string(id % 200) AS {ARTICLE_KEY}",
        "int(id div 200) AS t",
        "1 AS h",
        "if(id < 4000, 'train', 'validation') AS split",
        "id % 9 AS signal",
        "double(id % 9) AS target",
    )
    table = TrainingTable(df, {"signal": 0.0}, TuningConfig(rows_per_task=250))
    training_set = table.training_set(
        F.col("split") == "train", validation=F.col("split") == "validation"
    )
    deep_forest = Candidate(
        "forest", {"numTrees": 1, "maxDepth": 10, "bootstrap": False}
    )
    other_candidates = deep_forest.with_params(maxDepth=9), Candidate(
        "boosted", {"maxDepth": 10}
    )
    partition_counts = [
        training_set.validation_vectors(c).rdd.getNumPartitions()
        for c in (deep_forest, *other_candidates)
    ]
    assert partition_counts == [deep_tasks, 16, 16]
    model = training_set.regressor(deep_forest)
    assert (
        training_set.validation_vectors(deep_forest).count() == 4000
        and training_set.validation_wape(deep_forest, model) == 0
    )
