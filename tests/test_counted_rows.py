"""Check that the drift report explodes weekly rows only for values that vary by week."""

from pyspark.sql import functions as F

from tallybin.operators.forecast import drift
from tallybin.operators.forecast.features import (
    SEASON_FEATURES,
    USAGE_FEATURES,
    WEEKLY_FEATURES,
)
from tallybin.settings import DEFAULTS
from tallybin.sources.storage import materialize
from tests.support import make_df, collect_sorted


def count_operator_output_rows(df, operator_name: str) -> list[int]:
    """Execute `df` and return the output row count of each physical plan operator named `operator_name`."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    row_counts = []
    while stack:
        node = stack.pop()
        if node.nodeName() == operator_name:
            row_counts.append(node.metrics().apply("numOutputRows").value())
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += [node.children().apply(i) for i in range(node.children().size())]
    return row_counts


def test_drift_explodes_article_features_once_per_sample_not_per_week(
    spark, monkeypatch
):
    columns = dict.fromkeys([*WEEKLY_FEATURES, "target"], F.lit(1.0)) | {
        "t": F.lit(60),
        "split": F.lit("train"),
    }
    forecasts_df = make_df(
        spark, "origin date, phase string, forecast double, actual double", []
    )
    captured_dfs = []
    monkeypatch.setattr(
        drift,
        "materialize",
        lambda counts_df: captured_dfs.append(counts_df) or materialize(counts_df),
    )
    drift.drift_report(
        spark.range(500).withColumns(columns),
        forecasts_df,
        DEFAULTS.calendar,
        DEFAULTS.monitoring,
    )
    monitored_variables = {*WEEKLY_FEATURES, "target"} - {*SEASON_FEATURES}
    assert collect_sorted(captured_dfs[0], "variable", "rows") == [
        (name, 500) for name in sorted(monitored_variables)
    ]
    assert max(count_operator_output_rows(captured_dfs[0], "Generate")) == 500 * (
        len(USAGE_FEATURES) + 1
    )
