"""Monthly drift of live features, actuals and forecasts from the model's baseline distributions.

Drift is computed from value counts: `variable`, `period`, `value` and `rows`. The baseline has a null period.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybin.functions.columns import fill_null, fast_round, tally, texts
from tallybin.functions.dates import month_of, week_origin
from tallybin.operators.forecast.features import (
    ARTICLE_FEATURES,
    CODE_FEATURES,
    USAGE_FEATURES,
    in_split,
)
from tallybin.operators.frames import (
    explode_labelled_rows,
    sum_by,
    union_all,
    with_binary_search,
)
from tallybin.operators.ordering import compute_quantiles_from_counts
from tallybin.settings import Calendar, MonitoringRules
from tallybin.sources.storage import materialize

BINS = 20
DECIMALS = 6

# Added to every bin's share to avoid log(0) for empty bins.
SMOOTHING = 1e-9


def drift_report(
    features: DataFrame,
    forecasts: DataFrame,
    calendar: Calendar,
    rules: MonitoringRules,
) -> DataFrame:
    """Report monthly drift of features and actuals from the train split, and of forecasts from the test split."""
    weekly_vars, static_vars = (
        {name: name for name in names}
        for names in (USAGE_FEATURES, ("h", *ARTICLE_FEATURES))
    )
    is_live = F.isnotnull("period")
    is_target = F.col("variable") == "target"
    features = _select_drift_samples(
        features,
        in_split("train"),
        F.col("t") >= calendar.go_live_week,
        month_of(week_origin("t", calendar)),
    )
    forecasts = _select_drift_samples(
        forecasts,
        F.col("phase") == "test",
        F.col("phase") == "forward",
        month_of("origin"),
    )
    # Article features are constant across weeks, so pre-aggregate them before unpivoting.
    static_counts = sum_by(features, ["period", *static_vars], "rows")
    counts = union_all(
        [
            _count_variable_values(static_counts, static_vars),
            _count_variable_values(features, weekly_vars | {"target": "target"}).filter(
                ~(is_target & is_live)
            ),
            _count_variable_values(
                forecasts, {"target": "actual", "forecast": "forecast"}
            ).filter(~is_target | is_live),
        ]
    )
    distances = compute_js_distances(materialize(counts), CODE_FEATURES)
    return distances.withColumn(
        "drifted", fill_null(F.col("distance") >= rules.drift_distance, False)
    )


def _select_drift_samples(
    rows: DataFrame, is_baseline: Column, is_live: Column, month: Column
) -> DataFrame:
    """Select both samples in one pass, setting `period` to null for baseline rows and `month` for live rows."""
    samples = explode_labelled_rows(
        "is_live boolean, is_member boolean", {False: is_baseline, True: is_live}
    )
    tagged = rows.filter(is_baseline | is_live).select("*", samples).filter("is_member")
    return tagged.withColumns(
        {"period": F.when(F.col("is_live"), month), "rows": F.lit(1)}
    )


def _count_variable_values(rows: DataFrame, variables: Mapping[str, str]) -> DataFrame:
    """Count values per variable, log-transforming numeric values and preserving categorical codes and nulls."""
    values = F.array([fast_round(column, DECIMALS) for column in variables.values()])
    unpivoted = rows.select(
        "period", "rows", F.posexplode(values).alias("position", "value")
    )
    variable = F.get(texts(variables), "position")
    value = F.col("value")
    scaled = (
        F.when(variable.isin(*CODE_FEATURES), value)
        .when(value < 0, 0.0)
        .otherwise(F.log1p(value))
    )
    counts = sum_by(unpivoted, ["position", "period", "value"], "rows")
    return counts.select(
        variable.alias("variable"), "period", scaled.alias("value"), "rows"
    )


def compute_js_distances(
    counts: DataFrame, categorical_vars: Sequence[str]
) -> DataFrame:
    """Compute the Jensen-Shannon `distance` from the baseline for each period and variable.

    The distance is null if either sample is empty.
    """
    is_categorical = F.col("variable").isin(*categorical_vars)
    is_baseline = F.isnull("period")
    # Bin edges have at most one row per variable and month, so they are small enough to broadcast.
    counts_with_edges = counts.join(F.broadcast(_compute_bin_edges(counts)), "variable")
    histograms = (
        with_binary_search(
            counts_with_edges, "position", "inner_edges", "<= value", BINS
        )
        .filter(is_baseline | F.array_contains("periods", F.col("period")))
        .groupBy(
            "variable",
            F.when(is_baseline, F.col("periods"))
            .otherwise(F.array("period"))
            .alias("periods"),
            F.when(is_categorical, F.col("value"))
            .otherwise(F.col("position"))
            .alias("bin"),
            (F.size("inner_edges") + 1).alias("bins"),
        )
        .agg(
            tally("rows", is_baseline & F.isnotnull("value")).alias("before"),
            tally("rows", ~is_baseline & F.isnotnull("value")).alias("now"),
        )
        .withColumn("period", F.explode("periods"))
        .groupBy("period", "variable", "bin", "bins")
        .agg(F.sum("before").alias("before"), F.sum("now").alias("now"))
    )

    # Bins that are empty in both samples contribute no divergence and only affect renormalisation.
    window = Window.partitionBy("period", "variable")
    num_bins = F.when(is_categorical, F.count("bin").over(window)).otherwise(
        F.col("bins")
    )
    shares = {
        name: (F.try_divide(name, F.sum(name).over(window)) + SMOOTHING)
        / (1 + num_bins * SMOOTHING)
        for name in ("before", "now")
    }
    p, q = F.col("before"), F.col("now")
    divergence = F.sum(p * F.log2(2 * p / (p + q)) + q * F.log2(2 * q / (p + q))) / 2
    return (
        histograms.withColumns(shares)
        .groupBy("period", "variable")
        .agg(F.sqrt(F.abs(divergence)).alias("distance"))
    )


def _compute_bin_edges(counts: DataFrame) -> DataFrame:
    """Return each variable's distinct `inner_edges` arrays and the `periods` they apply to.

    Edges are the baseline's distinct quantiles. If there are fewer than three, fall back to equal-width
    bins over the combined range of both samples, which varies by period.
    """
    levels = {f"q{step}": step / BINS for step in range(BINS + 1)}
    baseline_quantiles = compute_quantiles_from_counts(
        counts.filter(F.isnull("period")), ["variable"], levels
    )
    live_ranges = (
        counts.filter(F.isnotnull("period"))
        .groupBy("variable", "period")
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
    )
    low = F.least("low", "q0")
    high = F.greatest("high", f"q{BINS}") + 1e-9
    equal_width_edges = F.transform(
        F.sequence(F.lit(1), F.lit(BINS - 1)),
        lambda step: low + step * ((high - low) / BINS),
    )
    edges = F.array_distinct(F.array(*levels))
    inner_edges = F.when(
        F.size(edges) >= 3, F.slice(edges, 2, F.size(edges) - 2)
    ).otherwise(equal_width_edges)
    return (
        live_ranges.join(baseline_quantiles, "variable", "left")
        .groupBy("variable", inner_edges.alias("inner_edges"))
        .agg(F.sort_array(F.collect_list("period")).alias("periods"))
    )
