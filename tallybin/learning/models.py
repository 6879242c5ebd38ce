"""A global model for all articles, trained on ln(1 + usage) and wrapped in a pipeline that forecasts in units."""

import math
import random
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.feature import Bucketizer, SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybin.functions.columns import is_finite, fill_null
from tallybin.learning.bins import fit_bins, max_bins_for_full_scan
from tallybin.operators.forecast.accuracy import wape
from tallybin.operators.ordering import compute_quantiles
from tallybin.session import memoize
from tallybin.settings import TuningConfig
from tallybin.sources.storage import checkpoint, materialize
from tallybin.terms import ARTICLE_KEY

KINDS = ("ridge", "forest", "boosted")
ROW_KEY = (ARTICLE_KEY, "t")

# Round forecasts and scores so that results are reproducible regardless of task completion order.
FORECAST_DECIMALS = 6
SCORE_DECIMALS = 9

# Each running task of each concurrent fit holds up to `maxMemoryInMB` of node statistics. Lowering it adds passes.
TREE_RESOURCES = {"maxMemoryInMB": 64, "checkpointInterval": 10}

# The node ID cache takes four bytes per row and tree in each of up to three cached copies and two checkpoints. Above
# this many IDs, caching is disabled and rows traverse the trees instead, which produces the same forest.
MAX_NODE_IDS = 2**30

# Up to this many tasks, an article's rows are spread across partitions. With more, each partition would hold too few
# consecutive rows per article.
FEW_TASKS = 8

# At this depth and above, a forest task spends more on shuffling node statistics than on scanning its rows.
DEEP_FOREST_THRESHOLD = 10

# Above this row count, deep forest partitions grow by up to `MAX_TASK_GROWTH` times before more are added.
LARGE_SET = 400_000
MAX_TASK_GROWTH = 8

# Settings that can affect a trial's result, besides its own hyperparameters.
TRIAL_SETTINGS = ("seed", "rows_per_task", "forecast_ceiling", "min_gain", "patience")

INSUFFICIENT_HISTORY_MESSAGE = (
    "the history is too short: there are no rows to fit a model to"
)


@dataclass(frozen=True)
class Candidate:
    """A model kind and its Spark ML hyperparameter values."""

    kind: str
    params: Mapping[str, float]

    def with_params(self, **overrides) -> "Candidate":
        return Candidate(self.kind, {**self.params, **overrides})

    def spark_params(self) -> dict:
        if self.kind == "ridge":
            return dict(self.params)
        # Format as a float: Spark ML reads "1" as one feature and "1.0" as all features.
        return {
            **self.params,
            "featureSubsetStrategy": str(
                float(self.params.get("featureSubsetStrategy", 1))
            ),
        }

    def estimator(self, seed: int) -> Estimator:
        if self.kind == "ridge":
            return LinearRegression(
                elasticNetParam=0.0,
                standardization=True,
                solver="normal",
                **self.params,
            )
        # Caching node IDs avoids sending the forest to each task. Boosting fits one small tree at a time, so it
        # does not benefit.
        params = {
            **TREE_RESOURCES,
            "cacheNodeIds": self.kind == "forest",
            **self.spark_params(),
            "seed": seed,
        }
        return {"forest": RandomForestRegressor, "boosted": GBTRegressor}[self.kind](
            **params
        )


def sample_candidates(kind: str, tuning: TuningConfig) -> list[Candidate]:
    """Sample candidates for a seeded random search: uniformly for integer ranges, log-uniformly otherwise."""
    rng = random.Random(f"{tuning.seed} {kind}")

    def sample_value(low: float, high: float) -> float:
        if isinstance(low, int) and isinstance(high, int):
            return rng.randint(low, high)
        return float(f"{math.exp(rng.uniform(math.log(low), math.log(high))):.3g}")

    ranges = getattr(tuning, kind)
    return [
        Candidate(kind, {name: sample_value(*ranges[name]) for name in sorted(ranges)})
        for _ in range(tuning.trials)
    ]


def compute_feature_medians(
    rows: DataFrame, features: Sequence[str], train_filter: Column
) -> dict[str, float]:
    """Compute each feature's median over rows matching `train_filter`, to impute missing and infinite values."""
    values = rows.filter(train_filter).select(
        [F.col(name).cast("double") for name in features]
    )
    unpivoted = values.unpivot([], list(features), "feature", "amount").filter(
        is_finite("amount")
    )
    medians = dict(
        compute_quantiles(unpivoted, ["feature"], "amount", {"median": 0.5}).collect()
    )
    return {name: medians.get(name, 0.0) for name in features}


class TrainingTable:
    """A feature table, preprocessed once so that many models can be trained on subsets of it.

    `rows` must contain `ROW_KEY`, `h`, `split`, `target` and the features. `fill_values` maps each feature to the
    replacement for its missing or infinite values.

    If `tuning.start_from_rate` is set, models learn the log-scale residual from `baseline_sql`, a SQL template for
    a simple forecast with feature names in braces. Trees cannot extrapolate, so without a baseline they give the
    few highest-volume articles the same forecast as a typical high-volume one.
    """

    def __init__(
        self,
        rows: DataFrame,
        fill_values: Mapping[str, float],
        tuning: TuningConfig,
        baseline_sql: str = "0",
    ):
        self.rows = rows
        self.features = tuple(fill_values)
        self.tuning = tuning
        inputs = {
            f"{name}_input": f"if(abs({name}) < double('inf'), double({name}), {float(fill_value)!r}d)"
            for name, fill_value in fill_values.items()
        }
        self.encoder = _add_columns_transformer(inputs)
        self.inputs = list(inputs)
        baseline = (
            baseline_sql.format_map(dict(zip(fill_values, inputs)))
            if tuning.start_from_rate
            else "0"
        )
        self.start = f"log1p(greatest({baseline}, 0))"
        columns = dict.fromkeys([*ROW_KEY, "h", "split", "target", *fill_values])
        self._labelled = materialize(
            rows.filter(F.isnotnull("target")).select(*columns)
        )
        self._encoded = self.encoder.transform(self._labelled).withColumns(
            {
                "start": F.expr(self.start),
                "label": F.expr(f"log1p(target) - {self.start}"),
            }
        )

    def sizes(self, *filters: Column) -> tuple[int, ...]:
        """Count the labelled rows matching each filter."""
        return tuple(self._labelled.agg(*map(F.count_if, filters)).first())

    def conditions(self, where: Column) -> dict:
        """Return a fingerprint of the rows matching `where` and all settings that affect a trial's result."""
        checksum = F.sum(F.xxhash64(*self._labelled.columns).cast("decimal(38, 0)"))
        fingerprint = self._labelled.filter(where).agg(F.count("*"), checksum).first()
        settings = {name: getattr(self.tuning, name) for name in TRIAL_SETTINGS}
        settings["dealing"] = (
            FEW_TASKS,
            DEEP_FOREST_THRESHOLD,
            LARGE_SET,
            MAX_TASK_GROWTH,
        )
        return {
            "rows": tuple(fingerprint),
            "inputs": self.encoder.getStatement(),
            "start": self.start,
        } | settings

    def training_sets(
        self,
        filters: Sequence[Column],
        ceiling: float | None = None,
        validation: Column | None = None,
    ) -> list["TrainingSet"]:
        """Build one training set per filter, using the rows matching `validation` for evaluation.

        One pass computes statistics for all sets, and a second computes their bins if a tree model needs them.
        Without a `ceiling`, forecasts are capped at a multiple of each set's maximum target. Validation rows that
        also match a set's filter are used for training.
        """

        def build_stats_expr(where: Column) -> Column:
            mean = F.round(F.avg(F.when(where, F.col("label"))), SCORE_DECIMALS)
            default_ceiling = self.tuning.forecast_ceiling * F.max(
                F.when(where, F.col("target"))
            )
            return F.struct(
                F.count_if(where),
                mean,
                default_ceiling if ceiling is None else F.lit(float(ceiling)),
            )

        def select_rows(where: Column) -> DataFrame:
            is_holdout = (
                F.lit(False)
                if validation is None
                else fill_null(validation, False) & ~fill_null(where, False)
            )
            return self._encoded.withColumn("is_validation", is_holdout).filter(
                where | is_holdout
            )

        get_bucketizers = memoize(
            partial(fit_bins, self._encoded, self.inputs, filters)
        )
        return [
            TrainingSet(
                self, select_rows(where), lambda i=i: get_bucketizers()[i], *stats
            )
            for i, (where, stats) in enumerate(
                zip(filters, self._encoded.agg(*map(build_stats_expr, filters)).first())
            )
        ]

    def training_set(
        self,
        where: Column,
        ceiling: float | None = None,
        validation: Column | None = None,
    ) -> "TrainingSet":
        return self.training_sets([where], ceiling, validation)[0]

    def fit(
        self, candidate: Candidate, where: Column, ceiling: float | None = math.inf
    ) -> PipelineModel:
        """Fit a single model on the rows matching `where`."""
        return self.training_set(where, ceiling).fit(candidate)

    def score(self, model: PipelineModel, where: Column) -> float | None:
        """Return the model's WAPE on the rows matching `where`, or None if their targets sum to 0."""
        return _wape(model.transform(self._labelled.filter(where)))


class TrainingSet:
    """A subset of `size` rows of a `TrainingTable`, reusable across sequential or concurrent fits.

    Feature vectors are checkpointed on first use: unbinned for ridge regression and binned for tree models. On large
    sets, deep forests use a binned copy with fewer partitions. Labels are centered on their `mean`, so that a tree
    whose sample of a small set is empty predicts the mean instead of 0.
    """

    def __init__(
        self,
        table: TrainingTable,
        rows: DataFrame,
        bins: Callable[[], Bucketizer],
        size: int,
        mean: float,
        ceiling: float,
    ):
        self.table = table
        self.tuning = table.tuning
        self.size = size
        self.mean = mean
        self.ceiling = ceiling
        self._tasks = self._tasks_for(size)
        self._fewer_tasks = self._tasks_for(
            min(size, max(LARGE_SET, size / MAX_TASK_GROWTH))
        )
        self._plain = memoize(lambda: self._stored(rows, self._tasks, [], table.inputs))
        self._binned = {
            tasks: memoize(
                lambda tasks=tasks: self._stored(
                    rows, tasks, [bins()], bins().getOutputCols()
                )
            )
            for tasks in (self._tasks, self._fewer_tasks)
        }

    def estimator(self, candidate: Candidate) -> Estimator:
        estimator = candidate.estimator(self.tuning.seed)
        if (
            candidate.kind == "forest"
            and self.size * estimator.getNumTrees() > MAX_NODE_IDS
        ):
            estimator.setCacheNodeIds(False)
        return (
            estimator.setMaxBins(max_bins_for_full_scan(self.size))
            if estimator.hasParam("maxBins")
            else estimator
        )

    def regressor(self, candidate: Candidate) -> Model:
        """Fit the underlying Spark ML regressor, which takes the checkpointed feature vectors as input."""
        return self.estimator(candidate).fit(
            self._prepared(candidate)[1].filter("NOT is_validation")
        )

    def fit(self, candidate: Candidate) -> PipelineModel:
        """Fit a pipeline that adds `log_forecast` and `model_forecast` (in units) to feature rows."""
        stages = [
            self.table.encoder,
            *self._prepared(candidate)[0],
            self.regressor(candidate),
        ]
        return PipelineModel(
            [*stages, _add_columns_transformer(self._forecasts(self.table.start))]
        )

    def fit_all(self, candidates: Sequence[Candidate]) -> Iterator[tuple[int, Model]]:
        """Return a thread-safe iterator that lazily fits candidates of one kind, yielding `(index, regressor)`.

        Boosting stops at the first round that improves the validation loss too little.
        """
        estimator = self.estimator(Candidate(candidates[0].kind, {}))
        vectors = self._prepared(candidates[0], side_by_side=True)[1]
        if estimator.hasParam("validationIndicatorCol"):
            estimator.setParams(
                validationIndicatorCol="is_validation",
                validationTol=self.tuning.min_gain,
            )
        else:
            vectors = vectors.filter("NOT is_validation")
        param_maps = [
            {
                estimator.getParam(name): value
                for name, value in c.spark_params().items()
            }
            for c in candidates
        ]
        return estimator.fitMultiple(vectors, param_maps)

    def validation_vectors(self, candidate: Candidate) -> DataFrame:
        return self._prepared(candidate)[1].filter("is_validation")

    def validation_wape(self, candidate: Candidate, regressor: Model) -> float | None:
        predictions = regressor.transform(self.validation_vectors(candidate))
        return _wape(
            predictions.withColumn(
                "model_forecast", F.expr(self._forecasts("start")["model_forecast"])
            )
        )

    def _prepared(
        self, candidate: Candidate, side_by_side: bool = False
    ) -> tuple[list[Transformer], DataFrame]:
        """Return the preprocessing stages and feature vectors for a candidate.

        Forests fitted concurrently (`side_by_side`) saturate the cores with fewer tasks, regardless of depth.
        """
        if candidate.kind == "ridge":
            return self._plain()
        is_deep = candidate.params.get("maxDepth", 0) >= DEEP_FOREST_THRESHOLD
        use_fewer_tasks = candidate.kind == "forest" and (is_deep or side_by_side)
        return self._binned[self._fewer_tasks if use_fewer_tasks else self._tasks]()

    def _stored(
        self, rows: DataFrame, tasks: int, stages: list, columns: list[str]
    ) -> tuple[list[Transformer], DataFrame]:
        """Return the stages that vectorize `columns`, and the vectors checkpointed in a deterministic order."""
        if not self.size:
            raise ValueError(INSUFFICIENT_HISTORY_MESSAGE)
        stages = [*stages, VectorAssembler(inputCols=columns, outputCol="features")]
        # Clear the Bucketizer metadata, or the trees would treat bins as unordered categories.
        vectors = (
            PipelineModel(stages)
            .transform(self._dealt(rows, tasks))
            .withMetadata("features", {"ml_attr": {}})
        )
        label = (F.col("label") - self.mean).alias("label")
        return stages, checkpoint(
            vectors.select("features", label, "start", "target", "is_validation")
        )

    def _dealt(self, rows: DataFrame, num_partitions: int) -> DataFrame:
        """Repartition and sort `rows`, keeping contiguous runs of the same article at any table size.

        An article's consecutive periods mostly fall into the same nodes and bins, so processing them together keeps
        the forest's statistics in the CPU cache. The calendar bounds the rows per article, which limits skew.
        """
        partition_keys = ROW_KEY if self._tasks <= FEW_TASKS else [ARTICLE_KEY]
        return rows.repartition(num_partitions, *partition_keys).sortWithinPartitions(
            *ROW_KEY
        )

    def _tasks_for(self, size: float) -> int:
        """Return the task count for `size` rows.

        Every task shuffles statistics for every node, so up to eight tasks the count scales with sqrt(`size`).
        """
        full_tasks = size / self.tuning.rows_per_task
        return math.ceil(max(2, math.sqrt(8 * full_tasks), full_tasks))

    def _forecasts(self, start: str) -> dict[str, str]:
        log_expr = f"{start} + double('{self.mean}') + prediction"
        units_expr = f"least(greatest(round(expm1({log_expr}), {FORECAST_DECIMALS}), 0d), double('{self.ceiling}'))"
        return {"log_forecast": log_expr, "model_forecast": units_expr}


def _wape(scored: DataFrame) -> float | None:
    return (
        scored.withColumn("actual", F.col("target"))
        .agg(F.round(wape("model_forecast"), SCORE_DECIMALS))
        .first()[0]
    )


def _add_columns_transformer(columns: Mapping[str, str]) -> SQLTransformer:
    select_list = ", ".join(
        f"{expression} AS {name}" for name, expression in columns.items()
    )
    return SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")


def with_model_forecast(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).select(*rows.columns, "model_forecast")


def random_sort_key(seed: int) -> Column:
    """Return a pseudorandom hash of each feature row's key that is stable across runs and retries."""
    return F.xxhash64(*ROW_KEY, F.lit(seed))
