"""Base plan with the staged source tables and shared dataset caching and persistence."""

from collections.abc import Callable, Iterable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tallybin.operators.warehouse.staging import stage
from tallybin.session import map_concurrently
from tallybin.settings import DEFAULTS, Settings
from tallybin.sources.bucketed import repartition_to_match_buckets
from tallybin.sources.storage import materialize, write_table
from tallybin.sources.tables import read_table


class dataset:
    """Thread-safe equivalent of `functools.cached_property`: concurrent callers share one evaluation."""

    def __init__(self, build: Callable):
        self.build = build
        self.__doc__ = build.__doc__

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name

    def __get__(self, plan, owner=None):
        if plan is None:
            return self
        with plan.locks.setdefault(self.name, Lock()):
            if self.name not in vars(plan):
                setattr(plan, self.name, self.build(plan))
        return vars(plan)[self.name]


class Plan:
    """A single pipeline run over the tables in `data_dir`. Nothing is read until a dataset is accessed.

    Any dataset can be overridden by keyword argument, for example with a table written by an earlier job or
    forecasts from another model. All downstream datasets then use the override.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: Settings = DEFAULTS,
        **overrides,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings
        self.calendar = settings.calendar
        self.locks: dict[str, Lock] = {}
        self.use(**overrides)

    def use(self, **overrides) -> None:
        """Override the named datasets. Downstream datasets that are already built are not affected."""
        for name, value in overrides.items():
            if not isinstance(getattr(type(self), name, None), dataset):
                raise TypeError(f"{type(self).__name__} has no dataset {name}")
            setattr(self, name, value)

    def source(self, table: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, table)

    def staged(self, table: str) -> DataFrame:
        return stage(table, self.source(table))

    items = dataset(lambda self: self.staged("item_master"))
    suppliers = dataset(lambda self: self.staged("supplier_master"))
    bills = dataset(lambda self: self.staged("bill_of_materials"))
    ledger = dataset(lambda self: self.staged("inventory_transactions"))
    purchases = dataset(lambda self: self.staged("purchase_orders"))
    jobs = dataset(lambda self: self.staged("production_orders"))
    service_orders = dataset(lambda self: self.staged("service_orders"))
    counts = dataset(lambda self: self.staged("cycle_counts"))
    buyer_notes = dataset(lambda self: self.staged("buyer_spreadsheet"))
    review_log = dataset(lambda self: self.staged("review_log"))
    true_demand = dataset(lambda self: self.staged("true_demand"))
    positions = dataset(lambda self: self.staged("daily_positions"))

    @dataset
    def correction_entries(self) -> DataFrame:
        """Posting corrections, partitioned to match a staged ledger's buckets so joins avoid shuffling the ledger."""
        return repartition_to_match_buckets(
            self.staged("posting_corrections"),
            f"{self.data_dir}/inventory_transactions",
        )

    def gather(self, *names: str) -> list:
        """Build the named datasets concurrently and return them in order."""
        return map_concurrently(self.spark, lambda name: getattr(self, name), names)

    def keep(self, *names: str) -> None:
        """Eagerly materialize the named datasets. Use this when a job reads them more than once."""
        self.store(names, lambda _, df: materialize(df))

    def publish(self, output_dir: str, *names: str) -> None:
        """Write each named dataset to a table of the same name in `output_dir`."""
        self.store(names, lambda name, df: write_table(df, output_dir, name))

    def store(
        self, names: Iterable[str], write: Callable[[str, DataFrame], DataFrame]
    ) -> None:
        """Write the named datasets concurrently, replacing each with the persisted DataFrame that `write` returns."""
        map_concurrently(
            self.spark,
            lambda name: setattr(self, name, write(name, getattr(self, name))),
            names,
        )
