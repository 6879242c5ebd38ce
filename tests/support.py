"""Test helpers for building small tables, running jobs and their reference SQL, and comparing results."""

import inspect
import math
import uuid
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallybin.cli import discover_jobs
from tallybin.jobs import statements
from tallybin.operators.warehouse.staging import stage
from tallybin.settings import DEFAULTS
from tallybin.sources import storage
from tallybin.sources.schemas import SCHEMAS

JOBS = discover_jobs()

# Use few trials and small models so that the model jobs finish quickly.
SMALL_MODEL_TUNING = {
    "trials": 2,
    "monthly_trials": 2,
    "background_rows": 16,
    "standing": {"kind": "forest", "params": {"numTrees": 10, "maxDepth": 5}},
    "forest": {**DEFAULTS.tuning.forest, "numTrees": (16, 24), "maxDepth": (6, 8)},
    "boosted": {
        **DEFAULTS.tuning.boosted,
        "maxIter": (20, 30),
        "stepSize": (0.15, 0.3),
    },
}
FAST_SETTINGS = DEFAULTS.updated({"tuning": SMALL_MODEL_TUNING})


def parse_date(text: str) -> date:
    return date.fromisoformat(text)


def make_large_data_session(spark: SparkSession) -> SparkSession:
    """Create a session that exercises large-data code paths: no broadcast joins, and several partitions per group."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from a DDL schema and tuple or dict rows. Omitted fields are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def staged(spark: SparkSession, table: str, rows) -> DataFrame:
    return stage(table, make_df(spark, SCHEMAS[table], rows))


def review_log(spark: SparkSession, *entries: dict) -> DataFrame:
    """Build a staged review log, assigning review IDs in argument order."""
    return staged(
        spark,
        "review_log",
        [{"review_id": review_id, **entry} for review_id, entry in enumerate(entries)],
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and allowing for floating-point error."""
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda f: f.type == pa.float64())
    ]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        mismatched_columns = [
            name
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ: {actual_row} != {expected_row}"


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-8)
    return actual == expected


class DuckDbTables:
    """Exposes the source tables in DuckDB and materializes each SQL statement's result on first use."""

    def __init__(self, data_dir: str):
        self.connection = duckdb.connect()
        self.built = set()
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in SCHEMAS:
                self.connection.read_parquet(str(path)).create_view(path.stem)

    def __getitem__(self, name: str) -> pa.Table:
        return self.query(f"FROM {name}", name)

    def provide(self, name: str, table: pa.Table) -> None:
        """Register `table` in place of the result of statement `name` for downstream statements."""
        self.connection.from_arrow(table).create(name)
        self.built.add(name)

    def query(self, sql: str, *dependencies: str) -> pa.Table:
        for name in dependencies:
            for table_name, statement in statements.resolve_dependencies(name).items():
                if table_name not in self.built:
                    self.connection.execute(f"CREATE TABLE {table_name} AS {statement}")
                    self.built.add(table_name)
        return self.connection.sql(sql).to_arrow_table()


@contextmanager
def leaving_no_scratch(spark: SparkSession):
    """Assert that the enclosed block cleans up every scratch table it creates."""
    with storage.scratch_scope(spark):
        yield
        leaked_tables = storage.list_names(
            spark, storage.scratch_folder(spark).rpartition("/")[0]
        )
        assert not leaked_tables, f"{len(leaked_tables)} scratch tables were left"


@contextmanager
def finished_stages(spark: SparkSession):
    """Yield a list that is populated on exit with metrics for every Spark stage run in the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stages += map(
        jvm_sc.statusStore().lastStageAttempt,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )


def count_shuffled_rows(stages) -> int:
    return sum(stage_metrics.shuffleWriteRecords() for stage_metrics in stages)


class CachedJobRunner:
    """Runs each job once in a small thread pool, caching its result and output directory for reuse across tests."""

    def __init__(self, spark: SparkSession, data_dir: str, folder: Path):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder
        self._pool = ThreadPoolExecutor(3)
        self._results: dict[str, Future] = {}

    def __enter__(self):
        return self

    def __exit__(self, *exc_info):
        self._pool.shutdown(cancel_futures=True)

    def __getitem__(self, name: str) -> pa.Table:
        self.start([name])
        return self._results[name].result()

    def start(self, names) -> None:
        for name in names:
            if name not in self._results:
                self._results[name] = self._pool.submit(self.run, name)

    def run(self, name: str) -> pa.Table:
        writes_output = "out_dir" in inspect.signature(JOBS[name]).parameters
        options = {"out_dir": str(self.folder / name)} if writes_output else {}
        # Warehouse views outlive their job and still depend on its scratch tables.
        with (
            leaving_no_scratch(self.spark)
            if writes_output and name != "warehouse_build"
            else nullcontext()
        ):
            return JOBS[name](
                self.spark, self.data_dir, FAST_SETTINGS, **options
            ).toArrow()

    def output(self, name: str) -> Path:
        self.start([name])
        self._results[name].result()
        return self.folder / name

    def stored(self, name: str, table: str) -> DataFrame:
        return self.spark.read.parquet(str(self.output(name) / table))
