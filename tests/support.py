"""Shared test helpers."""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterable
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lulltrack.plans.catalog import JOBS
from lulltrack.sources.datasets import SCHEMAS, table_path
from lulltrack.sources.stored_table import StoredTable

EVENT_SCHEMA = "id STRING, event_ms BIGINT"
DELIVERED_EVENT_SCHEMA = f"{EVENT_SCHEMA}, arrived_ms BIGINT"
SESSION_ROW_SCHEMA = "id STRING, duration_ms BIGINT, num_events BIGINT, expired BOOLEAN"


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema. Pass timestamps as epoch microseconds."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def to_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset of tuples, rounding floats to ten significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*[column.to_pylist() for column in rows.columns])
    return Counter(tuple(map(_round_if_float, row)) for row in rows)


def _round_if_float(value):
    if isinstance(value, list):
        return tuple(map(_round_if_float, value))
    return float(f"{value:.10g}") if isinstance(value, float) else value


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            conn.read_parquet(table_path(data_dir, table_name)).create_view(table_name)
        return conn.sql(sql).to_arrow_table()


def get_reference_sql(job_name: str) -> str | None:
    """Return a job's reference SQL from its companion ``_sql`` module, or None if it has none."""
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module_name), job_name.upper(), None)
        if find_spec(module_name)
        else None
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame, by: str) -> list[int]:
    """Execute ``df`` and return the row count of each shuffle whose first partition key is ``by``."""
    df.collect()
    counts = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName().endswith("QueryStage"):
            node = node.plan()
        if node.simpleString(9).startswith(f"Exchange hashpartitioning({by}#"):
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return counts


def wait_for(condition: Callable[[], object], timeout_s: float = 120) -> None:
    deadline = time.monotonic() + timeout_s
    while not condition():
        assert time.monotonic() < deadline, "timed out"
        time.sleep(0.1)


def sessionize_by_gap(timestamps: Iterable[int], gap_ms: int) -> list[list[int]]:
    """Split one key's timestamps into sessions wherever the inactivity gap exceeds ``gap_ms``."""
    sessions: list[list[int]] = []
    for time_ms in sorted(timestamps):
        if not sessions or time_ms - sessions[-1][-1] > gap_ms:
            sessions.append([])
        sessions[-1].append(time_ms)
    return sessions


def group_times_by_key(events: Iterable[tuple]) -> dict[str, list[int]]:
    times_by_key: dict[str, list[int]] = {}
    for key, time_ms, *_ in events:
        times_by_key.setdefault(key, []).append(time_ms)
    return times_by_key


class FileStreamSource:
    """Directory-backed streaming source for tests that reads one file per micro-batch."""

    def __init__(self, spark: SparkSession, folder: Path, schema: str) -> None:
        self._folder = folder
        self._schema = schema
        self._count = 0
        folder.mkdir(parents=True)
        reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
        self.stream = reader.parquet(str(folder))

    def deliver(self, *batches: Iterable[tuple]) -> DataFrame:
        for rows in batches:
            temp_path = self._folder / ".draft"
            pq.write_table(make_arrow_table(rows, self._schema), temp_path)
            temp_path.rename(self._folder / f"{self._count}.parquet")
            self._count += 1
            # The file source orders files by modification time, so keep the timestamps distinct.
            time.sleep(0.02)
        return self.stream


def evict_cache_before_writes(spark: SparkSession, monkeypatch) -> None:
    """Simulate executor loss by evicting all cached blocks before every table write."""
    original_write = StoredTable._write

    def evict_and_write(*args):
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        return original_write(*args)

    monkeypatch.setattr(StoredTable, "_write", evict_and_write)


def crash(*_, **__) -> None:
    """Raise an error. Patch this over a step to simulate a job crashing just before that step."""
    raise InterruptedError("stopped by the test")


def delete_last_commit(checkpoint_dir: str) -> None:
    """Delete the checkpoint's latest commit file to simulate a crash just before that commit."""
    commits_dir = Path(checkpoint_dir) / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
