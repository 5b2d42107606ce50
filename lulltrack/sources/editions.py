"""Daily snapshots of the session table, as plain Parquet readable by table name or by path.

Each snapshot is a catalog table bucketed and sorted by ``id``. The next day's updates are shuffled
into the same buckets, and each task merges one bucket into one new file, so existing rows are
never shuffled, regardless of the size of the table or the updates.
"""

from __future__ import annotations

import json
import re
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lulltrack.operators.update_log import UPDATE_VALUE_COLUMNS, get_latest_updates
from lulltrack.sources.files import HadoopFileSystem

SNAPSHOT_SCHEMA = (
    "id STRING, batch_id BIGINT, duration_ms BIGINT, num_events BIGINT, expired BOOLEAN"
)

# Target maximum bucket size, since each bucket is processed by a single task.
BUCKET_BYTES = 256 * 2**20

_PARTITION_PREFIX = "edition_date="


class SnapshotStore:
    """Daily snapshots stored under ``path``. Supports one writer at a time.

    For example, the snapshot for 3 March 2025 is the table ``<name>_20250303``, stored in
    ``<path>/editions/edition_date=2025-03-03``. The view ``name`` points to the latest snapshot.
    A snapshot is written to a staging directory, renamed into place and then registered in the
    catalog, after which it is immutable. Publishing is therefore atomic for readers that use the
    table name, and also for those that use the path if the file system has atomic directory renames.

    ``buckets`` defaults to the session's shuffle partition count and applies only to a new path.
    Allow one bucket per ``BUCKET_BYTES`` of the table's expected size.
    """

    def __init__(
        self, spark: SparkSession, name: str, path: str, buckets: int | None = None
    ) -> None:
        if not re.fullmatch(r"(\w+\.)?\w+", name, re.ASCII):
            raise ValueError(f"a name is letters, digits and underscores, not {name!r}")
        self._spark = spark
        self.name = name
        self.path = path.rstrip("/")
        self._files = HadoopFileSystem(spark, path)
        layout_path = f"{self.path}/layout.json"
        if not self._files.exists(layout_path):
            num_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            self._files.publish_text(layout_path, json.dumps({"buckets": num_buckets}))
        self.buckets = json.loads(self._files.read_text(layout_path))["buckets"]
        self.path = self._files.qualified(self.path)

    def days(self) -> list[date]:
        """Return the published snapshot dates in ascending order."""
        names = self._files.names(f"{self.path}/editions")
        return [
            date.fromisoformat(n.removeprefix(_PARTITION_PREFIX))
            for n in names
            if n.startswith(_PARTITION_PREFIX)
        ]

    def table_name(self, day: date | None) -> str:
        """Return a snapshot's catalog table name, or the initial table's if ``day`` is None."""
        return f"{self.name}_{day.isoformat().replace('-', '') if day else 'initial'}"

    def folder(self, day: date | None) -> str:
        return (
            f"{self.path}/editions/{_PARTITION_PREFIX}{day}"
            if day
            else f"{self.path}/initial"
        )

    def begin_with(self, sessions_df: DataFrame) -> None:
        """Write the initial session table that the first snapshot builds on. No-op if it exists."""
        if self._files.exists(self.folder(None)):
            return
        initial_df = sessions_df.withColumn("batch_id", F.lit(None)).to(
            StructType.fromDDL(SNAPSHOT_SCHEMA)
        )
        self._write(initial_df.repartition(self.buckets, "id"), None)

    def merged(self, updates_df: DataFrame) -> DataFrame:
        """Return the latest snapshot merged with each id's latest update, using a bucketed join.

        Updates are ordered by ``batch_id``. Those older than the existing row, or with a null id,
        are ignored.
        """
        self.begin_with(self._spark.createDataFrame([], SNAPSHOT_SCHEMA))
        value_columns = ["batch_id", *UPDATE_VALUE_COLUMNS]
        snapshot_df = self._registered(max(self.days(), default=None))
        latest_df = get_latest_updates(
            updates_df.select("id", *value_columns)
        ).repartition(self.buckets, "id")
        joined_df = snapshot_df.select(
            "id", F.struct(*value_columns).alias("old")
        ).join(
            latest_df.select("id", F.struct(*value_columns).alias("new")),
            "id",
            "full_outer",
        )
        keep_existing = F.col("new").isNull() | (
            F.col("new.batch_id") < F.col("old.batch_id")
        )
        merged_row = F.when(keep_existing, F.col("old")).otherwise(F.col("new"))
        return joined_df.select("id", merged_row.alias("row")).select("id", "row.*")

    def publish(self, day: date, updates_df: DataFrame) -> None:
        """Merge a day's updates into the latest snapshot and publish the result under that date.

        Idempotent: republishing a date leaves its data unchanged, but completes the catalog
        registration if a previous run was interrupted before that step.
        """
        published_days = self.days()
        if day not in published_days:
            if published_days and day < published_days[-1]:
                raise ValueError(
                    f"{day} is before the newest edition, that of {published_days[-1]}"
                )
            self._write(self.merged(updates_df), day)
        self.register(day)

    def register(self, *days: date) -> None:
        """Register the given snapshots (default: all) and the latest one in the session catalog."""
        published_days = self.days()
        for day in {*(days or published_days), *published_days[-1:]}:
            self._registered(day)
        if published_days:
            latest_table = self.table_name(published_days[-1])
            self._spark.sql(
                f"CREATE OR REPLACE VIEW {self.name} AS SELECT * FROM {latest_table}"
            )

    def read_all(self) -> DataFrame:
        """Read all snapshots, including the ``edition_date`` partition column."""
        schema = StructType.fromDDL(f"edition_date DATE, {SNAPSHOT_SCHEMA}")
        if not self.days():
            return self._spark.createDataFrame([], schema)
        return (
            self._spark.read.schema(schema)
            .parquet(f"{self.path}/editions")
            .select(schema.names)
        )

    def _write(self, df: DataFrame, day: date | None) -> None:
        # Bucketed writes require a catalog table. Dropping an external table keeps its files.
        write_id = uuid.uuid4().hex
        staging_table = f"{self.name}_draft_{write_id}"
        staging_path = f"{self.path}/drafts/{write_id}"
        writer = df.write.bucketBy(self.buckets, "id").sortBy("id")
        writer.saveAsTable(staging_table, format="parquet", path=staging_path)
        self._spark.sql(f"DROP TABLE {staging_table}")
        self._files.make_folder(f"{self.path}/editions")
        self._files.move(staging_path, self.folder(day))

    def _registered(self, day: date | None) -> DataFrame:
        name = self.table_name(day)
        location = self.folder(day)
        if not self._spark.catalog.tableExists(name):
            quoted_location = (
                "'" + location.replace("\\", "\\\\").replace("'", "\\'") + "'"
            )
            self._spark.sql(
                f"CREATE TABLE {name} ({SNAPSHOT_SCHEMA}) USING parquet CLUSTERED BY (id) "
                f"SORTED BY (id) INTO {self.buckets} BUCKETS LOCATION {quoted_location} COMMENT {quoted_location}"
            )
        elif self._spark.catalog.getTable(name).description != location:
            raise ValueError(f"the catalog already has another table named {name}")
        return self._spark.table(name)
