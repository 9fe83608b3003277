"""Silver and gold tables kept as Parquet folders registered in the session catalog.

Each write goes to a fresh folder under the store's root and then repoints the
catalog entry at it, so a table is never overwritten while it is read (the
merged result of an upsert is computed from the current version and written
beside it). Earlier versions stay on storage. A store opened over an existing
root registers each table's newest complete version, so tables outlive the
session and its catalog. A table may also be stored in parts, each with its own
newest version. This is single-writer by design.

The root must be a folder every executor sees (the cluster's shared
checkpoint folder, for instance).
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _shape(schema: T.StructType) -> list:
    return [(f.name, f.dataType) for f in schema]


class TableStore:
    """Named tables in one catalog database whose data lives under ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/_catalog'")
        for name, folders in self._versions().items():
            if not self.exists(name):
                try:
                    schema = spark.read.parquet(folders[-1]).schema
                except AnalysisException:  # an empty version has no files; the next write creates the table
                    continue
                self._create(name, folders[-1], schema)
                column = self._part_column(folders[-1])
                since = next((k for k, f in enumerate(reversed(folders)) if self._part_column(f) != column), len(folders))
                for folder in folders[len(folders) - since:] if column else []:
                    self._place_parts(name, folder, column)

    def _matches(self, pattern: str) -> list:
        """Paths under the root that match a pattern."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        files = path(self.root).getFileSystem(self.spark._jsc.hadoopConfiguration())
        return [status.getPath() for status in files.globStatus(path(pattern)) or []]

    def _versions(self) -> dict[str, list[str]]:
        """Each stored table's folders whose write was committed, oldest first."""
        found: dict[str, list[str]] = {}
        for done in self._matches(f"{self.root}/*/v_*/_SUCCESS"):
            folder = done.getParent()
            name = folder.getParent().getName()
            found.setdefault(name, []).append(f"{self.root}/{name}/{folder.getName()}")
        return {name: sorted(folders) for name, folders in found.items()}

    def _create(self, name: str, folder: str, schema: T.StructType) -> None:
        """Register ``folder`` as a table; its name tells how it is bucketed or divided."""
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        column, buckets = self._bucketing(folder)
        clustered = f"CLUSTERED BY (`{column}`) INTO {buckets} BUCKETS" if column else ""
        if part := self._part_column(folder):
            clustered = f"PARTITIONED BY (`{part}`)"
        self.spark.sql(f"CREATE TABLE {self.qualified(name)} ({columns}) USING parquet {clustered} LOCATION '{folder}'")

    @staticmethod
    def _bucketing(folder: str) -> tuple[str | None, int]:
        _, mark, spec = folder.rpartition("/")[2].partition("-by-")
        column, _, buckets = spec.rpartition("-")
        return (column, int(buckets)) if mark else (None, 0)

    @staticmethod
    def _part_column(folder: str) -> str:
        return folder.rpartition("/")[2].partition("-in-")[2]

    def _place_parts(self, name: str, folder: str, column: str) -> None:
        """Point the parts that ``folder`` holds at it."""
        table = self.qualified(name)
        known = {r["partition"] for r in self.spark.sql(f"SHOW PARTITIONS {table}").collect()}
        parts = [p.getName() for p in self._matches(f"{folder}/{column}=*")]
        added = " ".join(f"PARTITION ({p}) LOCATION '{folder}/{p}'" for p in parts if p not in known)
        if added:
            self.spark.sql(f"ALTER TABLE {table} ADD {added}")
        for p in known.intersection(parts):
            self.spark.sql(f"ALTER TABLE {table} PARTITION ({p}) SET LOCATION '{folder}/{p}'")
        self.spark.sql(f"REFRESH TABLE {table}")

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def location(self, name: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").collect()
        for r in rows:
            if r.col_name == "Location":
                return r.data_type
        raise LookupError(name)

    def _new_folder(self, name: str) -> str:
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{self.root}/{name}/v_{stamp}_{uuid.uuid4().hex[:8]}"

    def _point_to(self, name: str, folder: str, schema: T.StructType, same: bool) -> None:
        table = self.qualified(name)
        if same:
            # one metadata update: readers see the old folder or the new one
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
            self.spark.sql(f"REFRESH TABLE {table}")
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            self._create(name, folder, schema)

    def replace(self, name: str, df: DataFrame, bucket_by: str | None = None,
                buckets: int | None = None) -> DataFrame:
        """Replace rows and schema of ``name`` with ``df``; returns the table.

        With ``bucket_by`` the table is stored hash-bucketed on that column
        (``buckets`` defaults to the table's present number, or the session's
        shuffle partitions), so later joins and windows on it read it already
        partitioned.
        """
        folder = self._new_folder(name)
        there = self.exists(name)
        before = self._bucketing(self.location(name)) if there else (None, 0)
        same = there and _shape(self.read(name).schema) == _shape(df.schema)
        if bucket_by is None:
            df.write.mode("errorifexists").parquet(folder)
            self._point_to(name, folder, df.schema, same and before[0] is None)
            return self.read(name)
        n = buckets or (before[1] if before[0] == bucket_by else 0) \
            or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        folder = f"{folder}-by-{bucket_by}-{n}"
        staging = f"{name}_{uuid.uuid4().hex[:8]}"
        (df.write.mode("errorifexists").bucketBy(n, bucket_by).option("path", folder)
           .saveAsTable(self.qualified(staging)))
        self._point_to(name, folder, df.schema, same and before == (bucket_by, n))
        self.spark.sql(f"DROP TABLE {self.qualified(staging)}")  # its files belong to the table now
        return self.read(name)

    def replace_parts(self, name: str, df: DataFrame, column: str) -> DataFrame:
        """Replace the parts of a table that ``df`` has rows of; the files of all others stay as they are.

        The integer ``column`` tells each row's part. Where the table isn't stored in
        such parts yet, ``df`` becomes the whole table. A large part is written by
        several tasks.
        """
        folder = f"{self._new_folder(name)}-in-{column}"
        df.hint("rebalance", F.col(column)).write.mode("errorifexists").partitionBy(column).parquet(folder)
        if not self.exists(name) or column not in self.part_columns(name):
            self._point_to(name, folder, df.schema, same=False)
        self._place_parts(name, folder, column)
        return self.read(name)

    def part_columns(self, name: str) -> list[str]:
        """The columns that tell a table's parts; none if it is stored whole."""
        return [c.name for c in self.spark.catalog.listColumns(f"{self.database}.{name}") if c.isPartition]

    def overwrite(self, name: str, df: DataFrame) -> DataFrame:
        """Replace all rows, keeping the existing schema (a mismatch is an error)."""
        if self.exists(name) and _shape(self.read(name).schema) != _shape(df.schema):
            raise ValueError(f"schema of {name} differs from the new rows")
        return self.replace(name, df)

    def create_if_absent(self, name: str, df: DataFrame, bucket_by: str | None = None) -> bool:
        """Create ``name`` from ``df`` when it does not exist; True if it was created."""
        if self.exists(name):
            return False
        self.replace(name, df, bucket_by=bucket_by)
        return True

    def add_part(self, name: str, df: DataFrame, part: str) -> DataFrame:
        """Add rows to a folder that grows; rows added under the same ``part`` before are replaced.

        Repeating a load under its own name therefore changes nothing.
        """
        (df.withColumn("_batch", F.lit(part)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy("_batch").parquet(f"{self.root}/{name}"))
        return self.parts(name, df.schema)

    def parts(self, name: str, schema: T.StructType) -> DataFrame:
        """All rows added so far; none before the first ``add_part``."""
        folder = f"{self.root}/{name}"
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        if not path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path):
            return self.empty(schema)
        return self.spark.read.schema(schema).parquet(folder)

    def empty(self, schema: T.StructType) -> DataFrame:
        return self.spark.createDataFrame([], schema)
