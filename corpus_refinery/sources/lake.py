"""The lake: bronze, silver, dead-letter, gold and audit tables under one root folder.

Tables that are replaced as a whole (silver, gold) are written to a fresh version folder and
become current only after the write succeeded, so a reader never sees a half-written table and
no job overwrites a path it reads. Each switch leaves a marker file in the lake root, so later
runs and other processes find the current version. Partitioned tables (bronze by shard, dead-letter by run) are
replaced partition by partition with Spark's dynamic partition overwrite.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
import time
import uuid
from dataclasses import dataclass, field
from urllib.parse import quote, unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpus_refinery.schema import AUDIT_SCHEMA, BRONZE_COLUMNS, BRONZE_SCHEMA, DEAD_LETTER_SCHEMA

log = logging.getLogger(__name__)

# Tables stored in one folder for each value of a column.
PARTITIONED = {"bronze": "shard", "dead_letter": "run_id"}
# What the gate found on each row; stored with silver's files, and no part of the table.
GATE_RECORD = ("verdict", "failed_rules")
# When the job that refined a row from bronze began; kept by every rewrite, and no part of the table either.
REFINED_AT = "refined_at"
ATTEMPT_SCHEMA = "job string, begun_at timestamp, target string"


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the Parquet files under ``path`` (partition folders included); fails if unreadable."""
    reader = spark.read.option("pathGlobFilter", "*.parquet")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet files whose schemas differ by missing or extra columns as one table.

    Schemas are merged across files, so a column absent from a file reads as NULL there.
    """
    return spark.read.option("mergeSchema", "true").option("pathGlobFilter", "*.parquet").parquet(path)


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop file system serving ``path``, and the path as that file system's object."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with scheme and authority, as Spark reports the files under it."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.makeQualified(jvm_path).toString().rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder rather than a file."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isDirectory()


def source_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One of the lake's input tables, stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def in_bronze_order(df: DataFrame) -> DataFrame:
    """Bronze columns in declared order, any extra columns after them."""
    extra = [c for c in df.columns if c not in BRONZE_COLUMNS]
    return df.select(*[c for c in BRONZE_COLUMNS if c in df.columns], *extra)


@dataclass
class Lake:
    """A lake rooted at one shared folder; ``current`` caches whole-replaced tables' versions."""

    spark: SparkSession
    root: str
    current: dict[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.root = self.root.rstrip("/")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def new_version(self, table: str) -> str:
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        # Beside a partitioned table's own folder, so that an unfinished version is never read with it.
        return self.path(f"{table}_versions", f"v-{stamp}-{uuid.uuid4().hex[:8]}")

    @property
    def versions_path(self) -> str:
        return self.path("_versions")

    def commit(self, table: str, location: str) -> str:
        """Make ``location`` the table's current version; call only after its write succeeded.

        The switch is one new, empty marker file per commit under ``_versions/<table>``, named by
        the commit time and the encoded location (relative to the lake root when inside it).
        Creating a file is atomic on HDFS and object stores, so a reader in any process sees
        either the old or the new location.
        """
        inside = location.startswith(self.root + "/")
        stored = location[len(self.root) + 1 :] if inside else location
        name = f"{time.time_ns():020d}~{uuid.uuid4().hex[:8]}~{quote(stored, safe='')}"
        fs, marker = hadoop_path(self.spark, f"{self.versions_path}/{table}/{name}")
        fs.create(marker, False).close()
        self.current[table] = location
        return location

    def location(self, table: str) -> str:
        """The table's current version: from this run, else the newest committed one."""
        if table not in self.current:
            fs, folder = hadoop_path(self.spark, f"{self.versions_path}/{table}")
            if fs.exists(folder):
                names = [status.getPath().getName() for status in fs.listStatus(folder)]
                if names:
                    self.current[table] = self._absolute(max(names))
        if table in self.current:
            return self.current[table]
        raise KeyError(f"table {table!r} has no committed version in this lake")

    def has(self, table: str) -> bool:
        try:
            self.location(table)
            return True
        except KeyError:
            return False

    def read(self, table: str, schema: T.StructType | None = None, stamped: bool = False) -> DataFrame:
        """The current version of a whole-replaced table; KeyError if it was never committed.

        Files in subfolders, which hold appended batches, belong to the table like those beside them.
        ``stamped`` adds ``refined_at``, NULL for rows stored without it.
        """
        reader = self.spark.read.option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true")
        df = (reader.schema(schema) if schema is not None else reader).parquet(self.location(table))
        if not stamped:
            return df.drop(*GATE_RECORD, REFINED_AT)
        fields = [f for f in df.schema.fields if f.name not in (*GATE_RECORD, REFINED_AT)]
        return reader.schema(T.StructType([*fields, T.StructField(REFINED_AT, T.TimestampType())])).parquet(self.location(table))

    def delete(self, table: str, gone: Column) -> int:
        """Rewrite silver, the dead-letter table or bronze without the rows for which ``gone`` is true.

        Returns how many there were; without any, nothing is written. Readers keep the old version
        until the new one is complete. Old versions stay on disk for the lake's own retention.
        """
        gone = F.coalesce(gone, F.lit(False))
        if table == "silver":
            rows = self.read("silver", stamped=True)
        elif table == "dead_letter":
            rows = self.dead_letters()
        else:
            rows = self.bronze(all_columns=True)
        removed = rows.filter(gone).count()
        if removed:
            target = self.new_version(table)
            writer = rows.filter(~gone).write.mode("errorifexists")
            (writer if table == "silver" else writer.partitionBy(PARTITIONED[table])).parquet(target)
            self.commit(table, target)
        return removed

    # Jobs that can be retried ------------------------------------------------------------------

    def attempts(self, job: str) -> list[tuple[dt.datetime, str]]:
        """Start and target of every attempt at ``job``, earliest first."""
        path = self.path("_state", "attempts")
        if not path_exists(self.spark, path):
            return []
        stored = self.spark.read.schema(ATTEMPT_SCHEMA).parquet(path).filter(F.col("job") == job)
        return [(r["begun_at"], r["target"]) for r in stored.orderBy("begun_at").collect()]

    def begin(self, job: str, target: str = "") -> dt.datetime:
        """Record an attempt at ``job`` before it writes anything, so that a retry can tell its rows."""
        now = dt.datetime.now(dt.timezone.utc)
        row = self.spark.range(1, numPartitions=1).select(F.lit(job).alias("job"), F.lit(now).alias("begun_at"), F.lit(target).alias("target"))
        row.write.mode("append").parquet(self.path("_state", "attempts"))
        return now

    def committed(self, table: str) -> set[str]:
        """Every location that was ever made the table's current version."""
        fs, folder = hadoop_path(self.spark, f"{self.versions_path}/{table}")
        names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
        return {self._absolute(name) for name in names}

    def _absolute(self, marker: str) -> str:
        stored = unquote(marker.split("~", 2)[2])
        return stored if stored.startswith("/") or ":" in stored else self.path(stored)

    # Bronze -----------------------------------------------------------------------------------

    @property
    def bronze_path(self) -> str:
        """Bronze's folder: its compacted version once one was committed, else ``<root>/bronze``."""
        return self.location("bronze") if self.has("bronze") else self.path("bronze")

    def land(self, rows: DataFrame) -> T.StructType:
        """Land rows in bronze partitioned by shard; a shard landed again replaces its old rows.

        Only the shards present in ``rows`` are touched. Returns the schema that was read. The
        write keeps the source layout: a task reading one shard's file writes that shard's
        folder, so landing needs no shuffle and writes about one file per input split.
        """
        if "shard" not in rows.columns:
            rows = rows.withColumn("shard", F.col("_metadata.file_name"))
        rows = in_bronze_order(rows)
        log.info("landing rows with schema %s", rows.schema.simpleString())
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("shard")
            .parquet(self.bronze_path)
        )
        return rows.schema

    def bronze(self, all_columns: bool = False) -> DataFrame:
        """Bronze read back with the declared types, columns in declared order.

        ``all_columns`` keeps the columns that landed beyond the declared ones.
        """
        schema = BRONZE_SCHEMA
        if all_columns:
            try:
                stored = read_merged(self.spark, self.bronze_path).schema.fields
            except AnalysisException as exc:
                if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                    raise
                stored = []  # no row has landed
            schema = T.StructType([*schema.fields, *[f for f in stored if f.name not in BRONZE_COLUMNS]])
        return in_bronze_order(read_table(self.spark, self.bronze_path, schema))

    # Silver and gold --------------------------------------------------------------------------

    def replace(self, table: str, df: DataFrame) -> str:
        """Write ``df`` as a new version of ``table`` and make it current."""
        target = self.new_version(table)
        df.write.mode("errorifexists").parquet(target)
        return self.commit(table, target)

    def append(self, table: str, df: DataFrame, batch: str | None = None) -> str:
        """Add a batch to the table's current version, in a subfolder named by ``batch``.

        Appending a batch of the same name again replaces its rows, also when it has none now. A
        table without a version gets a first one, committed only after its write succeeded.
        """
        target = self.location(table) if self.has(table) else self.new_version(table)
        df.write.mode("overwrite").parquet(f"{target}/{batch or f'batch-{uuid.uuid4().hex[:12]}'}")
        return target if self.has(table) else self.commit(table, target)

    # Dead letters -----------------------------------------------------------------------------

    @property
    def dead_letter_path(self) -> str:
        return self.location("dead_letter") if self.has("dead_letter") else self.path("dead_letter")

    def dead_letters(self) -> DataFrame:
        """The current dead-letter table with its declared schema (empty if nothing was rejected)."""
        if not path_exists(self.spark, self.dead_letter_path):
            return self.spark.createDataFrame([], DEAD_LETTER_SCHEMA)
        return read_table(self.spark, self.dead_letter_path, DEAD_LETTER_SCHEMA)

    def write_dead_letters(self, df: DataFrame, mode: str = "overwrite", run_id: str | None = None) -> str:
        """Store rejected rows partitioned by run.

        With ``run_id`` only that run's partition is replaced, so a retried run leaves no
        duplicates; without it, ``mode`` is 'overwrite' (replace the table) or 'append'.
        """
        run = run_id or f"run-{uuid.uuid4().hex[:12]}"
        # The run's folder is written directly, so a retry without rejects clears it too.
        folder = "run_id=" + re.sub(r'[\x00-\x1f"#%\'*/:=?\\{}\[\]^\x7f]', lambda m: f"%{ord(m[0]):02X}", run)
        if run_id is None and mode == "overwrite":
            target = self.new_version("dead_letter")
            df.write.parquet(f"{target}/{folder}")
            return self.commit("dead_letter", target)
        df.write.mode("overwrite").parquet(f"{self.dead_letter_path}/{folder}")
        return self.dead_letter_path

    # Audit ------------------------------------------------------------------------------------

    @property
    def audit_path(self) -> str:
        return self.path("audit_log")

    def append_audit(
        self,
        job_name: str,
        env_mode: str,
        accepted: int | None,
        rejected: int | None,
        executed_at: dt.datetime,
        status: str = "SUCCESS",
    ) -> bool:
        """Append one run record; a failed write only logs a warning and returns False.

        Runs that failed before counting have NULL counts.
        """
        try:
            values = (job_name, executed_at.astimezone(dt.timezone.utc).isoformat(), env_mode, accepted, rejected, status)
            row = self.spark.range(1, numPartitions=1).select(
                *[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(values, AUDIT_SCHEMA.fields, strict=True)]
            )
            row.write.mode("append").parquet(self.audit_path)
            return True
        except Exception as exc:  # the audit trail must never fail the run it records
            log.warning("audit row for %s was not written: %s", job_name, exc)
            return False

    # Warehouse ------------------------------------------------------------------------------

    def publish(self, df: DataFrame, table_name: str) -> DataFrame:
        """Truncate and load the named table with ``df``; return one row, rows_loaded.

        The rows are written by the executors straight into the table's folder; nothing is
        collected to the driver.
        """
        df.write.mode("overwrite").option("path", self.path("warehouse", table_name)).saveAsTable(table_name)
        self.spark.catalog.refreshTable(table_name)
        return self.spark.table(table_name).agg(F.count(F.lit(1)).alias("rows_loaded"))
