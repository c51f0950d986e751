"""Shared pieces of the streaming jobs: the shared work folder and per-batch change logs.

A change log is a Parquet table with one folder per micro-batch
(``batch_id=N``). Each batch overwrites only its own folder, so a batch that is
replayed after a failure rewrites the same rows, and the current value of a key
is its row from the highest batch. Spark's state store (checkpointed with the
query) holds the running aggregates; the log is what readers see.

Compaction folds a log into a snapshot: the current row of each key up to some
batch. Readers take the snapshot and the batches after it, so that reading costs
the same however long a stream has run. A snapshot counts from the moment it is
entered in a small table, as one file; a compaction that fails leaves no entry.
"""

from __future__ import annotations

import os
import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output: the session's ``spark.checkpoint.dir``.

    When it is unset on a local session (tests, a laptop) a private folder is
    created and recorded in the session; on a cluster it must be configured.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="fieldlens-work-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir() or path


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job under the shared work folder."""
    return posixpath.join(work_dir(spark).rstrip("/"), f"{name}-{uuid.uuid4().hex[:12]}")


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep large keyed state off the JVM heap unless the session chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def write_by(df: DataFrame, path: str, *partitions: str) -> None:
    """Write ``df`` as a new table in folders by ``partitions``, columns of few values such as the month.

    Each task keeps a file open for every value (up to 16), so it needn't sort its rows first.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    if partitions and df.sparkSession.conf.get(key, "0") == "0":
        df.sparkSession.conf.set(key, "16")
    df.write.mode("errorifexists").partitionBy(*partitions).parquet(path)


# Batches after which a stream folds its logs into snapshots.
COMPACT_EVERY = 50
_SNAPSHOT = "upto bigint, folder string"


class ChangeLog:
    """Rows written per micro-batch; the latest row per key is the current value."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._snapshots = f"{path.rstrip('/')}-snapshots"
        # An empty seed folder makes the table readable before the first batch.
        spark.createDataFrame([], schema).write.mode("ignore").parquet(posixpath.join(path, "batch_id=-1"))

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch's rows, replacing only that batch's own folder (written by this job)."""
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(posixpath.join(self.path, f"batch_id={batch_id}"))

    def batch(self, batch_id: int) -> DataFrame:
        """The rows written by one batch, read back from storage."""
        return self.spark.read.schema(self.schema).parquet(posixpath.join(self.path, f"batch_id={batch_id}"))

    def read(self, upto: int | None = None) -> DataFrame:
        df = self.spark.read.option("basePath", self.path).parquet(self.path)
        df = df.withColumn("batch_id", F.col("batch_id").cast("long"))
        return df if upto is None else df.filter(F.col("batch_id") <= upto)

    def _snapshot(self, upto: int | None) -> Row | None:
        """The entry (``upto``, ``folder``) of the last snapshot, of those up to a batch if one is given."""
        entries = posixpath.join(self._snapshots, "entries")
        # An empty table makes the entries readable before there are any.
        self.spark.createDataFrame([], _SNAPSHOT).write.mode("ignore").parquet(entries)
        known = self.spark.read.schema(_SNAPSHOT).parquet(entries)
        return known.where(F.lit(True) if upto is None else F.col("upto") <= upto).orderBy(F.desc("upto"), "folder").first()

    def latest(self, keys: list[str], upto: int | None = None, history: bool = False) -> DataFrame:
        """The row of the highest batch for each key (a partial aggregate per key).

        With ``history``, ``versions`` and ``last_batch`` tell how many batches had the key and which was the last.
        """
        values = [c for c in self.schema.fieldNames() if c not in keys]
        rows, snapshot = self.read(upto).withColumn("versions", F.lit(1).cast("bigint")), self._snapshot(upto)
        if snapshot:
            # The filter is on the folders' batch number: earlier batches are not read.
            folded = self.spark.read.parquet(posixpath.join(self._snapshots, snapshot.folder))
            rows = rows.where(F.col("batch_id") > snapshot.upto).unionByName(folded.withColumnRenamed("last_batch", "batch_id"))
        found = rows.groupBy(*keys).agg(
            F.max_by(F.struct(*values), "batch_id").alias("_v"), F.sum("versions").alias("versions"), F.max("batch_id").alias("last_batch")
        )
        return found.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values], *(["versions", "last_batch"] if history else []))

    def compact_at_times(self, keys: list[str], batch_id: int) -> None:
        """Called after each batch: every ``COMPACT_EVERY`` batches those before it become a snapshot."""
        if batch_id and batch_id % COMPACT_EVERY == 0:
            self.compact(keys, upto=batch_id - 1)

    def compact(self, keys: list[str], upto: int | None = None) -> None:
        """Fold the batches up to ``upto`` into a snapshot; by default all but the last, which may still be written.

        Their folders are no longer read and may be removed by the log's owner.
        """
        if upto is None:
            upto = self.read().agg(F.max("batch_id")).first()[0]
            if upto is None or upto < 1:
                return
            upto -= 1
        folder = f"upto-{upto}-{uuid.uuid4().hex[:12]}"
        self.latest(keys, upto, history=True).write.parquet(posixpath.join(self._snapshots, folder))
        entry = self.spark.createDataFrame([(upto, folder)], _SNAPSHOT).coalesce(1)
        entry.write.mode("append").parquet(posixpath.join(self._snapshots, "entries"))


def table_files(spark: SparkSession, path: str) -> tuple[str, str]:
    """The folder to watch for a table's files, and the pattern of their names.

    A table is one file or a folder of part files. Fails when it has no file.
    """
    files = spark.read.parquet(path).inputFiles()
    if not files:
        raise FileNotFoundError(f"no files in {path}")
    folder, name = posixpath.split(path.rstrip("/"))
    return (folder, name) if posixpath.basename(files[0]) == name else (path, "*.parquet")


# A batch takes new files up to this size, so that its tasks need no more memory however much has arrived.
MAX_BATCH_BYTES = 512 * 1024 * 1024
# A task of a batch reads files up to this size together; rows take some twenty times as much memory as in the file.
TASK_BYTES = 16 * 1024 * 1024


def file_stream(spark: SparkSession, folder: str, schema: StructType, file_glob: str, max_files_per_trigger: int | None):
    """Parquet export files arriving in ``folder`` (names matching ``file_glob``) as a stream.

    A batch takes ``max_files_per_trigger`` files, or by default ``MAX_BATCH_BYTES`` in all (at least one file).
    Its tasks take ``TASK_BYTES`` each, a setting of the session, unless the session chose another size.
    """
    key = "spark.sql.files.maxPartitionBytes"
    if key not in spark.conf.getAll:
        spark.conf.set(key, str(TASK_BYTES))
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    return reader.parquet(folder)


def run_to_end(query) -> None:
    """Wait for an available-now query; surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def checkpoint_path(out_dir: str) -> str:
    return os.path.join(out_dir, "_checkpoint")
