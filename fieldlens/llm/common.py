"""Pieces that the corpus operators share: reading tables, words, and the folder for intermediate data."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# White space that separates words: the space and the ASCII controls 0x09 to 0x0D.
WORD_GAP = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in the folder ``root``."""
    return spark.read.parquet(posixpath.join(root, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The folder for intermediate data, which driver and executors share.

    It is the session's ``spark.checkpoint.dir``. A local session without that
    setting (a laptop, a test) gets a new temporary folder; a cluster must name one.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    if not spark.sparkContext.master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the whole cluster shares")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-"))
    return spark.sparkContext.getCheckpointDir()


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below the shared folder that no other run uses."""
    return posixpath.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex}")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so that a lost executor loses none of it."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table in the shared folder and read back (columnar, unlike a checkpoint)."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` mentions it.

    Unlike a column of its own, it stays so when the optimizer moves a later filter in front.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column | str) -> Column:
    """The words of a text in order: everything between white space. Null and empty texts have none."""
    text = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_GAP), lambda w: w != "")


def row_key() -> Column:
    """Names a document's row where ids may be null or stand for several texts: its ``doc_id`` and text.

    Keys sort by id, rows without one last. Only rows equal in both share a key.
    """
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", F.xxhash64("text").alias("text"))


def small(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``most_rows`` rows, else as it is, to be shuffled.

    For narrow tables that are checkpointed or stored, so that counting them is cheap.
    """
    return F.broadcast(df) if df.count() <= most_rows else df
