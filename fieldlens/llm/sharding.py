"""Shards of nearly equal size, cut from ranges between sampled splitters.

Documents are ordered by a hash of their text, so equal texts stand together. A sample in which a
document's chance grows with its size gives quantiles that part the order into ranges of like
bytes. Ranges that turn out overfull, because one text fills them, are subdivided by document id.
Each range is then numbered on its own, and the exact bytes before it place its documents in the
shards. Only sizes and hashes are shuffled, never texts, and only a row per range is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.llm.common import checkpointed

SHARDS = 8
# Sampled documents per range; the sample's size does not grow with the table.
SAMPLED_PER_RANGE = 50
# A range is subdivided beyond this many times the mean bytes of a range.
OVERFULL = 2


def _splitters(sized: DataFrame, total: int, ranges: int) -> list[float]:
    """Quantiles of ``key`` by bytes, from a sample weighted by size."""
    rate = ranges * SAMPLED_PER_RANGE / max(1, total)
    draw = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(1_000_003)) / 1_000_003
    # A document drawn for certain counts for as many draws as its size is worth.
    drawn = sized.where(draw < F.col("size") * rate).select("key", F.ceil(F.greatest(F.lit(1.0), F.col("size") * rate)).alias("draws"))
    shares = [i / ranges for i in range(1, ranges)]
    found = drawn.agg(F.percentile("key", shares, F.col("draws")).alias("q")).first().q
    return sorted(set(found or []))


def shard_by_bytes(docs: DataFrame, shards: int = SHARDS, ranges: int | None = None) -> DataFrame:
    """Deal all documents into ``shards`` shards of nearly equal bytes.

    Needs ``doc_id`` and ``text``. Returns per document ``doc_id``, ``size`` (UTF-8 bytes and one
    more; 1 for a null text), ``text_crc32`` (0 for a null or empty text), ``shard`` (from 0) and
    ``slot`` (its place in the shard, without gaps from 0). Shards differ by less than a few ranges'
    bytes or one document, whichever is more; equal texts share a shard unless they fill a range.
    Repeated rows and rows without an id each get a slot of their own. An empty table gives no rows.
    ``ranges`` (by default four for each shuffle partition, at least 32 a shard) sets how finely the
    order is cut.
    """
    spark = docs.sparkSession
    ranges = ranges or max(32 * shards, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    text = F.coalesce("text", F.lit(""))
    sized = checkpointed(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
        )
    ).withColumn("key", F.col("text_hash").cast("double"))
    total = sized.agg(F.sum("size")).first()[0] or 0

    # The range of a key is the number of splitters at or below it.
    splitters = F.split(F.lit(",".join(map(repr, _splitters(sized, total, ranges)))), ",").try_cast("array<double>")
    bounds = F.filter(splitters, lambda x: x.isNotNull())
    ranged = checkpointed(sized.select("*", F.size(F.filter(bounds, lambda b: b <= F.col("key"))).alias("range")))
    parts = ranged.groupBy("range").agg(F.sum("size").alias("bytes")).select(
        "range", F.when(F.col("bytes") > OVERFULL * total / ranges, F.ceil(F.col("bytes") * ranges / F.lit(max(1, total)))).otherwise(1).alias("parts")
    )
    pieced = checkpointed(
        ranged.join(F.broadcast(parts), "range").withColumn(
            "part", F.when(F.col("parts") > 1, F.pmod(F.xxhash64("doc_id", "size"), "parts")).otherwise(0)
        )
    )

    # One row per piece: the bytes and rows that stand before it.
    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieced.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n")).select(
        "range", "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before")
    )
    inside = Window.partitionBy("range", "part").orderBy("text_hash", "doc_id", "size")
    placed = (
        pieced.withColumns(
            {
                "place": F.row_number().over(inside) - 1,
                "inner": F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"),
            }
        )
        # A text's copies take the place of the first, so that no cut falls between them.
        .withColumn("inner", F.min("inner").over(Window.partitionBy("range", "part", "text_hash")))
        .join(F.broadcast(offsets), ["range", "part"])
        .select(
            "doc_id", "size", "text_crc32",
            F.least(F.lit(shards - 1), F.floor((F.col("bytes_before") + F.col("inner")) * shards / F.lit(max(1, total)))).cast("int").alias("shard"),
            (F.col("rows_before") + F.col("place")).alias("row"),
        )
    )
    placed = checkpointed(placed)
    first = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot")
    )
